"""snapmart: periodic live-streaming snapshots into a star schema, on Spark.

Subpackages:

* ``snapmart.functions``: column functions for stamps, date keys and run dates;
* ``snapmart.operators``: dedup, upsert, fold, guards and change histories;
* ``snapmart.sources``: raw scans, partitioned sinks and the catalog warehouse;
* ``snapmart.plans``: staging, loading, transforms, replays and reports;
* ``snapmart.streaming``: incremental refresh and monitors over landing files.
"""

__version__ = "0.1.0"
