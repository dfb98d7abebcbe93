"""Session-level helpers: where a job may write its intermediate and output data.

Jobs that materialise tables (staged zone, warehouse, streaming checkpoints)
put them under the shared folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder is on shared storage, so
a lost executor never takes written data with it. Only when the session has
no such folder (a local run or a test) is one created under the system
temporary directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created locally only when unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext: use its setting.
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None:
        if not configured:
            configured = tempfile.mkdtemp(prefix="snapmart-checkpoints-")
            spark.conf.set("spark.checkpoint.dir", configured)
        return configured.rstrip("/")
    if not configured and not re.match(r"local(\[[^-]*)?$", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="snapmart-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/snapmart/{label}-{uuid.uuid4().hex[:12]}"


def new_database_name(label: str) -> str:
    """A fresh catalog database name, so that concurrent runs never collide."""
    safe = "".join(c if c.isalnum() else "_" for c in label)
    return f"snapmart_{safe}_{uuid.uuid4().hex[:12]}"


def run_together(*steps: Callable[[], object]) -> None:
    """Run independent Spark actions from threads so that their jobs overlap.

    Each step must touch its own tables. Every step runs to its end; the
    first failure is raised afterwards. A single step runs in the calling
    thread.
    """
    if not steps:
        return
    if len(steps) == 1:
        steps[0]()
        return
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
