"""Hand-written edge cases: latest-row and null handling, replays, keep-first,
fact grain, guards, start-time parsing and run-date rules."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from snapmart.functions.dates import InvalidDateRange, date_range, parse_bound, process_dates
from snapmart.functions.stamps import parse_started_at, stamp_to_wallclock
from snapmart.operators.checks import MisdatedRowsError, MissingDatesError, validate_days
from snapmart.operators.merge import (
    DuplicateKeyError,
    SchemaMismatchError,
    fold_updates,
    merge_coalesce,
    upsert,
)
from snapmart.plans.loading import (
    APPEND,
    REPLACE,
    create_warehouse_tables,
    dimension_update,
    load_fact_days,
    read_fact,
    staged_update_rows,
)
from snapmart.plans.staging import Zones, observations, stage_days, staged_games, staged_streamers, staged_streams_fct
from snapmart.schemas import GAMES_DIM, RAW_GAMES, RAW_STREAMS
from snapmart.session import new_run_folder
from snapmart.sources.raw import select_days
from snapmart.sources.warehouse import Warehouse


def raw_rows(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def games_day(spark, rows):
    return raw_rows(spark, RAW_GAMES, rows)


GAMES = [
    dict(id="g1", name="A", box_art_url="u1", snapshot_datetime="20250101_T000000Z", _seq=0),
    dict(id="g2", name="B", box_art_url="u2", snapshot_datetime="20250101_T000000Z", _seq=1),
    dict(id="g1", name="A2", box_art_url=None, snapshot_datetime="20250101_T040000Z", _seq=0),
    dict(id="g2", name="B2", box_art_url=None, snapshot_datetime="20250102_T000000Z", _seq=0),
    dict(id="g3", name="C", box_art_url="u3", snapshot_datetime="20250102_T000000Z", _seq=1),
]

STREAMS = [
    dict(id="s1", user_id="u1", user_name="Ann", viewer_count=10, snapshot_datetime="20250101_T000000Z", _seq=0),
    dict(id="s1", user_id="u1", user_name="Ann", viewer_count=11, snapshot_datetime="20250101_T000000Z", _seq=1),
    dict(id="s2", user_id="u2", user_name="Bo", viewer_count=5, snapshot_datetime="20250101_T000000Z", _seq=2),
    dict(id="s1", user_id="u1", user_name="Ann2", viewer_count=20, snapshot_datetime="20250101_T040000Z", _seq=0),
]


def upsert_day(dim, staged_day):
    return upsert(dim, staged_update_rows(staged_day, "games_dim"), "game_id")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_games_latest_row_nulls_and_replay(spark):
    staged = staged_games(games_day(spark, GAMES)).cache()
    dim = spark.createDataFrame([], GAMES_DIM)
    day1 = staged.where("snapshot_date = '20250101'")
    day2 = staged.where("snapshot_date = '20250102'")
    after = upsert_day(upsert_day(dim, day1), day2)
    # Within a day the whole latest row wins (u1 is lost); across days a null keeps the stored value.
    assert as_set(after) == {
        ("g1", "A2", None, "20250101"),
        ("g2", "B2", "u2", "20250102"),
        ("g3", "C", "u3", "20250102"),
    }
    replayed = upsert_day(after, day1)
    assert ("g2", "B", "u2", "20250101") in as_set(replayed)
    # The recency rule leaves rows stored from a later day alone.
    newer_wins = upsert(after, staged_update_rows(day1, "games_dim"), "game_id", newer_by="last_updated_date")
    assert ("g2", "B2", "u2", "20250102") in as_set(newer_wins)
    # Folding both days and upserting once equals the day-by-day loop.
    folded = upsert(dim, dimension_update(staged, "games_dim"), "game_id")
    assert as_set(folded) == as_set(after)


def test_streams_keep_first_and_fact_grain(spark):
    raw = raw_rows(spark, RAW_STREAMS, STREAMS)
    obs = observations(raw)
    fact = staged_streams_fct(obs)
    assert sorted(r.viewer_count for r in fact.collect()) == [5, 10, 20]
    streamers = staged_streamers(obs)
    assert {(r.user_id, r.user_name) for r in streamers.collect()} == {("u1", "Ann2"), ("u2", "Bo")}
    # Applying the dedup twice changes nothing, whatever the partitioning.
    assert as_set(observations(observations(raw.repartition(3)))) == as_set(obs)


def _stream_rows_with_files(rows):
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("source_file", f"raw/streams/streams_{r['snapshot_datetime']}.parquet")
        out.append(r)
    return out


def _workspace(spark, raw_path):
    root = new_run_folder(spark, "edge")
    zones = Zones(raw_streams=raw_path, raw_games=raw_path, staged=f"{root}/staged")
    warehouse = Warehouse(spark, f"{root}/warehouse", f"edge_{uuid.uuid4().hex[:8]}")
    return root, zones, warehouse


def test_fact_load_append_doubles_and_replace_does_not(spark):
    root = new_run_folder(spark, "edge-raw")
    raw_path = f"{root}/raw_streams"
    raw_rows(spark, RAW_STREAMS, _stream_rows_with_files(STREAMS)).write.parquet(raw_path)
    _, zones, warehouse = _workspace(spark, raw_path)
    create_warehouse_tables(warehouse, {"streams_fct": None})
    stage_days(spark, zones, ["20250101"], ("streams_fct",))
    load_fact_days(spark, zones, warehouse, ["20250101"], mode=APPEND)
    load_fact_days(spark, zones, warehouse, ["20250101"], mode=APPEND)
    assert read_fact(warehouse).count() == 6
    load_fact_days(spark, zones, warehouse, ["20250101"], mode=REPLACE)
    load_fact_days(spark, zones, warehouse, ["20250101"], mode=REPLACE)
    assert read_fact(warehouse).count() == 3


def test_misdated_row_fails_before_anything_is_written(spark):
    # A row stamped 20250102 inside the file of 20250101.
    rows = _stream_rows_with_files(STREAMS) + [
        dict(
            id="s9",
            user_id="u9",
            viewer_count=1,
            snapshot_datetime="20250102_T000000Z",
            _seq=9,
            source_file="raw/streams/streams_20250101_T000000Z.parquet",
        )
    ]
    root = new_run_folder(spark, "edge-raw")
    raw_path = f"{root}/raw_streams"
    raw_rows(spark, RAW_STREAMS, rows).write.parquet(raw_path)
    _, zones, _ = _workspace(spark, raw_path)
    with pytest.raises(MisdatedRowsError, match="20250101"):
        stage_days(spark, zones, ["20250101"], ("streams_fct",))
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(zones.staged_path("streams_fct"))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    assert not fs.exists(jvm_path)


def test_null_stamp_is_misdated(spark):
    rows = [dict(id="s1", snapshot_datetime=None, source_file="raw/streams/streams_20250101_T000000Z.parquet", _seq=0)]
    raw = raw_rows(spark, RAW_STREAMS, rows)
    with pytest.raises(MisdatedRowsError):
        validate_days(raw, ["20250101"], "raw_streams")


def test_missing_day_is_an_error_naming_the_day(spark):
    raw = select_days(raw_rows(spark, RAW_STREAMS, _stream_rows_with_files(STREAMS)), ["20250101", "20250103"])
    with pytest.raises(MissingDatesError, match="20250103"):
        validate_days(raw, ["20250101", "20250103"], "raw_streams")


def test_upsert_null_keys_extra_missing_and_repeated_columns(spark):
    target = spark.createDataFrame([(None, "a", "x", "20250101")], GAMES_DIM)
    update = spark.createDataFrame(
        [(None, "b", None, "20250102", 1)],
        "game_id string, name string, box_art_url string, last_updated_date string, extra int",
    )
    merged = upsert(target, update, "game_id")
    assert merged.columns == target.columns
    assert merged.collect() == [Row(game_id=None, name="b", box_art_url="x", last_updated_date="20250102")]
    with pytest.raises(SchemaMismatchError):
        upsert(target, update.drop("box_art_url"), "game_id")
    with pytest.raises(DuplicateKeyError):
        upsert(target, update.unionByName(update), "game_id")


def test_fold_takes_latest_non_null_value(spark):
    staged = spark.createDataFrame(
        [("k", "x", "20250101"), ("k", "y", "20250102"), ("k", None, "20250103")],
        "game_id string, name string, snapshot_date string",
    )
    assert fold_updates(staged, "game_id", ["name"]).collect() == [Row(game_id="k", name="y", snapshot_date="20250103")]


def test_empty_string_overwrites_and_nan_counts_as_null(spark):
    target = spark.createDataFrame([("k", "old", 1.5)], "k string, s string, f double")
    update = spark.createDataFrame([("k", "", float("nan"))], "k string, s string, f double")
    assert merge_coalesce(target, update, "k").collect() == [Row(k="k", s="", f=1.5)]


def test_started_at_parsing(spark):
    # Offsets are ignored, not applied; empty text is null; the session zone is not UTC.
    df = spark.createDataFrame([("2025-01-02T10:00:00+02:00",), ("",), (None,), ("2025-01-02T10:00:00.5Z",)], "s string")
    got = [r[0] for r in df.select(parse_started_at("s")).collect()]
    assert got == [dt.datetime(2025, 1, 2, 10), None, None, dt.datetime(2025, 1, 2, 10, 0, 0, 500000)]
    with pytest.raises(Exception):
        spark.createDataFrame([("junk",)], "s string").select(parse_started_at("s")).collect()


def test_stamp_parsing_is_strict_and_utc(spark):
    df = spark.createDataFrame([("20250102_T040506Z",)], "s string")
    assert df.select(stamp_to_wallclock("s")).first()[0] == dt.datetime(2025, 1, 2, 4, 5, 6)
    with pytest.raises(Exception):
        spark.createDataFrame([("20250102T040506Z",)], "s string").select(stamp_to_wallclock("s")).collect()


def test_date_rules():
    assert date_range("20230101", "20230105") == ["20230101", "20230102", "20230103", "20230104", "20230105"]
    assert date_range(20230101, "20230101") == ["20230101"]
    with pytest.raises(InvalidDateRange):
        date_range("20230105", "20230101")
    assert process_dates("20250101", None, as_of=dt.date(2025, 3, 1)) == ["20250227"]
    assert process_dates(as_of=dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-5)))) == ["20250228"]
    assert parse_bound("2026021") == dt.date(2026, 2, 1)
    for bad in (" 20260205", "2026-02-08", "20260231", "202602"):
        with pytest.raises(InvalidDateRange):
            parse_bound(bad)


def test_run_table_rules_match_python_rules(spark):
    from snapmart.plans.runs import run_days

    runs = spark.createDataFrame(
        [
            ("a", "manual", dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc), "2026021", "20260203"),
            ("b", "manual", dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc), "20260205", "20260203"),
            ("c", "scheduled", dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc), None, None),
            ("d", "manual", dt.datetime(2026, 2, 10, 23, tzinfo=dt.timezone.utc), "20260205", None),
            ("e", "manual", dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc), " 20260205", "20260206"),
        ],
        "run_id string, run_type string, logical_date timestamp, start_date string, end_date string",
    )
    got = sorted((r.run_id, r.process_date) for r in run_days(runs).collect())
    assert got == [("a", "20260201"), ("a", "20260202"), ("a", "20260203"), ("c", "20260209"), ("d", "20260208")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_pushdown(spark, sf0001):
    from snapmart.plans import analytics, staging

    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plans = [
            analytics.game_daily_viewership(spark, sf0001),
            analytics.stream_sessions(spark, sf0001),
            staging.scan_by_date_job(spark, sf0001),
        ]
        texts = [_plan(df) for df in plans]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    for text in texts:
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    # One pushed-down text range per requested day, so row groups of other days are skipped.
    for day, after in (("20260205", "20260206"), ("20260214", "20260215"), ("20260227", "20260228")):
        assert f"And(GreaterThanOrEqual(snapshot_datetime,{day}),LessThan(snapshot_datetime,{after}))" in texts[2]
    # Only the columns the report uses are read.
    assert "ReadSchema: struct<id:string,user_id:string,game_id:string,viewer_count:bigint,started_at:string," in texts[1]
    assert texts[1].count("Exchange ") == 1


def test_staged_reads_prune_day_partitions(spark, sf0001):
    from snapmart.plans.dimensions import stage_games_job

    staged = stage_games_job(spark, sf0001)
    one_day = staged.where(F.col("snapshot_date") == "20260210")
    text = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in text and "20260210" in text


def test_nanosecond_timestamps_and_newest_first_order(spark):
    from snapmart.functions.stamps import timestamp_from_nanos, utc_wallclock
    from snapmart.operators.dedup import sort_newest_first

    nanos = spark.createDataFrame([(1_735_790_706_123_456_789,)], "n bigint")
    wall = nanos.select(utc_wallclock(timestamp_from_nanos("n"))).first()[0]
    assert wall == dt.datetime(2025, 1, 2, 4, 5, 6, 123456)
    # Whole and broken microseconds, before 1970 too.
    values = [sign * (1_745_518_464_696_528_000 + i * 999_999_999_937) for i in range(4000) for sign in (1, -1)] + [0, 999, -1, -1000]
    micros = spark.createDataFrame([(v,) for v in values], "n bigint").select("n", F.unix_micros(timestamp_from_nanos("n")))
    assert all(r[1] == r[0] // 1000 for r in micros.collect())
    rows = spark.createDataFrame([("a", "20250101_T000000Z"), ("b", None), ("c", "20250101_T040000Z")], "k string, snapshot_datetime string")
    ordered = [r.k for r in sort_newest_first(rows.coalesce(1)).collect()]
    assert ordered == ["c", "a", "b"]


def test_merge_statement_states_the_same_rule():
    from snapmart.operators.merge import merge_statement

    sql = merge_statement("db.games_dim", "upd", "game_id", ["game_id", "name", "last_updated_date"], newer_by="last_updated_date")
    assert sql == (
        "MERGE INTO db.games_dim t USING upd s ON t.`game_id` <=> s.`game_id` "
        "WHEN MATCHED AND (t.`last_updated_date` IS NULL OR t.`last_updated_date` <= s.`last_updated_date`) "
        "THEN UPDATE SET t.`name` = coalesce(s.`name`, t.`name`), "
        "t.`last_updated_date` = coalesce(s.`last_updated_date`, t.`last_updated_date`) "
        "WHEN NOT MATCHED THEN INSERT *"
    )


def test_run_together_runs_every_step_and_raises_the_failure():
    from snapmart.session import run_together

    done = []

    def fails():
        raise ValueError("boom")

    with pytest.raises(ValueError, match="boom"):
        run_together(lambda: done.append(1), fails, lambda: done.append(2))
    assert sorted(done) == [1, 2]
    run_together()
    run_together(lambda: done.append(3))
    assert sorted(done) == [1, 2, 3]


def test_dating_guard_prunes_by_stamp_and_file_name(spark, sf0001):
    from snapmart.plans.staging import validation_scan
    from snapmart.plans.workspace import open_workspace

    ws = open_workspace(spark, sf0001, "guard-plan", seed=())
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        rows = validation_scan(spark, ws.zones, "raw_streams", ["20260210", "20260211"])
        text = _plan(rows)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "GreaterThanOrEqual(snapshot_datetime,20260210)" in text
    assert "GreaterThanOrEqual(source_file,raw/streams/streams_20260210)" in text
    assert "LessThan(source_file,raw/streams/streams_20260212)" in text
    assert rows.count() == select_days(
        spark.read.parquet(f"{sf0001}/raw_streams.parquet"), ["20260210", "20260211"]
    ).count()


def test_no_report_moves_everything_to_one_partition(spark, sf0001):
    from snapmart.plans import analytics, quality

    jobs = [
        analytics.concurrent_viewers_per_snapshot,
        analytics.game_daily_viewership,
        analytics.top_games_per_snapshot,
        analytics.streamer_daily_activity,
        analytics.stream_sessions,
        analytics.language_viewer_share_per_day,
        analytics.tag_usage_per_day,
        analytics.category_switches,
        analytics.streamer_cohort_retention,
        analytics.broadcast_segments_by_gap,
        analytics.viewer_hours_per_game_day,
        quality.raw_duplicate_profile,
        quality.snapshot_coverage,
        quality.late_files,
        quality.fact_duplicate_days,
    ]
    for job in jobs:
        text = _plan(job(spark, sf0001))
        assert "SinglePartition" not in text, job.__name__
