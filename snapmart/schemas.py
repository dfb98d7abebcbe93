"""Declared schemas of every table the pipeline reads or writes.

Raw files are read with these schemas rather than inferred ones, so a file
that misses a column reads it as null and a file whose all-null column was
written with another physical type does not change the table's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_TAGS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per broadcast seen in one poll, as landed.
RAW_STREAMS = _struct(
    ("id", _S),
    ("user_id", _S),
    ("user_login", _S),
    ("user_name", _S),
    ("game_id", _S),
    ("game_name", _S),
    ("type", _S),
    ("title", _S),
    ("viewer_count", _L),
    ("started_at", _S),
    ("language", _S),
    ("thumbnail_url", _S),
    ("tags", _TAGS),
    ("is_mature", _B),
    ("snapshot_datetime", _S),
    ("_seq", _L),
    ("source_file", _S),
    ("landed_at", T.TimestampType()),
)

# One row per category seen in one poll, as landed.
RAW_GAMES = _struct(
    ("id", _S),
    ("name", _S),
    ("box_art_url", _S),
    ("igdb_id", _S),
    ("snapshot_datetime", _S),
    ("_seq", _L),
    ("source_file", _S),
    ("landed_at", T.TimestampType()),
)

# Staged zone: one folder per table, partitioned by the day text.
STAGED_GAMES = _struct(
    ("game_id", _S),
    ("name", _S),
    ("box_art_url", _S),
    ("snapshot_date", _S),
)

STAGED_STREAMERS = _struct(
    ("user_id", _S),
    ("user_login", _S),
    ("user_name", _S),
    ("snapshot_date", _S),
)

STAGED_STREAMS_FCT = _struct(
    ("stream_id", _S),
    ("user_id", _S),
    ("game_id", _S),
    ("snapshot_date", _S),
    ("snapshot_datetime", _S),
    ("viewer_count", _L),
    ("title", _S),
    ("started_at", _S),
    ("language", _S),
    ("tags", _TAGS),
    ("is_mature", _B),
)

# Warehouse: two type-1 dimensions and one periodic-snapshot fact.
GAMES_DIM = _struct(
    ("game_id", _S),
    ("name", _S),
    ("box_art_url", _S),
    ("last_updated_date", _S),
)

STREAMERS_DIM = _struct(
    ("user_id", _S),
    ("user_login", _S),
    ("user_name", _S),
    ("last_updated_date", _S),
)

# Every version of a streamer's names with the days it was valid.
STREAMERS_DIM_HISTORY = _struct(
    ("user_id", _S),
    ("version", T.IntegerType()),
    ("user_login", _S),
    ("user_name", _S),
    ("valid_from", _S),
    ("valid_to", _S),
)

STREAMS_FCT = _struct(
    ("stream_id", _S),
    ("user_id", _S),
    ("game_id", _S),
    ("snapshot_date", _L),
    ("snapshot_datetime", T.TimestampNTZType()),
    ("viewer_count", _L),
    ("title", _S),
    ("started_at", T.TimestampNTZType()),
    ("language", _S),
    ("tags", _TAGS),
    ("is_mature", _B),
)

# Requested runs of the daily transform.
TRANSFORM_RUNS = _struct(
    ("run_id", _S),
    ("run_type", _S),
    ("logical_date", T.TimestampType()),
    ("start_date", _S),
    ("end_date", _S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "raw_streams": RAW_STREAMS,
    "raw_games": RAW_GAMES,
    "games_dim": GAMES_DIM,
    "streamers_dim": STREAMERS_DIM,
    "streams_fct": STREAMS_FCT,
    "transform_runs": TRANSFORM_RUNS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
