"""Readers for the stored tables.

Every reader takes a path and returns a DataFrame in a fixed schema. Parquet is the
default; CSV and JSON exports of the same tables are read with every column as text and
cast to the declared type, so that counters stay exactly as stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.schema import (ADS_SCHEMA, API_SCHEMA, BATCH_SCHEMA, FEED_SCHEMA, LOG_RENAMES,
                             LOG_SCHEMA, RAW_COLUMNS, STATE_SCHEMA)

FORMATS = ("parquet", "csv", "json")

# CSV as written and read by this library: RFC 4180 quoting (inner quotes doubled), spaces
# kept, nulls as empty fields and empty text as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# Reading back: an unquoted empty field is null and a quoted one ("") is the empty string.
# The parser reports unquoted empties as its null marker, so a marker that never occurs in
# text keeps the two apart.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "emptyValue": "",
                    "nullValue": "\u0000"}


def table_path(base_dir: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` inside ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read one stored table in ``schema``; an empty folder or file gives an empty result."""
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}, got {fmt!r}")
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = spark.read.schema(as_text)
    if fmt == "csv":
        df = reader.options(**CSV_READ_OPTIONS).csv(path)
    else:
        df = reader.json(path)
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name)
                      if not isinstance(f.dataType, T.StringType) else F.col(f.name)
                      for f in schema.fields])


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw observation log in its stored names."""
    return read_table(spark, path, LOG_SCHEMA, fmt)


def read_state(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current-state table in its stored names."""
    return read_table(spark, path, STATE_SCHEMA, fmt)


def read_batch(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Incoming upsert rows with their arrival order."""
    return read_table(spark, path, BATCH_SCHEMA, fmt)


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed search and details bodies, one row per request (a request may land twice)."""
    return read_table(spark, path, API_SCHEMA)


def read_feed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed dashboard feed bodies."""
    return read_table(spark, path, FEED_SCHEMA)


def read_ads(spark: SparkSession, path: str) -> DataFrame:
    """Raw competitor ads in their stored names."""
    return read_table(spark, path, ADS_SCHEMA)


def rename_log(raw: DataFrame) -> DataFrame:
    """Stored log names to working names, counters still text, in working column order."""
    return raw.withColumnsRenamed(LOG_RENAMES).select(*RAW_COLUMNS)


def scan_observations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the whole observation log with its declared schema, renamed to working names.

    Values are unchanged and counters stay text; duplicates and nulls are kept. A CSV or
    JSON export of the same table gives the same rows.
    """
    return rename_log(read_log(spark, path, fmt))
