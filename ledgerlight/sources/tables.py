"""Named tables: one Parquet dataset per table under a data folder.

``read_table`` is the only way the jobs load their inputs, so a deployment
can point every job at another folder (or a catalog) in one place. Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the source tables, as the upstream systems deliver them.
MOVIES_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("released", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("votes", T.DoubleType()),
    T.StructField("director", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("star", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("gross", T.DoubleType()),
    T.StructField("company", T.StringType()),
    T.StructField("runtime", T.DoubleType()),
])

PRODUCT_PAGES_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {"movies": MOVIES_SCHEMA, "product_pages": PRODUCT_PAGES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               declared: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir``; with ``declared`` use its fixed schema."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
