"""Staging tables and views in the session catalog.

A staging table is an external Parquet table under the shared folder: it is
dropped if present, created empty with declared column types, and filled by
position, so a job can be re-run and always starts from an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def recreate_table(spark: SparkSession, name: str, columns_ddl: str, location: str) -> None:
    """Drop table ``name`` if it exists, then create it empty with ``columns_ddl``."""
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
    escaped = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_quoted(name)} ({columns_ddl}) USING parquet LOCATION '{escaped}'")


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by position and
    converting each value to the declared column type."""
    target = df.sparkSession.table(name)
    cols = df.columns
    if len(cols) != len(target.columns):
        raise ValueError(f"{name} has {len(target.columns)} columns, got {len(cols)}")
    typed = df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                        for c, f in zip(cols, target.schema.fields)])
    typed.write.insertInto(name)


def replace_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Drop view ``name`` if it exists, define it as ``df`` and read it back."""
    spark.catalog.dropTempView(name)
    df.createOrReplaceTempView(name)
    return spark.table(name)
