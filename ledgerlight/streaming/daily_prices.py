"""Each product's prices by day, kept up to date while page snapshots arrive.

A day's row has to change when a snapshot of that day comes in late, which an
append-only log can't show. The stream therefore keeps one small aggregate for
each product and day, and every micro-batch adds the new state of the days it
touched to a table of versions. Readers see the latest version of each day.

A batch that is run again after a failure adds the same versions under the same
number, so the table's content depends neither on restarts nor on the order of
arrival. Only snapshot ids and one row for each product and day stay in the
stream's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.plans.products import observations, page_fields, parsed_price, product_code
from ledgerlight.session import fresh_dir
from ledgerlight.streaming.prices import LOG_INTERVAL, _table_files, _trigger, run_until_caught_up, snapshot_stream

DAILY_SCHEMA = ("product_code string, day date, snapshots bigint, open_price decimal(18,2), low_price decimal(18,2), "
                "high_price decimal(18,2), close_price decimal(18,2)")


def daily_prices(snapshots: DataFrame) -> DataFrame:
    """One row per product and day with a priced snapshot; works on batches and on streams."""
    priced = observations(page_fields(snapshots)).select(
        "snapshot_id", "fetched_at", product_code(F.col("url")).alias("product_code"),
        F.col("DateScraped").alias("day"), parsed_price(F.col("Price")).alias("price"))
    priced = priced.where("product_code IS NOT NULL AND price IS NOT NULL").dropDuplicates(["snapshot_id"])
    time = F.struct("fetched_at", "snapshot_id")
    return priced.groupBy("product_code", "day").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min_by("price", time).alias("open_price"),
        F.min("price").alias("low_price"), F.max("price").alias("high_price"),
        F.max_by("price", time).alias("close_price"))


def start_daily_prices(snapshots: DataFrame, table_dir: str, checkpoint_dir: str,
                       trigger: str | None = LOG_INTERVAL) -> StreamingQuery:
    """Start keeping the table of daily prices at ``table_dir`` up to date.

    ``trigger`` is a processing-time interval, or ``None`` to take in what has
    arrived and stop.
    """
    def add_versions(changed: DataFrame, batch: int) -> None:
        changed.withColumn("version", F.lit(batch).cast("long")).write.mode("append").parquet(table_dir)

    writer = (daily_prices(snapshots).writeStream.outputMode("update").foreachBatch(add_versions)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, trigger).start()


def read_daily_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of every product's day."""
    versions = spark.read.schema(f"{DAILY_SCHEMA}, version bigint").parquet(table_dir)
    values = [name for name in versions.columns if name not in ("product_code", "day", "version")]
    latest = versions.groupBy("product_code", "day").agg(F.max_by(F.struct(*values), "version").alias("latest"))
    return latest.select("product_code", "day", "latest.*")


def stream_daily_prices(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Run the daily prices over the snapshots in ``data_dir`` until caught up, and read the table.

    Given the same two folders, a second run takes in only what arrived since.
    """
    run = fresh_dir(spark, "daily-prices-stream")
    table_dir = table_dir or f"{run}/table"
    stream = snapshot_stream(spark, _table_files(data_dir))
    run_until_caught_up(start_daily_prices(stream, table_dir, checkpoint_dir or f"{run}/checkpoint"))
    return read_daily_prices(spark, table_dir)
