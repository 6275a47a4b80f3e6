"""Streaming price log and price alerts over arriving product page snapshots.

Snapshots land as Parquet files in a folder; a file stream source picks up
new files on every trigger. Each page is parsed inside the task that read it
(the same ``mapInArrow`` step as the batch jobs), so only the small extracted
columns reach the de-duplication shuffle.

Exactly once, at any lateness:

* A snapshot delivered twice has the same ``snapshot_id``. Streaming
  ``dropDuplicates`` on that id keeps one id per key in the state store; the
  state is partitioned across ``spark.sql.shuffle.partitions`` tasks and,
  with the RocksDB provider that ``build_session`` configures, lives on local
  disk rather than on the heap. No watermark is used because a snapshot may
  arrive arbitrarily late; the state is one long per snapshot.
* The file sinks record each committed batch in their ``_spark_metadata``
  log and the query records offsets and state in its checkpoint, so a query
  stopped at any point and restarted from the same checkpoint neither loses
  nor repeats rows. Readers of a sink folder see only committed files.

The log is a CSV folder written the same way as the batch price log; alerts
are a Parquet folder. Both are append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.plans.products import LOG_SCHEMA, PRICE_BOUND, observations, page_fields, parsed_price
from ledgerlight.session import fresh_dir
from ledgerlight.sources.csv import read_csv
from ledgerlight.sources.tables import PRODUCT_PAGES_SCHEMA

# How often the log and the alerts take in newly arrived snapshots.
LOG_INTERVAL = "5 seconds"

STREAM_LOG_SCHEMA = T.StructType([T.StructField("snapshot_id", T.LongType())] + LOG_SCHEMA.fields)

_CSV_SINK = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def snapshot_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None,
                    spread: int | None = None) -> DataFrame:
    """Product page snapshots arriving as Parquet files under ``landing_dir``.

    ``file_glob`` selects the snapshot files by name; ``max_files_per_trigger``
    bounds how much one micro-batch takes in after a long pause. A landing
    folder that receives many files is parsed where each file is read. When
    the input is a few large files (a backlog landed at once), ``spread``
    deals each micro-batch round-robin over that many tasks before parsing,
    since one file with one row group cannot be split by the reader.
    """
    reader = (spark.readStream.schema(PRODUCT_PAGES_SCHEMA)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    return stream.repartition(spread) if spread else stream


def distinct_observations(snapshots: DataFrame) -> DataFrame:
    """One price observation per snapshot id, parsed before de-duplication so
    the shuffle carries only the extracted text."""
    obs = observations(page_fields(snapshots))
    return obs.dropDuplicates(["snapshot_id"])


def log_rows(snapshots: DataFrame) -> DataFrame:
    return distinct_observations(snapshots).select("snapshot_id", "ProductName", "Price", "DateScraped")


def alert_rows(snapshots: DataFrame, bound=PRICE_BOUND) -> DataFrame:
    """Snapshots priced strictly below ``bound``; unparseable prices never alert.

    Only alerts are de-duplicated, so the state holds no other snapshots.
    """
    obs = observations(page_fields(snapshots)).select(
        "snapshot_id", "url", "ProductName",
        parsed_price(F.col("Price")).alias("price"), "DateScraped")
    return obs.filter(F.col("price") < F.lit(bound).cast("decimal(18,2)")).dropDuplicates(["snapshot_id"])


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_price_log(snapshots: DataFrame, log_dir: str, checkpoint_dir: str,
                    trigger: str | None = LOG_INTERVAL) -> StreamingQuery:
    """Start appending one CSV row per new snapshot to the log at ``log_dir``.

    ``trigger`` is a processing-time interval, or ``None`` to take in what has
    arrived and stop.
    """
    writer = (log_rows(snapshots).writeStream.format("csv").outputMode("append")
              .options(**_CSV_SINK).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, trigger).start(log_dir)


def start_price_alerts(snapshots: DataFrame, alert_dir: str, checkpoint_dir: str,
                       bound=PRICE_BOUND, trigger: str | None = LOG_INTERVAL) -> StreamingQuery:
    """Start appending one alert row per new snapshot priced below ``bound``."""
    writer = (alert_rows(snapshots, bound).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, trigger).start(alert_dir)


def read_price_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_csv(spark, log_dir, STREAM_LOG_SCHEMA, empty_as_null=False)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything that has arrived so far, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _table_files(data_dir: str) -> str:
    """A pattern that finds the page table as one file and as a folder of part files."""
    return f"{data_dir.rstrip('/')}/product_pages.parquet*"


def stream_price_log(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                     checkpoint_dir: str | None = None) -> DataFrame:
    """Run the price log over the snapshots in ``data_dir`` until it has
    caught up, and return the log's contents.

    The stream runs on its five-second trigger; given the same ``log_dir``
    and ``checkpoint_dir`` a second run appends only snapshots that arrived
    since the first.
    """
    run = fresh_dir(spark, "price-log-stream")
    log_dir = log_dir or f"{run}/log"
    checkpoint_dir = checkpoint_dir or f"{run}/checkpoint"
    stream = snapshot_stream(spark, _table_files(data_dir))
    run_until_caught_up(start_price_log(stream, log_dir, checkpoint_dir))
    return read_price_log(spark, log_dir)


def stream_price_alerts(spark: SparkSession, data_dir: str, bound=PRICE_BOUND,
                        alert_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Run the price alerts over the snapshots in ``data_dir`` until caught
    up, and return every alert emitted."""
    run = fresh_dir(spark, "price-alerts-stream")
    alert_dir = alert_dir or f"{run}/alerts"
    checkpoint_dir = checkpoint_dir or f"{run}/checkpoint"
    stream = snapshot_stream(spark, _table_files(data_dir))
    run_until_caught_up(start_price_alerts(stream, alert_dir, checkpoint_dir, bound))
    return spark.read.schema(alert_rows(stream, bound).schema).parquet(alert_dir)
