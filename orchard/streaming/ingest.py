"""Incremental loads of landing folders with Structured Streaming.

Both jobs read new files of a landing folder with a declared schema, keep their
progress (which files were read, and any state) in a checkpoint folder, and
write each micro-batch under its own ``batch_id=N`` folder with overwrite.  A
batch that is replayed after a failure rewrites the same folder, so the output
never loses or repeats rows however the job is stopped and restarted.

* :func:`start_case_ingest` keeps the typed cases table current: repeated
  encounters are dropped by streaming state keyed on ``encounter_id`` (late
  copies, even weeks later, are recognised), rows whose text does not parse go
  to a quarantine folder with the reason.
* :func:`start_daily_order_counts` keeps per-date order counts current: orders
  re-delivered in later files are dropped by state keyed on ``order_id``, a
  streaming aggregation without watermark holds one running count per date, and
  each batch writes only the dates it changed.  After every
  ``FULL_EVERY``-th batch a table of all dates is saved beside them; readers take the last
  such table and the batches after it.

Both jobs must remember every id: a copy can arrive however late, so no watermark
could forget ids without counting some rows twice.  Use the RocksDB state store
where the ids outgrow executor memory.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orchard.functions.timeparse import parse_iso_timestamp
from orchard.plans import schedule
from orchard.sources.tables import schema_of

CASES_TABLE = "cases"
CASE_REJECTS = "rejects"
ORDER_COUNTS = "order_counts"
WHOLE_COUNTS = "order_counts_whole"
FULL_EVERY = 50


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_case_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute",
                      max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start the case ingest over ``landing``; the cases table and quarantine are
    written under ``out_dir`` (read them with :func:`read_cases` and
    :func:`read_case_rejects`)."""
    reader = spark.readStream.schema(schema_of("surgical_cases"))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    raw = reader.parquet(landing)
    # rows that share an encounter_id are copies, so the first one seen wins
    staged = schedule.parse_cases(raw.dropDuplicates(["encounter_id"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            schedule.accepted_cases(batch).write.mode("overwrite").parquet(
                f"{out_dir}/{CASES_TABLE}/batch_id={batch_id}")
            schedule.rejected_cases(batch).write.mode("overwrite").parquet(
                f"{out_dir}/{CASE_REJECTS}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (staged.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(f"case_ingest:{out_dir}"))
    return _trigger(writer, available_now, interval).start()


def read_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(_with_batch(schedule_cases_schema()))
            .parquet(f"{out_dir}/{CASES_TABLE}").drop("batch_id"))


def read_case_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{CASE_REJECTS}").drop("batch_id")


def schedule_cases_schema() -> str:
    return ("encounter_id bigint, encounter_date date, or_suite bigint, service string, "
            "cpt_code bigint, cpt_description string, booked_time_min bigint, "
            "or_schedule timestamp_ntz, wheels_in timestamp_ntz, start_time timestamp_ntz, "
            "end_time timestamp_ntz, wheels_out timestamp_ntz")


def _with_batch(ddl: str) -> str:
    return ddl + ", batch_id bigint"


def start_daily_order_counts(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                             available_now: bool = True, interval: str = "1 minute",
                             max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start the running per-date order count over ``landing``; read the current
    counts with :func:`read_daily_order_counts`."""
    reader = spark.readStream.schema(schema_of("shop_orders"))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    orders = reader.parquet(landing)
    purchased = parse_iso_timestamp(F.col("order_purchase_timestamp"))
    # a re-delivered order (same order_id) is counted once
    counts = (orders.where(F.col("order_id").isNotNull())
              .dropDuplicates(["order_id"])
              .select(F.to_date(purchased).alias("order_date"))
              .where(F.col("order_date").isNotNull())
              .groupBy("order_date").agg(F.count(F.lit(1)).alias("order_count")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{ORDER_COUNTS}/batch_id={batch_id}")
        if batch_id and batch_id % FULL_EVERY == 0:
            whole = _latest(_count_rows(batch.sparkSession, out_dir, batch_id))
            # one row per date; a single file appears whole or not at all
            whole.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{WHOLE_COUNTS}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(f"order_counts:{out_dir}"))
    return _trigger(writer, available_now, interval).start()


def _batches(spark: SparkSession, path: str) -> tuple[DataFrame, list[int]]:
    """Rows and ids of the batches written below a folder; none if it is not there."""
    schema = "order_date date, order_count bigint, batch_id bigint"
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows, [int(i) for i in re.findall(r"/batch_id=(\d+)/", "\n".join(rows.inputFiles()))]


def _count_rows(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The last table of all dates, if there is one, and what batches wrote after it.

    With ``upto``, the state after that batch, whose own table of all dates is not read.
    """
    whole, kept = _batches(spark, f"{out_dir}/{WHOLE_COUNTS}")
    changed, _ = _batches(spark, f"{out_dir}/{ORDER_COUNTS}")
    last = max((i for i in kept if upto is None or i < upto), default=-1)
    later = F.col("batch_id") > last
    return whole.where(F.col("batch_id") == last).unionByName(
        changed.where(later if upto is None else later & (F.col("batch_id") <= upto)))


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_date").agg(F.max_by("order_count", "batch_id").alias("order_count"))


def read_daily_order_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every date."""
    return _latest(_count_rows(spark, out_dir))
