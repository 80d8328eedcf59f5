"""Continuous jobs over the order-line stream, kept per order book.

Order files arrive as new Parquet files of order lines.  Each micro-batch
(``foreachBatch``) appends its lines to a line store partitioned by a hash
bucket of the book, finds the books it touched, recomputes the result of those
books from all their stored lines (a late file changes its own book's footer,
first lines and totals) and adds a new version of exactly those books to the result table.

Restart safety: offsets are committed only after a micro-batch's writes finish.
A micro-batch that is run again after a failure appends lines that are already
stored; they are copies at the same positions, which every computation counts
once, and the book replacement is idempotent.  Nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.functions import dates
from karatflow.sources import store
from karatflow.sources.tables import SCHEMAS


def order_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines as a stream of Parquet files: a folder of files, or one table file of a folder."""
    reader = spark.readStream.schema(SCHEMAS["order_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + "*"))
    return reader.parquet(path)


def _buckets(rows: DataFrame) -> list[int]:
    """The store buckets that hold the rows' books: at most as many numbers as there are buckets."""
    return [r[0] for r in rows.select(store.book_bucket(F.col("batch_id"))).distinct().collect()]


def read_books(spark: SparkSession, line_store: str, books: DataFrame) -> DataFrame:
    """All stored lines of the given books; only the folders of their buckets are read."""
    stored = spark.read.parquet(line_store).filter(F.col("book_bucket").isin(_buckets(books)))
    return stored.join(books, "batch_id", "left_semi").drop("book_bucket")


def book_batch_writer(line_store: str, result_table: str, compute: Callable[[DataFrame], DataFrame]):
    """The ``foreachBatch`` function that keeps ``result_table`` equal to ``compute`` over all lines."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("book_bucket", store.book_bucket(F.col("batch_id")))
         .write.mode("append").partitionBy("book_bucket").parquet(line_store))
        books = store.materialize(batch.select("batch_id").distinct(), "touched_books")
        if not books.isEmpty():
            store.replace_groups(spark, compute(read_books(spark, line_store, books)), books, result_table)

    return write


def run_book_stream(spark: SparkSession, source: DataFrame, compute: Callable[[DataFrame], DataFrame],
                    work_dir: str, available_now: bool = True):
    """Start (and with ``available_now`` finish) a per-book stream under ``work_dir``.

    ``work_dir`` holds the checkpoint, the line store and the result table; run
    again with the same folder to resume from the last committed micro-batch.
    """
    writer = book_batch_writer(os.path.join(work_dir, "lines"), os.path.join(work_dir, "result"), compute)
    query = (source.writeStream.foreachBatch(writer)
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def read_result(spark: SparkSession, work_dir: str, schema: str, key: str = "batch_id") -> DataFrame:
    """The result table of a stream (empty with ``schema`` before any data arrived)."""
    path = os.path.join(work_dir, "result")
    return store.read_groups(spark, path, key) if store.exists(spark, path) else spark.createDataFrame([], schema)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one stream run under the session's shared checkpoint folder."""
    return store.scratch_path(spark, f"streams/{name}")


# ---- hourly intake ---------------------------------------------------------------------------

POSITION = ["batch_id", "file_no", "row_no"]


def intake_batch_writer(position_store: str, result_table: str):
    """``foreachBatch`` function keeping per-hour intake counts over first arrivals of positions.

    New positions are stored first.  Then all days on which the batch's positions first arrived
    are counted anew, also where a stopped run had stored the positions but not the counts.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        arrived = (batch.groupBy(*POSITION).agg(F.min("received_at").alias("received_at"))
                   .withColumns({"day": dates.utc_date(F.col("received_at")), "book_bucket": store.book_bucket(F.col("batch_id"))}))
        arrived = store.materialize(arrived, "arrived_positions")
        if arrived.isEmpty():
            return
        buckets = _buckets(arrived)
        firsts = arrived
        if store.exists(spark, position_store):
            known = spark.read.parquet(position_store).filter(F.col("book_bucket").isin(buckets))
            firsts = arrived.join(known.select(*POSITION), POSITION, "left_anti")
        # One file per bucket, in order of days: readers of some days skip the rest by the files' statistics.
        (firsts.repartition("book_bucket").sortWithinPartitions("book_bucket", "day")
         .write.mode("append").partitionBy("book_bucket").parquet(position_store))
        stored = spark.read.parquet(position_store)
        own = stored.filter(F.col("book_bucket").isin(buckets)).join(arrived.select(*POSITION), POSITION, "left_semi")
        days = store.materialize(own.select("day").distinct(), "touched_days")
        first, last = days.agg(F.min("day"), F.max("day")).first()
        hourly = (stored.filter(F.col("day").between(first, last)).join(days, "day", "left_semi").groupBy("day", dates.utc_hour(F.col("received_at")).alias("hour"))
                  .agg(F.count("*").alias("lines"),
                       F.count_distinct("batch_id", "file_no").alias("files"),
                       F.count_distinct("batch_id").alias("books")))
        store.replace_groups(spark, hourly, days, result_table, "day")

    return write


def run_intake_stream(spark: SparkSession, source: DataFrame, work_dir: str, available_now: bool = True):
    writer = intake_batch_writer(os.path.join(work_dir, "positions"), os.path.join(work_dir, "result"))
    query = (source.writeStream.foreachBatch(writer)
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started
