"""Releases of order books to production, maintained from the order-line stream.

A book is released once no line of it has come for some hours, and again, as a whole, after late files.  The last
arrival of every book gives a release that may still lie ahead, so the latest arrival of all books, which serves as
the clock, can be read from the releases themselves.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from karatflow.operators import rollup
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import store
from karatflow.streaming.books import read_books

RELEASE_COLUMNS = ["batch_id", "release_no", "released_at", "files", "work_orders", "dia_wt"]


def _pause(hours: int):
    return F.make_dt_interval(hours=F.lit(hours))


def book_releases(lines: DataFrame, hours: int = 24, profile: Profile = DEFAULT) -> DataFrame:
    """Every release of the books in ``lines``, those ahead included, with what the book held by then.

    A release comes ``hours`` after an arrival that no other one follows within that time.
    """
    by_time = Window.partitionBy("batch_id").orderBy("received_at")
    times = lines.select("batch_id", "received_at").distinct().withColumn("next", F.lead("received_at").over(by_time))
    last = times.where(F.col("next").isNull() | (F.col("next") > F.col("received_at") + _pause(hours)))
    releases = last.select("batch_id", F.row_number().over(by_time).alias("release_no"), F.col("received_at").alias("until"))
    releases = store.materialize(releases, "book_releases")
    held = lines.join(releases, "batch_id").where("received_at <= until")
    files = held.groupBy("batch_id", "release_no", "until").agg(F.count_distinct("file_no").cast("int").alias("files"))
    # Each release is rolled up as a book of its own.
    orders = rollup.roll_up_work_orders(held.withColumn("batch_id", F.struct("batch_id", "release_no")), ["item_id"], profile)
    totals = orders.groupBy("batch_id").agg(F.count("*").alias("work_orders"), F.sum("dia_wt").alias("dia_wt")).select(
        "batch_id.*", "work_orders", "dia_wt")
    return files.join(totals, ["batch_id", "release_no"], "left").select(
        "batch_id", "release_no", (F.col("until") + _pause(hours)).alias("released_at"), "files",
        F.coalesce("work_orders", F.lit(0)).cast("bigint").alias("work_orders"),
        F.coalesce("dia_wt", F.lit(0)).cast("decimal(28,4)").alias("dia_wt"))


def past_releases(releases: DataFrame, hours: int = 24) -> DataFrame:
    """The releases that have happened by the latest arrival of all books."""
    clock = releases.agg((F.max("released_at") - _pause(hours)).alias("clock"))
    return releases.join(F.broadcast(clock), F.col("released_at") <= F.col("clock")).drop("clock")  # one row


def release_batch_writer(work_dir: str, roll_up: Callable[[DataFrame], DataFrame], hours: int = 24, profile: Profile = DEFAULT):
    """``foreachBatch`` function that keeps the releases and the work orders of each book's latest one.

    What has been released is noted after its work orders are written.  A micro-batch that is run again after a
    failure therefore writes the same releases again and leaves none out.
    """
    line_store, release_table, order_table, noted_table = (os.path.join(work_dir, name) for name in ("lines", "result", "orders", "noted"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("book_bucket", store.book_bucket(F.col("batch_id")))
         .write.mode("append").partitionBy("book_bucket").parquet(line_store))
        books = store.materialize(batch.select("batch_id").distinct(), "touched_books")
        if books.isEmpty():
            return
        store.replace_groups(spark, book_releases(read_books(spark, line_store, books), hours, profile), books, release_table)
        past = past_releases(store.read_groups(spark, release_table), hours).select(*RELEASE_COLUMNS)
        latest = past.groupBy("batch_id").agg(F.max(F.struct(*RELEASE_COLUMNS[1:])).alias("r")).select("batch_id", "r.*")
        if store.exists(spark, noted_table):
            latest = latest.join(store.read_groups(spark, noted_table), RELEASE_COLUMNS, "left_anti")
        latest = store.materialize(latest, "new_releases")
        if latest.isEmpty():
            return
        released = latest.select("batch_id", "release_no", (F.col("released_at") - _pause(hours)).alias("until"))
        held = read_books(spark, line_store, released.select("batch_id")).join(released, "batch_id").where("received_at <= until")
        orders = roll_up(held.drop("release_no", "until")).join(released.select("batch_id", "release_no"), "batch_id")
        store.replace_groups(spark, orders, released, order_table)
        store.replace_groups(spark, latest, latest, noted_table)

    return write


def run_release_stream(source: DataFrame, work_dir: str, roll_up: Callable[[DataFrame], DataFrame], hours: int = 24,
                       available_now: bool = True, profile: Profile = DEFAULT):
    """Start (and with ``available_now`` finish) the releases under ``work_dir``; the same folder resumes them."""
    query = (source.writeStream.foreachBatch(release_batch_writer(work_dir, roll_up, hours, profile))
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    started = (query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")).start()
    if available_now:
        started.awaitTermination()
    return started


def released_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """The work orders that production works from: those of each book's latest release."""
    return store.read_groups(spark, os.path.join(work_dir, "orders"))
