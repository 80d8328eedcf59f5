"""Continuous jobs: after all files arrive (in several micro-batches, with a restart) they equal the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from sqlcheck import assert_same
from karatflow.plans import orders, rollup, streams
from karatflow.sources import store, tables
from karatflow.streaming import books, releases


def _split_by_day(spark, folder, out):
    """Write the order lines as one file per arrival day, files named in arrival order."""
    lines = tables.order_lines(spark, folder)
    days = sorted(r.d for r in lines.select(F.to_date("received_at").alias("d")).distinct().collect())
    for i, d in enumerate(days):
        lines.filter(F.to_date("received_at") == d).coalesce(1).write.parquet(os.path.join(out, f"staging/{i:05d}"))
    return days


def _publish(out, lo, hi):
    staging = os.path.join(out, "staging")
    target = os.path.join(out, "incoming")
    os.makedirs(target, exist_ok=True)
    for i in range(lo, hi):
        src = os.path.join(staging, f"{i:05d}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(target, f"{i:05d}-{f}"))


def test_stream_work_orders_with_restart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="kf-stream-")
    days = _split_by_day(spark, folder, out)
    half = len(days) // 2
    work = os.path.join(out, "work")
    _publish(out, 0, half)
    source = books.order_line_stream(spark, os.path.join(out, "incoming"), max_files_per_trigger=7)
    books.run_book_stream(spark, source, streams.work_order_rows, work)
    _publish(out, half, len(days))
    source = books.order_line_stream(spark, os.path.join(out, "incoming"), max_files_per_trigger=7)
    books.run_book_stream(spark, source, streams.work_order_rows, work)
    got = books.read_result(spark, work, streams.WORK_ORDER_SCHEMA).select(
        *rollup.roll_up_work_orders(spark, folder).columns)
    want = rollup.roll_up_work_orders(spark, folder)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_validation_errors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = streams.stream_validation_errors(spark, folder)
    want = orders.validate_orders(spark, folder).filter(F.col("error").isNotNull())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_intake_by_hour(spark):
    from sqlcheck import duck_for

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = streams.stream_intake_by_hour(spark, folder)
    assert_same(got, duck_for(folder), """
        WITH f AS (SELECT batch_id, file_no, row_no, min(received_at) AS t FROM order_lines GROUP BY ALL)
        SELECT date_trunc('hour', t AT TIME ZONE 'UTC') AS hour, count(*) AS lines,
          count(DISTINCT (batch_id, file_no)) AS files, count(DISTINCT batch_id) AS books FROM f GROUP BY 1""")


def test_intake_stores_one_file_per_bucket(spark, folder):
    work = os.path.join(tempfile.mkdtemp(prefix="kf-intake-"), "work")
    streams.stream_intake_by_hour(spark, folder, work)
    stored = [f for _, _, files in os.walk(os.path.join(work, "positions")) for f in files if f.endswith(".parquet")]
    assert 1 < len(stored) <= store.BUCKETS


def test_release_order_books(spark, duck, folder):
    assert_same(streams.release_order_books(spark, folder), duck, streams.RELEASE_ORDER_BOOKS_SQL)


def test_releases_survive_a_restart_and_late_files(spark):
    from sqlcheck import duck_for

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="kf-stream-")
    days = _split_by_day(spark, folder, out)
    work = os.path.join(out, "work")
    for lo, hi in ((0, len(days) // 2), (len(days) // 2, len(days))):
        _publish(out, lo, hi)
        source = books.order_line_stream(spark, os.path.join(out, "incoming"), max_files_per_trigger=9)
        releases.run_release_stream(source, work, streams.work_order_rows)
    got = releases.past_releases(books.read_result(spark, work, streams.RELEASE_SCHEMA)).select(*releases.RELEASE_COLUMNS)
    assert_same(got, duck_for(folder), streams.RELEASE_ORDER_BOOKS_SQL)
    latest = {r.batch_id: (r.release_no, r.work_orders) for r in got.orderBy("release_no").collect() if r.work_orders}
    orders = releases.released_orders(spark, work).groupBy("batch_id", "release_no").count().collect()
    assert {r.batch_id: (r.release_no, r["count"]) for r in orders} == latest
