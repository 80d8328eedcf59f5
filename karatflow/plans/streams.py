"""Continuous jobs run to the end of the available order files.

Each call streams the folder's ``order_lines`` table in a fresh work folder
under the session's checkpoint folder and returns the final result table.
In production the same functions in :mod:`karatflow.streaming.books` run with a
fixed work folder and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.operators import enrich, rollup
from karatflow.plans.rollup import WORK_ORDERS_SQL
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import tables
from karatflow.streaming import books, releases

WORK_ORDER_SCHEMA = ("batch_id bigint, wo_srl string, file_no int, row_no bigint, item_id string, "
                     "ext_item_id string, article_code string, sub_product_code string, "
                     "dia_wt decimal(18,4), diamond_pieces decimal(18,4)")
ERROR_SCHEMA = "batch_id bigint, wo_srl string, wrong_style_code int, error string"
INTAKE_SCHEMA = "hour timestamp, lines bigint, files bigint, books bigint"
RELEASE_SCHEMA = "batch_id bigint, release_no int, released_at timestamp, files int, work_orders bigint, dia_wt decimal(28,4)"

# What the continuous jobs equal once every file has arrived.
STREAM_INTAKE_BY_HOUR_SQL = """
WITH f AS (SELECT batch_id, file_no, row_no, min(received_at) AS t FROM order_lines GROUP BY ALL)
SELECT date_trunc('hour', t AT TIME ZONE 'UTC') AS hour, count(*) AS lines,
  count(DISTINCT (batch_id, file_no)) AS files, count(DISTINCT batch_id) AS books FROM f GROUP BY 1"""


RELEASE_ORDER_BOOKS_SQL = """
WITH times AS (SELECT batch_id, received_at AS t, lead(received_at) OVER (PARTITION BY batch_id ORDER BY received_at) AS next
               FROM (SELECT DISTINCT batch_id, received_at FROM order_lines)),
releases AS (SELECT batch_id, t, row_number() OVER (PARTITION BY batch_id ORDER BY t) AS release_no
             FROM times WHERE next IS NULL OR next > t + INTERVAL 24 HOUR),
arrived AS (SELECT o.* REPLACE ({'batch': o.batch_id, 'release': r.release_no} AS batch_id)
            FROM order_lines o JOIN releases r ON o.batch_id = r.batch_id AND o.received_at <= r.t),
""" + WORK_ORDERS_SQL.replace("order_lines", "arrived") + """,
files AS (SELECT batch_id, count(DISTINCT file_no) AS files FROM arrived GROUP BY 1),
totals AS (SELECT batch_id, count(*) AS work_orders, sum(dia_wt) AS dia_wt FROM work_orders GROUP BY 1)
SELECT r.batch_id, CAST(r.release_no AS INTEGER) AS release_no, r.t + INTERVAL 24 HOUR AS released_at,
  CAST(f.files AS INTEGER) AS files, coalesce(w.work_orders, 0) AS work_orders,
  CAST(coalesce(w.dia_wt, 0) AS DECIMAL(28,4)) AS dia_wt
FROM releases r JOIN files f ON f.batch_id = {'batch': r.batch_id, 'release': r.release_no}
LEFT JOIN totals w ON w.batch_id = f.batch_id
WHERE r.t + INTERVAL 24 HOUR <= (SELECT max(received_at) FROM order_lines)"""


def work_order_rows(lines: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    return rollup.roll_up_work_orders(lines, profile=profile).select(*[c.split()[0] for c in WORK_ORDER_SCHEMA.split(", ")])


def stream_work_orders(spark: SparkSession, folder: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None, profile: Profile = DEFAULT) -> DataFrame:
    """The work-order roll-up maintained from the order stream, late files included."""
    wd = work_dir or books.fresh_work_dir(spark, "work_orders")
    source = books.order_line_stream(spark, tables.table_path(folder, "order_lines"), max_files_per_trigger)
    books.run_book_stream(spark, source, lambda lines: work_order_rows(lines, profile), wd)
    return books.read_result(spark, wd, WORK_ORDER_SCHEMA).select(
        *[c.split()[0] for c in WORK_ORDER_SCHEMA.split(", ")])


def validation_errors(lines: DataFrame, master: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    w = rollup.roll_up_work_orders(lines, ["item_id", "ext_item_id"], profile)
    v = enrich.validate_orders(w, master, profile)
    return v.filter(F.col("error").isNotNull()).select("batch_id", "wo_srl", "wrong_style_code", "error")


def stream_validation_errors(spark: SparkSession, folder: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None, profile: Profile = DEFAULT) -> DataFrame:
    """Validation failures maintained per book from the order stream (static style master)."""
    wd = work_dir or books.fresh_work_dir(spark, "validation_errors")
    master = tables.style_master(spark, folder)
    source = books.order_line_stream(spark, tables.table_path(folder, "order_lines"), max_files_per_trigger)
    books.run_book_stream(spark, source, lambda lines: validation_errors(lines, master, profile), wd)
    return books.read_result(spark, wd, ERROR_SCHEMA).select("batch_id", "wo_srl", "wrong_style_code", "error")


def stream_intake_by_hour(spark: SparkSession, folder: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines, files and books received per hour (UTC), each position counted at its first arrival."""
    wd = work_dir or books.fresh_work_dir(spark, "intake")
    source = books.order_line_stream(spark, tables.table_path(folder, "order_lines"), max_files_per_trigger)
    books.run_intake_stream(spark, source, wd)
    return books.read_result(spark, wd, INTAKE_SCHEMA, "day").select("hour", "lines", "files", "books")


def release_order_books(spark: SparkSession, folder: str, hours: int = 24, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None, profile: Profile = DEFAULT) -> DataFrame:
    """Releases of order books to production: once no file has come for ``hours``, and again after late files.

    :func:`karatflow.streaming.releases.released_orders` reads the work orders of each book's latest release.
    """
    wd = work_dir or books.fresh_work_dir(spark, "releases")
    source = books.order_line_stream(spark, tables.table_path(folder, "order_lines"), max_files_per_trigger)
    releases.run_release_stream(source, wd, lambda lines: work_order_rows(lines, profile), hours, profile=profile)
    return releases.past_releases(books.read_result(spark, wd, RELEASE_SCHEMA), hours).select(*releases.RELEASE_COLUMNS)
