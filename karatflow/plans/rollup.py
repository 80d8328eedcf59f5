"""Roll-up jobs over a folder of tables: work orders, their parts and book summaries.

Each job takes ``(spark, folder)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over the tables (as views of
their names); the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.functions.dates import moment
from karatflow.operators import rollup
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import tables
from karatflow.sources import store as tables_store

# Shared SQL: distinct positions, and positions without each book's last four.
POSITIONS_SQL = """
pos AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, file_no, row_no ORDER BY received_at) AS rn_
    FROM order_lines) WHERE rn_ = 1
),
trimmed AS (
  SELECT * EXCLUDE (back_) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY file_no DESC, row_no DESC) AS back_ FROM pos)
  WHERE back_ > 4
)"""

WEIGHT_SQL = "TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(30,10))"

WORK_ORDERS_SQL = POSITIONS_SQL + """,
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, wo_srl ORDER BY file_no, row_no) AS k_ FROM trimmed
),
tot AS (
  SELECT batch_id, wo_srl,
    sum(CASE WHEN item_id_stone = 'DRD-IGI' THEN """ + WEIGHT_SQL.format(c="qty_1") + """ END) AS wt_,
    sum(CASE WHEN item_id_stone = 'DRD-IGI' THEN """ + WEIGHT_SQL.format(c="pds_cw_qty") + """ END) AS pcs_
  FROM trimmed GROUP BY batch_id, wo_srl
),
work_orders AS (
  SELECT f.batch_id, f.wo_srl, f.file_no, f.row_no, f.item_id, f.ext_item_id, f.article_code,
    f.sub_product_code,
    CAST(CASE WHEN f.wo_srl IS NULL THEN 0 ELSE round_even(coalesce(t.wt_, 0), 4) END AS DECIMAL(18,4)) AS dia_wt,
    CAST(CASE WHEN f.wo_srl IS NULL THEN 0 ELSE round_even(coalesce(t.pcs_, 0), 4) END AS DECIMAL(18,4))
      AS diamond_pieces,
    f.received_at
  FROM firsts f JOIN tot t ON f.batch_id = t.batch_id AND f.wo_srl IS NOT DISTINCT FROM t.wo_srl
  WHERE f.k_ = 1 AND f.item_id IS NOT NULL
)"""

ROLL_UP_WORK_ORDERS_SQL = "WITH " + WORK_ORDERS_SQL + """
SELECT batch_id, wo_srl, file_no, row_no, item_id, ext_item_id, article_code, sub_product_code, dia_wt,
  diamond_pieces FROM work_orders"""

TRIM_FOOTER_SQL = """
WITH p AS (SELECT DISTINCT batch_id, file_no, row_no FROM order_lines)
SELECT * FROM (
  SELECT batch_id, file_no, row_no,
    CAST(row_number() OVER (PARTITION BY batch_id ORDER BY file_no DESC, row_no DESC) AS INTEGER) AS rank
  FROM p) WHERE rank <= 4"""

STONE_TOTALS_SQL = "WITH " + POSITIONS_SQL + """
SELECT batch_id, wo_srl, count(*) AS stone_lines,
  CAST(round_even(coalesce(sum(""" + WEIGHT_SQL.format(c="qty_1") + """), 0), 4) AS DECIMAL(18,4)) AS dia_wt,
  CAST(round_even(coalesce(sum(""" + WEIGHT_SQL.format(c="pds_cw_qty") + """), 0), 4) AS DECIMAL(18,4))
    AS diamond_pieces
FROM trimmed WHERE item_id_stone = 'DRD-IGI' AND wo_srl IS NOT NULL
GROUP BY batch_id, wo_srl"""

FIRST_LINE_PER_ORDER_SQL = "WITH " + POSITIONS_SQL + """
SELECT batch_id, wo_srl, file_no, row_no, item_id, ext_item_id, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, wo_srl ORDER BY file_no, row_no) AS k_,
    count(*) OVER (PARTITION BY batch_id, wo_srl) AS lines
  FROM trimmed) WHERE k_ = 1"""

ATTACH_STONE_TOTALS_SQL = "WITH " + POSITIONS_SQL + """,
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, wo_srl ORDER BY file_no, row_no) AS k_
      FROM trimmed) WHERE k_ = 1),
s AS (SELECT batch_id, wo_srl,
  CAST(round_even(coalesce(sum(""" + WEIGHT_SQL.format(c="qty_1") + """), 0), 4) AS DECIMAL(18,4)) AS dia_wt,
  CAST(round_even(coalesce(sum(""" + WEIGHT_SQL.format(c="pds_cw_qty") + """), 0), 4) AS DECIMAL(18,4)) AS pcs
  FROM trimmed WHERE item_id_stone = 'DRD-IGI' AND wo_srl IS NOT NULL GROUP BY batch_id, wo_srl)
SELECT f.batch_id, f.wo_srl, f.file_no, f.row_no, f.item_id,
  coalesce(s.dia_wt, 0)::DECIMAL(18,4) AS dia_wt, coalesce(s.pcs, 0)::DECIMAL(18,4) AS diamond_pieces
FROM f LEFT JOIN s ON f.batch_id = s.batch_id AND f.wo_srl = s.wo_srl"""

DROP_MISSING_ITEMS_SQL = "WITH " + POSITIONS_SQL + """
SELECT batch_id, wo_srl, file_no, row_no, later_code FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, wo_srl ORDER BY file_no, row_no) AS k_,
    bool_or(item_id IS NOT NULL) OVER (PARTITION BY batch_id, wo_srl) AS later_code
  FROM trimmed) WHERE k_ = 1 AND item_id IS NULL"""

ORDER_BOOK_SUMMARY_SQL = "WITH " + WORK_ORDERS_SQL + """,
b AS (SELECT batch_id, CAST(count(DISTINCT file_no) AS INTEGER) AS files, min(received_at) AS first_received,
        max(received_at) AS last_received, count(DISTINCT (file_no, row_no)) AS positions
      FROM order_lines GROUP BY batch_id),
w AS (SELECT batch_id, count(*) AS n, sum(dia_wt) AS wt FROM work_orders GROUP BY batch_id)
SELECT b.batch_id, b.files, b.first_received, b.last_received, b.positions,
  coalesce(w.n, 0) AS work_orders, CAST(coalesce(w.wt, 0) AS DECIMAL(28,4)) AS dia_wt
FROM b LEFT JOIN w ON b.batch_id = w.batch_id"""

REPEATED_POSITIONS_SQL = """
WITH r AS (SELECT batch_id, file_no, row_no, count(*) AS n FROM order_lines GROUP BY ALL)
SELECT batch_id, file_no, count(*) AS positions, count(*) FILTER (WHERE n > 1) AS repeated,
  CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM r GROUP BY batch_id, file_no HAVING count(*) FILTER (WHERE n > 1) > 0"""

UPSERT_WORK_ORDERS_SQL = "WITH " + WORK_ORDERS_SQL + """
SELECT batch_id, wo_srl, file_no, row_no, item_id, ext_item_id, dia_wt, diamond_pieces FROM work_orders
WHERE batch_id IN (SELECT batch_id FROM order_lines WHERE received_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00')"""

_COMPARED = ("item_id", "ext_item_id", "article_code", "sub_product_code", "dia_wt", "diamond_pieces")
LATE_FILE_CHANGES_SQL = """
WITH starts AS (SELECT batch_id, min(received_at) + INTERVAL 24 HOUR AS late FROM order_lines GROUP BY batch_id),
early_lines AS (SELECT l.* FROM order_lines l JOIN starts s USING (batch_id) WHERE l.received_at < s.late),
a AS (WITH """ + WORK_ORDERS_SQL.replace("FROM order_lines", "FROM early_lines") + """ SELECT * FROM work_orders),
b AS (WITH """ + WORK_ORDERS_SQL + """ SELECT * FROM work_orders)
SELECT coalesce(a.batch_id, b.batch_id) AS batch_id, coalesce(a.wo_srl, b.wo_srl) AS wo_srl,
  CASE WHEN a.batch_id IS NULL THEN 'added' WHEN b.batch_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.item_id AS item_id_before, b.item_id AS item_id_after,
  a.ext_item_id AS ext_item_id_before, b.ext_item_id AS ext_item_id_after,
  a.dia_wt AS dia_wt_before, b.dia_wt AS dia_wt_after,
  a.diamond_pieces AS diamond_pieces_before, b.diamond_pieces AS diamond_pieces_after
FROM a FULL JOIN b ON a.batch_id = b.batch_id AND coalesce(a.wo_srl, '<none>') = coalesce(b.wo_srl, '<none>')
WHERE a.batch_id IS NULL OR b.batch_id IS NULL OR """ + " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _COMPARED)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_lines(spark, folder)


def roll_up_work_orders(spark: SparkSession, folder: str, profile: Profile = DEFAULT, out: str | None = None) -> DataFrame:
    """Work orders of every order book: footers trimmed, first lines, certified diamond totals.

    They are written as a table for later jobs, to ``out`` or a new shared folder, and read back.
    """
    rows = rollup.roll_up_work_orders(_lines(spark, folder), profile=profile).select(
        "batch_id", "wo_srl", "file_no", "row_no", "item_id", "ext_item_id", "article_code",
        "sub_product_code", "dia_wt", "diamond_pieces")
    return tables_store.save_table(rows, out, "work_orders")


def trim_footer(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """The footer positions of each order book (rank 1 is the last position)."""
    return rollup.footer_positions(_lines(spark, folder), profile).select(
        "batch_id", "file_no", "row_no", F.col("rank").cast("int").alias("rank"))


def _trimmed(spark: SparkSession, folder: str, columns: list[str], profile: Profile) -> DataFrame:
    return rollup.trim_footer(_lines(spark, folder), profile, columns)


def stone_totals(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Certified diamond weight, pieces and line count per work order."""
    t = _trimmed(spark, folder, ["wo_srl", "item_id_stone", "qty_1", "pds_cw_qty"], profile)
    return rollup.stone_totals(t, profile).select("batch_id", "wo_srl", "stone_lines", "dia_wt", "diamond_pieces")


def first_line_per_order(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """The first whole line of each work order, before orders without item codes are dropped."""
    t = _trimmed(spark, folder, ["wo_srl", "item_id", "ext_item_id"], profile)
    return rollup.first_line_per_order(t).select(
        "batch_id", "wo_srl", "file_no", "row_no", "item_id", "ext_item_id", "lines")


def attach_stone_totals(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Every work order's first line with its diamond totals (0 without certified lines).

    Computed by the roll-up's single aggregate, which carries the first line and
    the sums together; it equals a left join of the first lines to the totals.
    """
    t = _trimmed(spark, folder, ["wo_srl", "item_id", "item_id_stone", "qty_1", "pds_cw_qty"], profile)
    return rollup.work_order_lines(t, ["item_id"], profile).select(
        "batch_id", "wo_srl", "file_no", "row_no", "item_id", "dia_wt", "diamond_pieces")


def drop_missing_items(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders dropped because their first line has no item code."""
    t = _trimmed(spark, folder, ["wo_srl", "item_id"], profile)
    return rollup.drop_missing_items(t)


def order_book_summary(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """One line per order book: files, arrival span, positions, work orders and carats."""
    lines = _lines(spark, folder)
    per_file = (lines.groupBy("batch_id", "file_no", "row_no")
                .agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi"))
                .groupBy("batch_id", "file_no")
                .agg(F.count("*").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    books = per_file.groupBy("batch_id").agg(
        F.count("*").cast("int").alias("files"), F.min("lo").alias("first_received"),
        F.max("hi").alias("last_received"), F.sum("n").alias("positions"))
    orders = (rollup.roll_up_work_orders(lines, profile=profile)
              .groupBy("batch_id").agg(F.count("*").alias("wo"), F.sum("dia_wt").alias("wt")))
    return books.join(orders, "batch_id", "left").select(
        "batch_id", "files", "first_received", "last_received", "positions",
        F.coalesce("wo", F.lit(0)).alias("work_orders"),
        F.coalesce("wt", F.lit(0)).cast("decimal(28,4)").alias("dia_wt"))


def repeated_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Order files loaded more than once: positions that occur as several identical rows."""
    counts = _lines(spark, folder).groupBy("batch_id", "file_no", "row_no").count()
    return (counts.groupBy("batch_id", "file_no").agg(
        F.count("*").alias("positions"),
        F.count_if(F.col("count") > 1).alias("repeated"),
        F.sum(F.col("count") - 1).cast("bigint").alias("extra_rows"))
        .filter(F.col("repeated") > 0))


DEFAULT_SINCE = "2026-07-01 00:00:00"


def touched_books(lines: DataFrame, since: str) -> DataFrame:
    """Books with any line received at or after ``since`` (UTC unless it names a zone)."""
    return lines.filter(F.col("received_at") >= moment(since)).select("batch_id").distinct()


def upsert_work_orders(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE,
                       store: str | None = None, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders of the books touched since ``since``, recomputed over all their lines.

    The rows replace those books in the stored work-order table ``store``, by default a new one
    (see :func:`karatflow.sources.store.replace_groups`), and are read back from it.
    """
    lines = _lines(spark, folder)
    touched = touched_books(lines, since)
    book_lines = lines.join(touched, "batch_id", "left_semi")
    rows = rollup.roll_up_work_orders(book_lines, profile=profile).select(
        "batch_id", "wo_srl", "file_no", "row_no", "item_id", "ext_item_id", "dia_wt", "diamond_pieces")
    store = store or tables_store.scratch_path(spark, "work_order_books")
    tables_store.replace_groups(spark, rows, touched, store)
    return tables_store.read_groups(spark, store).join(touched, "batch_id", "left_semi").select(*rows.columns)


def late_file_changes(spark: SparkSession, folder: str, hours: int = 24, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders that files arriving ``hours`` or more after a book's first line added, removed or changed.

    Only books with late lines are rolled up, once without and once with those lines.
    """
    lines = _lines(spark, folder)
    received = F.col("received_at")
    books = lines.groupBy("batch_id").agg(
        (F.min(received) + F.make_dt_interval(hours=F.lit(hours))).alias("late"), F.max(received).alias("last"),
        F.bool_or(received.isNull()).alias("undated"))
    late = books.filter((F.col("last") >= F.col("late")) | F.col("undated")).select("batch_id", "late")
    late = tables_store.materialize(late, "late_books")
    whole = lines.join(late, "batch_id")

    def version(name: str, of: DataFrame) -> DataFrame:
        return rollup.roll_up_work_orders(of.drop("late"), profile=profile).select(
            *rollup.ORDER_KEY, F.lit(name).alias("version"), F.struct(*_COMPARED).alias("order"))

    both = version("before", whole.filter(received < F.col("late"))).union(version("after", whole))
    pick = lambda name: F.max(F.when(F.col("version") == name, F.col("order"))).alias(name)
    before, after = F.col("before"), F.col("after")
    change = (F.when(before.isNull(), "added").when(after.isNull(), "removed")
              .when(~before.eqNullSafe(after), "changed"))
    return (both.groupBy(*rollup.ORDER_KEY).agg(pick("before"), pick("after"))
            .withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*rollup.ORDER_KEY, "change", *[
                F.col(f"{v}.{c}").alias(f"{c}_{v}") for c in ("item_id", "ext_item_id", "dia_wt", "diamond_pieces")
                for v in ("before", "after")]))
