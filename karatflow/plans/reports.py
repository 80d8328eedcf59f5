"""Planning and monitoring reports over the work-order roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from karatflow.functions import codes, dates
from karatflow.operators import rollup
from karatflow.plans.decode import DELIVERY_DATE_SQL_EXPR, GRADE_LABEL_SQL_EXPR, METAL_SQL_EXPR
from karatflow.plans.rollup import WEIGHT_SQL, WORK_ORDERS_SQL
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import tables

DELIVERY_SCHEDULE_SQL = "WITH " + WORK_ORDERS_SQL + f""",
f AS (SELECT DISTINCT batch_id, file_no, row_no, target_date FROM order_lines)
SELECT CAST({DELIVERY_DATE_SQL_EXPR.replace('target_date', 'f.target_date')} - INTERVAL 5 DAY AS DATE) AS production_date,
  {METAL_SQL_EXPR.replace('item_id', 'w.item_id')} AS metal, count(*) AS work_orders,
  CAST(sum(w.dia_wt) AS DECIMAL(28,4)) AS dia_wt
FROM work_orders w JOIN f ON w.batch_id = f.batch_id AND w.file_no = f.file_no AND w.row_no = f.row_no
GROUP BY ALL"""

_MONTH_SQL = """,
book_month AS (SELECT batch_id, CAST(date_trunc('month', min(received_at) AT TIME ZONE 'UTC') AS DATE) AS month
               FROM order_lines GROUP BY batch_id),
styled AS (SELECT w.*, b.month FROM work_orders w JOIN book_month b USING (batch_id) WHERE w.ext_item_id IS NOT NULL)"""

TOP_STYLES_BY_MONTH_SQL = "WITH " + WORK_ORDERS_SQL + _MONTH_SQL + """,
per_style AS (SELECT month, ext_item_id, count(*) AS work_orders, CAST(sum(dia_wt) AS DECIMAL(28,4)) AS dia_wt
              FROM styled GROUP BY ALL)
SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY work_orders DESC, ext_item_id) AS INTEGER) AS rank,
    ext_item_id, work_orders, dia_wt FROM per_style) WHERE rank <= 20"""

APPROX_DISTINCT_STYLES_EXACT_SQL = "WITH " + WORK_ORDERS_SQL + _MONTH_SQL + f"""
SELECT month, {METAL_SQL_EXPR} AS metal, CAST(count(DISTINCT ext_item_id) AS DOUBLE) AS styles_est,
  count(*) AS work_orders FROM styled GROUP BY ALL"""

METAL_GRADE_SUMMARY_SQL = "WITH " + WORK_ORDERS_SQL + f"""
SELECT batch_id, {METAL_SQL_EXPR} AS metal, {GRADE_LABEL_SQL_EXPR} AS grade_label, count(*) AS work_orders,
  CAST(sum(dia_wt) AS DECIMAL(28,4)) AS dia_wt, CAST(sum(diamond_pieces) AS DECIMAL(28,4)) AS diamond_pieces
FROM work_orders GROUP BY ALL"""

_TOTAL_SQL = "CAST(round_even(sum(coalesce(" + WEIGHT_SQL + ", 0)), 4) AS DECIMAL(28,4))"
MATERIAL_REQUIREMENTS_SQL = "WITH " + WORK_ORDERS_SQL + f""",
f AS (SELECT DISTINCT batch_id, file_no, row_no, target_date, min_wt, max_wt FROM order_lines),
due AS (
  SELECT w.batch_id, w.wo_srl, {METAL_SQL_EXPR.replace('item_id', 'w.item_id')} AS metal, f.min_wt, f.max_wt,
    CAST(date_trunc('month', {DELIVERY_DATE_SQL_EXPR.replace('target_date', 'f.target_date')} - INTERVAL 5 DAY) AS DATE)
      AS production_month
  FROM work_orders w JOIN f ON w.batch_id = f.batch_id AND w.file_no = f.file_no AND w.row_no = f.row_no)
SELECT production_month, 'metal' AS kind, metal AS material, {_TOTAL_SQL.format(c='min_wt')} AS grams_min,
  {_TOTAL_SQL.format(c='max_wt')} AS grams_max, NULL::DECIMAL(28,4) AS carats, NULL::DECIMAL(28,4) AS pieces
FROM due GROUP BY ALL
UNION ALL
SELECT d.production_month, 'stone', t.item_id_stone, NULL, NULL, {_TOTAL_SQL.format(c='t.qty_1')},
  {_TOTAL_SQL.format(c='t.pds_cw_qty')}
FROM trimmed t JOIN due d ON t.batch_id = d.batch_id AND t.wo_srl IS NOT DISTINCT FROM d.wo_srl
WHERE t.item_id_stone IS NOT NULL GROUP BY d.production_month, t.item_id_stone"""


def _orders(spark: SparkSession, folder: str, columns: list[str], profile: Profile) -> DataFrame:
    return rollup.roll_up_work_orders(tables.order_lines(spark, folder), columns, profile)


def delivery_schedule(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders and carats due per production date and metal."""
    w = _orders(spark, folder, ["item_id", "target_date"], profile)
    prod = F.date_sub(dates.parse_delivery_date(F.col("target_date")), profile.lead_days)
    return (w.groupBy(prod.alias("production_date"), codes.metal(F.col("item_id"), profile).alias("metal"))
            .agg(F.count("*").alias("work_orders"), F.sum("dia_wt").cast("decimal(28,4)").alias("dia_wt")))


def styled_orders(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders with a style code and the month their book was first received (UTC)."""
    lines = tables.order_lines(spark, folder)
    months = lines.groupBy("batch_id").agg(F.trunc(dates.utc_date(F.min("received_at")), "month").alias("month"))
    w = rollup.roll_up_work_orders(lines, ["item_id", "ext_item_id"], profile)
    return w.filter(F.col("ext_item_id").isNotNull()).join(months, "batch_id")


def top_styles_by_month(spark: SparkSession, folder: str, k: int = 20, profile: Profile = DEFAULT) -> DataFrame:
    """The ``k`` most ordered styles per month of receipt (ties by style code)."""
    per_style = styled_orders(spark, folder, profile).groupBy("month", "ext_item_id").agg(
        F.count("*").alias("work_orders"), F.sum("dia_wt").cast("decimal(28,4)").alias("dia_wt"))
    w = Window.partitionBy("month").orderBy(F.col("work_orders").desc(), F.col("ext_item_id"))
    return (per_style.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("month", "rank", "ext_item_id", "work_orders", "dia_wt"))


def approx_distinct_styles(spark: SparkSession, folder: str, lg_k: int = 16, profile: Profile = DEFAULT) -> DataFrame:
    """Estimated distinct styles per month and metal, exact work-order counts.

    A mergeable HyperLogLog sketch (2^lg_k buckets, about 0.4% relative error at
    the default) is built per group with partial aggregation; small groups stay
    in the sketch's exact list mode, so a handful of styles is counted exactly.
    The sketch skips empty text, so an empty style code is counted on the side.
    """
    s = styled_orders(spark, folder, profile)
    has_empty = F.max((F.col("ext_item_id") == "").cast("int"))
    return (s.groupBy("month", codes.metal(F.col("item_id"), profile).alias("metal"))
            .agg((F.hll_sketch_estimate(F.hll_sketch_agg("ext_item_id", lg_k)) + has_empty)
                 .cast("double").alias("styles_est"),
                 F.count("*").alias("work_orders")))


def metal_grade_summary(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Per order book: work orders and diamond carats by metal and diamond grade."""
    w = _orders(spark, folder, ["item_id"], profile)
    item = F.col("item_id")
    return (w.groupBy("batch_id", codes.metal(item, profile).alias("metal"),
                      codes.grade_label(item, profile).alias("grade_label"))
            .agg(F.count("*").alias("work_orders"), F.sum("dia_wt").cast("decimal(28,4)").alias("dia_wt"),
                 F.sum("diamond_pieces").cast("decimal(28,4)").alias("diamond_pieces")))


def material_requirements(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Metal grams, stone carats and stone pieces that the work orders need per production month.

    Stone lines are summed per work order and stone before they meet the order's month, so the
    lines of a huge order never travel to one task.
    """
    lines = tables.order_lines(spark, folder)
    read = lambda c: F.coalesce(rollup.read_weight(F.col(c)), F.lit(0))
    total = lambda c: F.bround(F.sum(c), 4).cast("decimal(28,4)")
    none = F.lit(None).cast("decimal(28,4)")
    month = F.trunc(F.date_sub(dates.parse_delivery_date(F.col("target_date")), profile.lead_days), "month")
    due = rollup.roll_up_work_orders(lines, ["item_id", "target_date", "min_wt", "max_wt"], profile).select(
        "batch_id", "wo_srl", month.alias("production_month"), codes.metal(F.col("item_id"), profile).alias("material"),
        "min_wt", "max_wt")
    metals = due.groupBy("production_month", F.lit("metal").alias("kind"), "material").agg(
        total(read("min_wt")).alias("grams_min"), total(read("max_wt")).alias("grams_max"),
        F.first(none).alias("carats"), F.first(none).alias("pieces"))
    trimmed = rollup.trim_footer(lines, profile, ["wo_srl", "item_id_stone", "qty_1", "pds_cw_qty"])
    stones = trimmed.filter(F.col("item_id_stone").isNotNull()).groupBy(
        F.col("batch_id").alias("book"), F.col("wo_srl").alias("order"), F.col("item_id_stone").alias("stone")).agg(
        F.sum(read("qty_1")).alias("carats"), F.sum(read("pds_cw_qty")).alias("pieces"))
    needed = stones.join(due, (F.col("book") == F.col("batch_id")) & F.col("order").eqNullSafe(F.col("wo_srl")))
    return metals.unionByName(needed.groupBy("production_month", F.lit("stone").alias("kind"),
                                             F.col("stone").alias("material")).agg(
        F.first(none).alias("grams_min"), F.first(none).alias("grams_max"),
        total("carats").alias("carats"), total("pieces").alias("pieces")))
