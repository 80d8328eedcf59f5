"""Per-book column jobs: sparse-column decisions, whole-column fallbacks, export defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.operators import columns as colops
from karatflow.operators import rollup
from karatflow.plans.rollup import POSITIONS_SQL
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import tables
from karatflow.sources.tables import ORDER_TEXT_COLUMNS

POS = ["batch_id", "file_no", "row_no"]

DROP_SPARSE_COLUMNS_SQL = "WITH " + POSITIONS_SQL + """,
c AS (SELECT batch_id, count(*) AS row_count, """ + ", ".join(
    f"count({c}) AS {c}" for c in ORDER_TEXT_COLUMNS) + """ FROM trimmed GROUP BY batch_id)
SELECT batch_id, column_name, row_count, non_null, non_null * 100 > row_count AS kept
FROM (UNPIVOT c ON """ + ", ".join(ORDER_TEXT_COLUMNS) + """ INTO NAME column_name VALUE non_null)"""


def drop_sparse_columns(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Per order book, which order columns are filled enough to keep after footer trimming."""
    trimmed = rollup.trim_footer(tables.order_lines(spark, folder), profile, list(ORDER_TEXT_COLUMNS))
    return colops.drop_sparse_columns(trimmed, profile).select(
        "batch_id", "column_name", "row_count", "non_null", "kept")


APPLY_COLUMN_FALLBACKS_SQL = """
WITH l AS (SELECT DISTINCT batch_id, file_no, row_no, item_id, ext_item_id, quality, code, work_order_id
           FROM order_lines),
a AS (SELECT batch_id, count(item_id) > 0 AS hi, count(quality) > 0 AS hq, count(work_order_id) > 0 AS hw
      FROM l GROUP BY batch_id)
SELECT l.batch_id, l.file_no, l.row_no,
  CASE WHEN a.hi THEN l.item_id ELSE l.ext_item_id END AS item_id,
  CASE WHEN a.hq THEN l.quality ELSE l.code END AS quality,
  coalesce(CASE WHEN a.hq THEN l.quality ELSE l.code END, '') AS stone_quality,
  CASE WHEN a.hw THEN l.work_order_id ELSE '' END AS jobworknumber
FROM l JOIN a ON l.batch_id = a.batch_id"""


def apply_column_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with whole missing columns filled from their stand-ins, per order book."""
    lines = rollup.distinct_positions(tables.order_lines(spark, folder),
                                      ["item_id", "ext_item_id", "quality", "code", "work_order_id"])
    return colops.apply_column_fallbacks(lines).select(
        *POS, "item_id", "quality", "stone_quality", "jobworknumber")


ENSURE_COLUMNS_SQL = """
SELECT DISTINCT batch_id, file_no, row_no, 1 AS order_qty, 1 AS order_item_pcs, 0 AS checking_set,
  '' AS stock_type, '' AS make_type, '' AS design_production_instruction, '' AS certificate,
  '' AS basestoneminwt, '' AS basestonemaxwt, '' AS set_price
FROM order_lines"""


def ensure_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with the export columns its order book never carries, at their defaults."""
    lines = rollup.distinct_positions(tables.order_lines(spark, folder), [])
    return colops.ensure_columns(lines).select(
        *POS, *[F.col(c) for c in colops.EXPORT_DEFAULTS])
