"""Per-book column rules: sparse columns, whole-column fallbacks and export defaults.

Whether a column is present is a property of an order book, not of a line.
Each rule computes a small per-book profile (one row per ``batch_id``) with a
partially aggregated count and joins it back on ``batch_id``.  The profile is
stored first, so Spark knows its size: it broadcasts a small one, and otherwise
splits hot books with adaptive skew joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.profile import DEFAULT, Profile
from karatflow.sources.store import materialize
from karatflow.sources.tables import ORDER_TEXT_COLUMNS


def column_profile(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per book: line count and non-null count of each column, long form."""
    counts = lines.groupBy("batch_id").agg(
        F.count("*").alias("row_count"), *[F.count(F.col(c)).alias(c) for c in columns])
    stacked = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
    return counts.select("batch_id", "row_count", stacked.alias("column_name", "non_null"))


def drop_sparse_columns(trimmed: DataFrame, profile: Profile = DEFAULT,
                        columns: tuple[str, ...] = ORDER_TEXT_COLUMNS) -> DataFrame:
    """Per book and order column: kept only when more than 1% of lines fill it.

    Kept means ``non_null * 100 > row_count`` for the default 0.99 threshold,
    in exact integer arithmetic (a column exactly 1% full is dropped).
    """
    keep_pct = round((1 - profile.sparse_threshold) * 100)
    prof = column_profile(trimmed, list(columns))
    return prof.withColumn("kept", F.col("non_null") * 100 > F.col("row_count") * keep_pct)


def present_in_book(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per book, whether each column holds any non-null value (``has_<column>``)."""
    return materialize(lines.groupBy("batch_id").agg(*[(F.count(F.col(c)) > 0).alias("has_" + c) for c in columns]), "present_columns")


def apply_column_fallbacks(lines: DataFrame) -> DataFrame:
    """Fill whole missing columns from their stand-ins, per book.

    item_id falls back to ext_item_id, quality to code, and jobworknumber is
    work_order_id or '' when the book never carries one.  stone_quality is the
    quality with null as ''.  A null cell in a present column stays null.
    """
    wanted = [c for c in ("item_id", "quality", "work_order_id") if c in lines.columns]
    flags = present_in_book(lines, wanted)
    df = lines.join(flags, "batch_id", "left")
    out = {}
    if "item_id" in lines.columns and "ext_item_id" in lines.columns:
        out["item_id"] = F.when(F.col("has_item_id"), F.col("item_id")).otherwise(F.col("ext_item_id"))
    if "quality" in lines.columns:
        fallback = F.col("code") if "code" in lines.columns else F.lit(None).cast("string")
        out["quality"] = F.when(F.col("has_quality"), F.col("quality")).otherwise(fallback)
    elif "code" in lines.columns:
        out["quality"] = F.col("code")
    else:
        out["quality"] = F.lit(None).cast("string")
    df = df.withColumns(out)
    df = df.withColumn("stone_quality", F.coalesce(F.col("quality"), F.lit("")))
    if "work_order_id" in lines.columns:
        df = df.withColumn("jobworknumber", F.when(F.col("has_work_order_id"), F.col("work_order_id"))
                           .otherwise(F.lit("")))
    else:
        df = df.withColumn("jobworknumber", F.lit(""))
    return df.drop(*["has_" + c for c in wanted])


# Export columns the order sheets never carry, with their fixed defaults.
EXPORT_DEFAULTS = {
    "order_qty": 1,
    "order_item_pcs": 1,
    "checking_set": 0,
    "stock_type": "",
    "make_type": "",
    "design_production_instruction": "",
    "certificate": "",
    "basestoneminwt": "",
    "basestonemaxwt": "",
    "set_price": "",
}


def ensure_columns(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Add every export column the layout needs that is absent, with its default."""
    values = defaults or EXPORT_DEFAULTS
    missing = {k: F.lit(v) for k, v in values.items() if k not in df.columns}
    present = {k: F.coalesce(F.col(k), F.lit(v)) for k, v in values.items() if k in df.columns}
    return df.withColumns({**present, **missing})
