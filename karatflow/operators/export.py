"""Export stage: group order rows by set flag, metal and diamond grade, label and write them.

An export group is ``(batch_id, merged, metal, grade_code)``.  Everything that
describes groups (manifest, labels, sheet order, dropped unknown groups) is
computed on the small per-group table produced by one partially aggregated
group-by over the rows; the rows themselves are only touched again by the
writers, which shuffle them once by group and stream each group to its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from karatflow.functions import codes
from karatflow.profile import DEFAULT, Profile

GROUP = ["batch_id", "merged", "metal", "grade_code"]
PLACEHOLDER_METAL = "_none_"


def group_columns(rows: DataFrame, item_id: str = "item_id", merged: Column | None = None,
                  profile: Profile = DEFAULT) -> DataFrame:
    """Add the export group keys: merged flag, metal ('' when unknown) and grade code ('' when null)."""
    item = F.col(item_id)
    return rows.withColumns({
        "merged": merged if merged is not None else F.lit(0),
        "metal": codes.metal_or_empty(item, profile),
        "grade_code": F.coalesce(codes.grade_code(item), F.lit("")),
    })


def group_sizes(grouped: DataFrame) -> DataFrame:
    """One row per export group with its row count and first position."""
    return grouped.groupBy(*GROUP).agg(
        F.count("*").alias("row_count"),
        F.min(F.struct("file_no", "row_no")).alias("_first"))


def distinct_metals(grouped: DataFrame) -> DataFrame:
    """Each book's metals in order of first appearance (of non-set rows)."""
    firsts = (grouped.filter(F.col("merged") == 0).groupBy("batch_id", "metal")
              .agg(F.min(F.struct("file_no", "row_no")).alias("_first")))
    w = Window.partitionBy("batch_id").orderBy("_first")
    return firsts.select("batch_id", "metal", F.row_number().over(w).cast("int").alias("metal_order"),
                         F.col("_first.file_no").alias("first_file_no"), F.col("_first.row_no").alias("first_row_no"))


def group_manifest(grouped: DataFrame, karat_col: str = "kt_final", profile: Profile = DEFAULT) -> DataFrame:
    """Per group: row count, grade label, karat of its first row and place in the sheet order.

    Set groups whose metal has no ordinary rows get no ``group_order`` (they are
    not exported; see :func:`rejected_rows`).
    """
    sizes = grouped.groupBy(*GROUP).agg(
        F.count("*").alias("row_count"),
        F.min_by(F.col(karat_col), F.struct("file_no", "row_no")).alias("karat"))
    metals = distinct_metals(grouped).select("batch_id", "metal", "metal_order")
    m = sizes.join(metals, ["batch_id", "metal"], "left")
    w = Window.partitionBy("batch_id").orderBy("merged", F.col("metal_order").asc_nulls_last(), "grade_code")
    ordered = m.withColumn("group_order", F.when(F.col("metal_order").isNotNull(), F.row_number().over(w)))
    label = F.coalesce(codes.lookup(profile.grade_label, F.col("grade_code")), F.lit("UNKNOWN"))
    return ordered.select(*GROUP, "row_count", label.alias("grade_label"), "karat",
                          F.col("group_order").cast("int").alias("group_order"))


def group_label(grade_label: Column, karat: Column, merged: Column, row_count: Column, run_date: str,
                profile: Profile = DEFAULT) -> Column:
    """Sheet label: grade, karat (with _merged for sets), run date dd-MM-yy, row count; cut to 31."""
    d = F.date_format(F.to_date(F.lit(run_date)), "dd-MM-yy")
    full = F.concat(grade_label, F.lit(" "), karat, F.when(merged == 1, F.lit("_merged")).otherwise(F.lit("")),
                    F.lit("-"), d, F.lit("-"), row_count.cast("string"), F.lit(" PCS"))
    return F.substring(full, 1, profile.label_width)


def label_groups(manifest: DataFrame, run_date: str, profile: Profile = DEFAULT) -> DataFrame:
    return manifest.withColumn("label", group_label(F.col("grade_label"), F.coalesce(F.col("karat"), F.lit("")),
                                                    F.col("merged"), F.col("row_count"), run_date, profile))


def mark_unknown(labelled: DataFrame) -> DataFrame:
    """``unknown`` groups (label says unknown) and ``dropped`` ones (unknown in a book with a known group)."""
    unknown = F.lower(F.regexp_replace(F.col("label"), r"(?U)\s+", "")).contains("unknown")
    known_in_book = Window.partitionBy("batch_id")
    with_flag = labelled.withColumn("unknown", unknown)
    any_known = F.max(~F.col("unknown")).over(known_in_book)
    return with_flag.withColumn("dropped", F.col("unknown") & any_known)


def sheet_names(kept: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Number a book's sheets 1.. in group order and make repeated labels unique with ~2, ~3."""
    w = Window.partitionBy("batch_id").orderBy("group_order")
    numbered = kept.withColumn("sheet_no", F.row_number().over(w).cast("int"))
    rep = Window.partitionBy("batch_id", "label").orderBy("sheet_no")
    k = F.row_number().over(rep)
    suffix = F.concat(F.lit("~"), k.cast("string"))
    width = profile.label_width
    unique = F.when(k == 1, F.col("label")).otherwise(
        F.concat(F.substring(F.col("label"), 1, width - F.length(suffix)), suffix))
    return numbered.withColumn("sheet_name", unique)


def rejected_rows(orders: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders the export leaves out, with the reason.

    ``no metal``: the item code's metal is unknown.  ``set metal without
    ordinary rows``: a set whose metal no ordinary work order of its book has.
    """
    with_metal = orders.withColumn("metal", codes.metal(F.col("item_id"), profile))
    ordinary = (with_metal.filter((F.col("merged_set") == 0) & F.col("metal").isNotNull())
                .select("batch_id", "metal").distinct().withColumn("_ordinary", F.lit(True)))
    j = with_metal.join(ordinary, ["batch_id", "metal"], "left")
    reason = (F.when(F.col("metal").isNull(), F.lit("no metal"))
              .when((F.col("merged_set") == 1) & F.col("_ordinary").isNull(), F.lit("set metal without ordinary rows")))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_ordinary")
