"""The order route: order lines to validated, production-ready work-order rows.

One lazy plan per call: roll-up (one shuffle on the work-order key), set flag
and optional explosion (narrow), cross-reference fill and master lookups (left
joins to masters reduced to one row per key), remarks, validation and dates
(narrow).  The export keys come last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.functions import codes, dates
from karatflow.operators import columns as colops
from karatflow.operators import enrich, rollup
from karatflow.profile import DEFAULT, Profile

FIRST_LINE = ["item_id", "ext_item_id", "article_code", "sub_product_code", "work_order_id", "target_date",
              "sku_number", "indent_name", "special_remarks", "min_wt", "max_wt"]


def master_from_client(client_master: DataFrame) -> DataFrame:
    """The assembled client master in the shape the lookups read (``sku_no`` is the client style)."""
    return client_master.select("ord", "style_code", "sku_no", "party_name", "main_group_prdct_ctg",
                                "sub_group_prdct_ctg", "diamond_wt", "diamond_pcs")


def order_rows(lines: DataFrame, master: DataFrame | None, xref: DataFrame | None, explode: bool,
               profile: Profile = DEFAULT) -> DataFrame:
    """Validated work-order rows with every export column and the export group keys.

    Without ``master`` the set-member flag is 0, the category '' and no
    validation runs (error stays null); without ``xref`` missing style codes
    stay missing.
    """
    present = colops.present_in_book(lines, ["work_order_id"])
    w = rollup.roll_up_work_orders(lines, FIRST_LINE, profile)
    w = enrich.flag_sets(w)
    w = enrich.explode_sets(w) if explode else w.withColumn("component_no", F.lit(1))
    if xref is not None:
        w = enrich.fill_style_code(w, xref)
    if master is not None:
        w = enrich.flag_set_members(w, master, profile)
        w = enrich.validate_orders(w, master, profile)
    else:
        w = w.withColumns({"checking_set": F.lit(0), "withchain": F.lit(""),
                           "wrong_style_code": F.lit(None).cast("int"), "error": F.lit(None).cast("string")})
    w = enrich.add_remarks(w, profile)
    item, art = F.col("item_id"), F.col("article_code")
    metal = codes.metal(item, profile)
    w = w.join(present, "batch_id", "left").withColumns({
        "metal": metal,
        "kt_final": F.coalesce(metal, F.lit("")),
        "tone": codes.tone(item, profile),
        "item_size": codes.item_size(item, art, profile),
        "stamp": codes.stamp_instruction(item, art, F.col("merged_set"), profile),
        "expected": dates.expected_date(F.col("target_date")),
        "production": dates.production_date(F.col("target_date"), profile),
        "jobworknumber": F.when(F.col("has_work_order_id"), F.col("work_order_id")).otherwise(F.lit("")),
        "special_remarks_a": F.col("computed_remark"),
        "special_remarks_b": F.col("special_remarks"),
        "stone_quality": F.lit(""),
        "merged": F.col("merged_set"),
        "grade_code": F.coalesce(codes.grade_code(item), F.lit("")),
    }).drop("has_work_order_id")
    return colops.ensure_columns(w)
