"""Sets, master lookups, validation and remarks of work orders.

Lookups never change the number of work orders: every master is first reduced
to one row per key (first or last row by ``ord``, or distinct key pairs) with a
partially aggregated group-by, then left-joined.  The category (last row wins)
and the validation reference (first row wins) come from one reduced master and
one join.  Spark broadcasts a reduced master when its runtime size is under the
broadcast threshold; otherwise the join shuffles and adaptive skew handling
splits the partitions of hot style codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karatflow.functions import codes
from karatflow.functions import remarks as rm
from karatflow.profile import DEFAULT, Profile

WEIGHT = "decimal(18,4)"

# A style code joined to another by '&': word, optional space, '&', optional space, word.
AMPERSAND_SET = r"(?U)\b\w+\s*&\s*\w+\b"


def merged_set(article_code: Column, sub_product_code: Column, ext_item_id: Column) -> Column:
    """1 for a set article or sub-product whose style code joins several styles, else 0."""
    joined = (F.coalesce(ext_item_id.contains("+"), F.lit(False))
              | F.coalesce(ext_item_id.rlike(AMPERSAND_SET), F.lit(False)))
    return F.when(rm.has_set(article_code, sub_product_code) & joined, 1).otherwise(0)


def flag_sets(orders: DataFrame) -> DataFrame:
    return orders.withColumn("merged_set", merged_set(F.col("article_code"), F.col("sub_product_code"),
                                                      F.col("ext_item_id")))


def explode_sets(orders: DataFrame) -> DataFrame:
    """One row per component style of a merged set; other work orders pass as component 1.

    One trailing ``DT`` is removed and the code is split on every '+'; parts are
    not trimmed and empty parts stay.  Each part keeps the set's totals.
    """
    parts = F.when(F.col("merged_set") == 1,
                   F.split(F.regexp_replace(F.col("ext_item_id"), "DT$", ""), r"\+", -1)
                   ).otherwise(F.array(F.col("ext_item_id")))
    exploded = orders.select("*", F.posexplode(parts).alias("_pos", "_part"))
    return (exploded.withColumn("component_no", (F.col("_pos") + 1).cast("int"))
            .withColumn("ext_item_id", F.col("_part")).drop("_pos", "_part"))


def first_xref(xref: DataFrame) -> DataFrame:
    """The first cross-reference row by ``ord`` of each retail design code."""
    return (xref.filter(F.col("retail_design_code").isNotNull())
            .groupBy("retail_design_code")
            .agg(F.min_by("maker_design_code", "ord").alias("_maker")))


def fill_style_code(orders: DataFrame, xref: DataFrame) -> DataFrame:
    """Fill a null style code from the cross-reference's first row for the item code.

    ``filled`` tells whether a cross-reference row matched; the row count never changes.
    """
    x = first_xref(xref).withColumn("_hit", F.lit(True))
    joined = orders.join(x, orders["item_id"] == x["retail_design_code"], "left")
    missing = F.col("ext_item_id").isNull()
    return (joined.withColumn("filled", missing & F.coalesce(F.col("_hit"), F.lit(False)))
            .withColumn("ext_item_id", F.when(missing, F.col("_maker")).otherwise(F.col("ext_item_id")))
            .drop("retail_design_code", "_maker", "_hit"))


def set_party_keys(master: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Distinct (client style, party) pairs registered under a set sub-group."""
    return (master.filter(F.col("sub_group_prdct_ctg").isin(*profile.set_categories)
                          & F.col("sku_no").isNotNull() & F.col("party_name").isNotNull())
            .select(F.col("sku_no").alias("_sku"), F.col("party_name").alias("_party")).distinct()
            .withColumn("_registered", F.lit(True)))


def flag_set_members(orders: DataFrame, master: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """``checking_set`` = 1 for a single piece whose style is registered as a set for its grade party."""
    keys = set_party_keys(master, profile)
    party = F.concat(F.lit(profile.party_prefix + " "), codes.grade_letter(F.col("item_id"), profile))
    with_party = orders.withColumn("_want_party", party)
    joined = with_party.join(keys, (with_party["ext_item_id"] == keys["_sku"])
                             & (with_party["_want_party"] == keys["_party"]), "left")
    not_set_article = F.coalesce(F.col("article_code") != "SET", F.lit(True))
    flag = not_set_article & F.col("_want_party").isNotNull() & F.coalesce(F.col("_registered"), F.lit(False))
    return (joined.withColumn("checking_set", F.when(flag, 1).otherwise(0))
            .drop("_want_party", "_sku", "_party", "_registered"))


def style_reference(master: DataFrame) -> DataFrame:
    """One row per style code: last row's category and first row's diamond weight and pieces."""
    return (master.filter(F.col("style_code").isNotNull())
            .groupBy("style_code")
            .agg(F.max_by("main_group_prdct_ctg", "ord").alias("_category"),
                 F.min_by(F.struct(F.col("diamond_wt").alias("wt"), F.col("diamond_pcs").alias("pcs")),
                          "ord").alias("_first")))


def attach_reference(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``withchain`` (last row's category) and the first row's weight and pieces by style code.

    ``_known`` tells whether the style is on the master.
    """
    ref = style_reference(master).withColumn("_known", F.lit(True))
    joined = orders.join(ref, orders["ext_item_id"] == ref["style_code"], "left")
    return (joined.withColumn("withchain", F.col("_category"))
            .withColumn("master_wt", F.col("_first.wt"))
            .withColumn("master_pcs", F.col("_first.pcs"))
            .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
            .drop("style_code", "_category", "_first"))


def validation(dia_wt: Column, pieces: Column, withchain: Column, known: Column, master_wt: Column,
               master_pcs: Column, profile: Profile = DEFAULT) -> tuple[Column, Column]:
    """``(wrong_style_code, error)`` of a work order checked against its style's first master row."""
    tol = F.lit(profile.tolerance).cast("decimal(5,4)")
    low = (F.lit(1).cast("decimal(5,4)") - tol) * master_wt
    high = (F.lit(1).cast("decimal(5,4)") + tol) * master_wt
    weight_ok = F.coalesce((dia_wt >= low) & (dia_wt <= high), F.lit(False))
    pieces_ok = F.coalesce(pieces == master_pcs, F.lit(False))
    wt_text = F.coalesce(rm.decimal_text(master_wt), F.lit(""))
    pcs_text = F.coalesce(master_pcs.cast("string"), F.lit(""))
    failures = F.concat_ws(
        ", ",
        F.when(~weight_ok, F.concat(F.lit("Dia Wt doesn't match (±3% tolerance), This is the master diamond weight "),
                                    wt_text)),
        F.when(~pieces_ok, F.concat(F.lit("Diamond Pieces didn't match, This is the master diamond pieces "),
                                    pcs_text)),
        F.when(F.coalesce(withchain == "BANGLE", F.lit(False)), F.lit("PLEASE CHECK BANGLE SIZE")),
    )
    error = F.when(~known, F.lit("Design number is wrong")).otherwise(F.nullif(failures, F.lit("")))
    wrong = F.when(known, 0).otherwise(1)
    return wrong, error


def validate_orders(orders: DataFrame, master: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Attach category and reference, then ``wrong_style_code`` and ``error`` per work order."""
    ref = attach_reference(orders, master)
    wrong, error = validation(F.col("dia_wt"), F.col("diamond_pieces"), F.col("withchain"), F.col("_known"),
                              F.col("master_wt"), F.col("master_pcs"), profile)
    return ref.withColumn("wrong_style_code", wrong).withColumn("error", error).drop("_known")


def add_remarks(orders: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Computed special remarks and production instruction of work orders.

    Needs dia_wt, item_id, article_code, sub_product_code, merged_set, withchain
    and checking_set.  Adds weight_remark, chain_remark, bangle_remark,
    computed_remark (the final computed remark) and instruction.
    """
    item, art, sub = F.col("item_id"), F.col("article_code"), F.col("sub_product_code")
    weight = rm.weight_remark(F.col("dia_wt"), item, art, sub, F.col("merged_set"), profile)
    df = orders.withColumn("weight_remark", weight)
    df = df.withColumn("chain_remark", rm.chain_suffix(F.col("weight_remark"), art, sub, F.col("withchain")))
    df = df.withColumn("bangle_remark", rm.bangle_remark(F.col("chain_remark"), item, F.col("withchain"), profile))
    df = df.withColumn("instruction", rm.bangle_instruction(codes.certificate_instruction(item, profile), item,
                                                            F.col("withchain")))
    return df.withColumn("computed_remark", rm.make_only_suffix(F.col("bangle_remark"), art, F.col("checking_set"),
                                                                F.col("merged_set"), profile))
