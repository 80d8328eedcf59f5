"""Style masters: assemble a client's master from the database tables, or load the flat file.

The assembled master joins customer styles to their summary and base style
(large tables, shuffled joins on style ids) and to parties, product groups,
stock items, size and make-type codes and collections (fixed-size lookup
tables that Spark broadcasts by their measured size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.operators.ordering import number_rows
from karatflow.profile import DEFAULT, Profile


def _legal_name(legal: str = "legal_name", firm: str = "firm_name"):
    return F.when(F.col(legal).isNull() | (F.col(legal) == ""), F.col(firm)).otherwise(F.col(legal))


def summarised_styles(t: dict[str, DataFrame]) -> DataFrame:
    """Customer styles with their summary: the one join of two large tables on the style id."""
    styles = t["party_styles"].select(
        "style_id", F.col("style_code").alias("sku_no"), "reference_id", "grp_no", "customer_id", "company_id",
        "item_size_id", "make_type_no")
    summaries = t["style_summaries"].select(
        "style_id", "base_desg_no", "base_metal_id", "base_stone_id", "tot_dia_pc", "tot_dia_wt", "net_wt",
        "net_wt_not_base", "gross_wt")
    return styles.join(summaries, "style_id")


def with_party(styles: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """Styles complete in base style, product group and party, with those tables' columns added."""
    base = t["base_styles"].select(F.col("style_id").alias("reference_id"), "style_code")
    groups = t["product_groups"].select("grp_no", F.col("grp_group_name").alias("main_group"), F.col("grp_name").alias("sub_group"))
    parties = t["parties"].select(F.col("party_no").alias("customer_id"), _legal_name().alias("legal_name"),
                                  F.col("firm_name").alias("party_name"), "party_code")
    return styles.join(base, "reference_id").join(groups, "grp_no").join(parties, "customer_id")


def with_attributes(styles: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """Styles with collection, base metal and stone, size, make type and manufacturer, null where unknown."""
    def lookup(table: str, key: str, own_key: str, **columns: str) -> tuple[DataFrame, str]:
        return t[table].select(F.col(key).alias(own_key), *[F.col(c).alias(name) for name, c in columns.items()]), own_key

    for table, key in (
            lookup("design_collections", "desg_no", "base_desg_no", collection_name="desg_name", collection_code="desg_code"),
            lookup("stock_items", "item_id", "base_metal_id", base_metal="item_code"),
            lookup("stock_items", "item_id", "base_stone_id", base_stone="item_code"),
            lookup("common_masters", "common_master_id", "item_size_id", item_size="code"),
            lookup("common_masters", "common_master_id", "make_type_no", make_type="name"),
            lookup("parties", "party_no", "company_id", manufacturer="firm_name")):
        styles = styles.join(table, key, "left")
    return styles


def join_style_master(t: dict[str, DataFrame]) -> DataFrame:
    """Customer styles complete in summary, base style, product group and party (values as stored)."""
    return with_party(summarised_styles(t), t).select(
        "style_id", "sku_no", "style_code", "main_group", "sub_group", "customer_id", "legal_name", "party_name", "party_code")


def lookup_style_attributes(t: dict[str, DataFrame]) -> DataFrame:
    """Collection, base metal and stone, size, make type and manufacturer of each summarised style."""
    return with_attributes(summarised_styles(t), t).select(
        "style_id", "collection_name", "collection_code", "base_metal", "base_stone", "item_size", "make_type", "manufacturer")


CLIENT_MASTER_COLUMNS = [
    "ord", "style_id", "sku_no", "style_code", "main_group_prdct_ctg", "sub_group_prdct_ctg", "legal_name",
    "party_name", "party_code", "base_collection_name", "base_collection_code", "base_metal", "base_stone",
    "item_size", "make_type", "manufacturer", "diamond_pcs", "diamond_wt", "net_wt", "gross_wt",
]


MASTER_ORDER = ["legal_name", "sub_group_prdct_ctg", "sku_no", "style_id"]


def client_style_master(t: dict[str, DataFrame], profile: Profile = DEFAULT, numbered: bool = True) -> DataFrame:
    """One client's style master in master order, nulls replaced as the order jobs expect.

    ``ord`` numbers the rows 1.. in master order.  Lookups only compare
    ``ord`` values, so with ``numbered=False`` it is the master-order key
    itself (a struct), which saves the global numbering.
    """
    core = with_party(summarised_styles(t), t).filter(
        F.coalesce(F.lower(F.col("legal_name")).contains(profile.client.lower()), F.lit(False)))
    text = {"sku_no": "sku_no", "style_code": "style_code", "main_group_prdct_ctg": "main_group",
            "sub_group_prdct_ctg": "sub_group", "legal_name": "legal_name", "party_name": "party_name",
            "party_code": "party_code", "base_collection_name": "collection_name",
            "base_collection_code": "collection_code", "base_metal": "base_metal", "base_stone": "base_stone",
            "item_size": "item_size", "make_type": "make_type", "manufacturer": "manufacturer"}
    out = with_attributes(core, t).select(
        "style_id",
        *[F.coalesce(F.col(src), F.lit("")).alias(dst) for dst, src in text.items()],
        F.coalesce(F.col("tot_dia_pc"), F.lit(0)).cast("bigint").alias("diamond_pcs"),
        F.coalesce(F.col("tot_dia_wt"), F.lit(0)).cast("decimal(18,4)").alias("diamond_wt"),
        F.coalesce(F.col("net_wt") + F.col("net_wt_not_base"), F.lit(0)).cast("decimal(18,3)").alias("net_wt"),
        F.coalesce(F.col("gross_wt"), F.lit(0)).cast("decimal(18,3)").alias("gross_wt"),
    )
    if not numbered:
        return out.withColumn("ord", F.struct(*MASTER_ORDER)).select(*CLIENT_MASTER_COLUMNS)
    return number_rows(out, [F.col(c) for c in MASTER_ORDER]).select(*CLIENT_MASTER_COLUMNS)


def has_client_party(t: dict[str, DataFrame], profile: Profile = DEFAULT) -> bool:
    """Whether any party's legal name (or firm name) names the client: a cheap check on a small table."""
    p = t["parties"]
    return not p.filter(F.coalesce(F.lower(_legal_name()).contains(profile.client.lower()), F.lit(False))).isEmpty()


FILE_MASTER_COLUMNS = ["ord", "style_code", "client_style_no", "party_name", "main_group_prdct_ctg",
                       "sub_group_prdct_ctg", "diamond_wt", "diamond_pcs", "gross_wt"]


def load_style_master_file(master: DataFrame) -> DataFrame:
    """The flat master as the order jobs use it: every row, text as is, ``client_style_no`` added."""
    return master.select(
        "ord", "style_code", F.col("sku_no").alias("client_style_no"), "party_name", "main_group_prdct_ctg",
        "sub_group_prdct_ctg", "diamond_wt", "diamond_pcs", "gross_wt")


def master_duplicate_keys(master: DataFrame) -> DataFrame:
    """Style codes held by several master rows, with the rows first- and last-wins lookups use."""
    return (master.filter(F.col("style_code").isNotNull())
            .groupBy("style_code")
            .agg(F.count("*").alias("row_count"), F.min("ord").alias("first_ord"), F.max("ord").alias("last_ord"),
                 F.min_by("main_group_prdct_ctg", "ord").alias("first_category"),
                 F.max_by("main_group_prdct_ctg", "ord").alias("last_category"),
                 F.min_by("diamond_wt", "ord").alias("first_diamond_wt"),
                 F.count_distinct("diamond_wt").alias("weights"))
            .filter(F.col("row_count") > 1))


def order_master_rows(xref: DataFrame) -> DataFrame:
    """Database read order of the cross-reference (``rank``) and the first row of each design code."""
    ranked = number_rows(xref.select("ord", "retail_design_code", "maker_design_code"),
                         [F.col("retail_design_code").asc_nulls_first(), F.col("maker_design_code").asc_nulls_first(),
                          F.col("ord").asc_nulls_first()], name="rank")
    firsts = ranked.groupBy("retail_design_code").agg(F.min("rank").alias("_first_rank"))
    return (ranked.join(firsts, ranked["retail_design_code"].eqNullSafe(firsts["retail_design_code"]))
            .select("ord", "rank", (F.col("rank") == F.col("_first_rank")).alias("is_first")))


def style_master_conflicts(file_master: DataFrame, db_master: DataFrame) -> DataFrame:
    """Styles present on one side only, or on both with different diamond weight or pieces."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        return (df.groupBy("sku_no", "style_code")
                .agg(F.min_by(F.struct(F.col("diamond_wt").alias("wt"), F.col("diamond_pcs").alias("pcs")), "ord")
                     .alias("_r"))
                .select(F.col("sku_no").alias(f"{tag}_sku"), F.col("style_code").alias(f"{tag}_code"),
                        F.lit(True).alias(f"in_{tag}"), F.col("_r.wt").alias(f"{tag}_wt"),
                        F.col("_r.pcs").cast("bigint").alias(f"{tag}_pcs")))

    a, b = side(file_master, "file"), side(db_master, "db")
    j = a.join(b, a["file_sku"].eqNullSafe(b["db_sku"]) & a["file_code"].eqNullSafe(b["db_code"]), "full")
    in_file = F.coalesce(F.col("in_file"), F.lit(False))
    in_db = F.coalesce(F.col("in_db"), F.lit(False))
    differs = ~F.col("file_wt").eqNullSafe(F.col("db_wt")) | ~F.col("file_pcs").eqNullSafe(F.col("db_pcs"))
    return (j.filter(~in_file | ~in_db | differs)
            .select(F.when(in_file, F.col("file_sku")).otherwise(F.col("db_sku")).alias("sku_no"),
                    F.when(in_file, F.col("file_code")).otherwise(F.col("db_code")).alias("style_code"),
                    in_file.alias("in_file"), in_db.alias("in_database"),
                    F.col("file_wt"), F.col("db_wt"), F.col("file_pcs"), F.col("db_pcs")))
