"""Work-order jobs: sets, master lookups, validation and production remarks.

Every job starts from the roll-up of ``order_lines`` and adds what it names;
masters come from the flat ``style_master`` and ``design_xref`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.functions import codes
from karatflow.functions import remarks as rm
from karatflow.operators import enrich, rollup
from karatflow.plans.rollup import WORK_ORDERS_SQL
from karatflow.plans.sqltext import case_map, quote
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import tables

KEY = ["batch_id", "wo_srl"]
ORDER_COLUMNS = ["item_id", "ext_item_id", "article_code", "sub_product_code", "target_date"]


def work_orders(spark: SparkSession, folder: str, profile: Profile = DEFAULT,
                columns: list[str] | None = None) -> DataFrame:
    """The roll-up with the set flag, carrying the first line's ``columns``."""
    lines = tables.order_lines(spark, folder)
    orders = rollup.roll_up_work_orders(lines, columns or ORDER_COLUMNS, profile)
    return enrich.flag_sets(orders)


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return tables.style_master(spark, folder)


# ---- SQL statements -------------------------------------------------------------------------

_HAS_SET = ("(coalesce(contains(upper(article_code), 'SET'), false) "
            "OR coalesce(contains(upper(sub_product_code), 'SET'), false))")
MERGED_SET_SQL_EXPR = (f"(CASE WHEN {_HAS_SET} AND (coalesce(contains(ext_item_id, '+'), false) OR "
                       "coalesce(regexp_matches(ext_item_id, '[\\p{L}\\p{N}_]\\s*&\\s*[\\p{L}\\p{N}_]'), false)) "
                       "THEN 1 ELSE 0 END)")
FLAGGED_SQL = WORK_ORDERS_SQL + f""",
flagged AS (SELECT *, {MERGED_SET_SQL_EXPR} AS merged_set FROM work_orders)"""

FLAG_SETS_SQL = "WITH " + FLAGGED_SQL + "\nSELECT batch_id, wo_srl, merged_set FROM flagged"

EXPLODED_SQL = FLAGGED_SQL + """,
parts_ AS (SELECT *, CASE WHEN merged_set = 1 THEN string_split(regexp_replace(ext_item_id, 'DT$', ''), '+')
                     ELSE [ext_item_id] END AS parts FROM flagged),
idx_ AS (SELECT *, unnest(range(1, len(parts) + 1)) AS i_ FROM parts_),
exploded AS (SELECT * EXCLUDE (ext_item_id, parts, i_), CAST(i_ AS INTEGER) AS component_no,
               parts[i_] AS ext_item_id FROM idx_)"""

EXPLODE_SETS_SQL = "WITH " + EXPLODED_SQL + """
SELECT batch_id, wo_srl, component_no, merged_set, ext_item_id, dia_wt, diamond_pieces FROM exploded"""

_K = case_map("substring(item_id, 1, 1)", DEFAULT.stamp_karat, "''")
_G = case_map("right(item_id, 2)", DEFAULT.grade_letter, "''")
STAMP_INSTRUCTION_SQL = "WITH " + FLAGGED_SQL + f"""
SELECT batch_id, wo_srl, merged_set,
  CASE WHEN article_code = 'SET' AND merged_set = 1 THEN {_K} || ', ' || {_G} || '-SET DIA.WT, SET CS.WT'
       ELSE {_K} || ', ' || {_G} || '-DIA.WT,CS.WT' END AS stamp
FROM flagged"""

FILL_STYLE_CODE_SQL = "WITH " + WORK_ORDERS_SQL + """,
x AS (SELECT retail_design_code, maker_design_code FROM (
        SELECT *, row_number() OVER (PARTITION BY retail_design_code ORDER BY ord) AS k_ FROM design_xref
        WHERE retail_design_code IS NOT NULL) WHERE k_ = 1)
SELECT w.batch_id, w.wo_srl, w.item_id,
  CASE WHEN w.ext_item_id IS NULL THEN x.maker_design_code ELSE w.ext_item_id END AS ext_item_id,
  (w.ext_item_id IS NULL AND x.retail_design_code IS NOT NULL) AS filled
FROM work_orders w LEFT JOIN x ON w.item_id = x.retail_design_code"""

_LETTER = case_map("right(item_id, 2)", DEFAULT.grade_letter)
_SET_CATS = ", ".join(quote(c) for c in DEFAULT.set_categories)
CHECKING_SET_SQL = f""",
set_keys AS (SELECT DISTINCT sku_no, party_name FROM style_master WHERE sub_group_prdct_ctg IN ({_SET_CATS})),
checked AS (
  SELECT w.*, CASE WHEN coalesce(w.article_code <> 'SET', true) AND {_LETTER.replace('item_id', 'w.item_id')} IS NOT NULL
    AND EXISTS (SELECT 1 FROM set_keys k WHERE k.sku_no = w.ext_item_id
                AND k.party_name = 'Meridian Retail Ltd ' || {_LETTER.replace('item_id', 'w.item_id')})
    THEN 1 ELSE 0 END AS checking_set
  FROM flagged w)"""
FLAG_SET_MEMBERS_SQL = "WITH " + FLAGGED_SQL + CHECKING_SET_SQL + """
SELECT batch_id, wo_srl, checking_set FROM checked"""

REFERENCE_SQL = """,
last_row AS (SELECT style_code, main_group_prdct_ctg AS withchain FROM (
  SELECT *, row_number() OVER (PARTITION BY style_code ORDER BY ord DESC) AS k_ FROM style_master
  WHERE style_code IS NOT NULL) WHERE k_ = 1),
first_row AS (SELECT style_code, diamond_wt AS mw, diamond_pcs AS mp FROM (
  SELECT *, row_number() OVER (PARTITION BY style_code ORDER BY ord) AS k_ FROM style_master
  WHERE style_code IS NOT NULL) WHERE k_ = 1)"""

ATTACH_CATEGORY_SQL = "WITH " + WORK_ORDERS_SQL + REFERENCE_SQL + """
SELECT w.batch_id, w.wo_srl, w.ext_item_id, l.withchain
FROM work_orders w LEFT JOIN last_row l ON w.ext_item_id = l.style_code"""


def _decimal_text_sql(x: str) -> str:
    s = f"regexp_replace(CAST({x} AS VARCHAR), '0+$', '')"
    return f"(CASE WHEN ends_with({s}, '.') THEN {s} || '0' ELSE {s} END)"


def _validated_sql(source: str) -> str:
    """Validation of the rows of ``source`` (needs ext_item_id, dia_wt, diamond_pieces)."""
    return f"""
  SELECT w.*, l.withchain, CASE WHEN f.style_code IS NULL THEN 1 ELSE 0 END AS wrong_style_code,
    CASE WHEN f.style_code IS NULL THEN 'Design number is wrong'
    ELSE nullif(concat_ws(', ',
      CASE WHEN NOT coalesce(w.dia_wt BETWEEN 0.97 * f.mw AND 1.03 * f.mw, false) THEN
        'Dia Wt doesn''t match (±3% tolerance), This is the master diamond weight '
        || coalesce({_decimal_text_sql('f.mw')}, '') END,
      CASE WHEN NOT coalesce(w.diamond_pieces = f.mp, false) THEN
        'Diamond Pieces didn''t match, This is the master diamond pieces ' || coalesce(CAST(f.mp AS VARCHAR), '') END,
      CASE WHEN l.withchain = 'BANGLE' THEN 'PLEASE CHECK BANGLE SIZE' END), '') END AS error
  FROM {source} w LEFT JOIN first_row f ON w.ext_item_id = f.style_code
  LEFT JOIN last_row l ON w.ext_item_id = l.style_code"""


VALIDATED_SQL = WORK_ORDERS_SQL + REFERENCE_SQL + ",\nvalidated AS (" + _validated_sql("work_orders") + ")"
VALIDATE_ORDERS_SQL = "WITH " + VALIDATED_SQL + "\nSELECT batch_id, wo_srl, wrong_style_code, error FROM validated"

VALIDATION_ERRORS_SQL = "WITH " + VALIDATED_SQL + """
SELECT batch_id, wo_srl, wrong_style_code, error FROM validated WHERE error IS NOT NULL"""

UNMATCHED_STYLES_SQL = "WITH " + VALIDATED_SQL + """
SELECT batch_id, ext_item_id, count(*) AS work_orders FROM validated WHERE wrong_style_code = 1
GROUP BY batch_id, ext_item_id"""

VALIDATION_SUMMARY_SQL = "WITH " + VALIDATED_SQL + """
SELECT batch_id, count(*) AS work_orders, count(*) FILTER (WHERE wrong_style_code = 1) AS wrong_style,
  count(*) FILTER (WHERE contains(error, 'Dia Wt doesn''t match')) AS weight_fail,
  count(*) FILTER (WHERE contains(error, 'Diamond Pieces didn''t match')) AS pieces_fail,
  count(*) FILTER (WHERE contains(error, 'PLEASE CHECK BANGLE SIZE')) AS bangle_check,
  count(*) FILTER (WHERE error IS NULL) AS clean
FROM validated GROUP BY batch_id"""

SET_COMPONENTS_CHECK_SQL = "WITH " + EXPLODED_SQL + REFERENCE_SQL + ",\nvalidated AS (" + _validated_sql(
    "(SELECT * FROM exploded WHERE merged_set = 1)") + """)
SELECT batch_id, wo_srl, component_no, ext_item_id, wrong_style_code, error FROM validated"""

_V = "coalesce(substring(item_id, 14, 2), '')"
_NOTE = f"coalesce({case_map(_V, DEFAULT.variant_note)}, '')"
REMARKS_SQL = FLAGGED_SQL + REFERENCE_SQL + CHECKING_SET_SQL + f""",
r1 AS (SELECT c.*, l.withchain,
  CASE WHEN article_code IN ('ERG', 'NSO', 'NSP') THEN {_NOTE} || ' ' ELSE '' END
  || CASE WHEN {_HAS_SET} AND merged_set = 1 THEN 'MAINTAIN SET DIA.WT- ' ELSE 'MAINTAIN DIA.WT- ' END
  || {_decimal_text_sql('dia_wt')} || ' CTS, DIA TOL (+ - 3%)' AS weight_remark
  FROM checked c LEFT JOIN last_row l ON c.ext_item_id = l.style_code),
r2 AS (SELECT *, CASE WHEN article_code = 'MSR' THEN weight_remark || ' WITH CHAIN' ELSE weight_remark END AS a_
       FROM r1),
r3 AS (SELECT *, CASE WHEN article_code = 'PDC' OR sub_product_code IN ('PDC', 'NECKLACE SET')
       THEN a_ || ' WITH CHAIN' ELSE a_ END AS b_ FROM r2),
r4 AS (SELECT *, CASE WHEN contains(upper(withchain), 'NECKLACE') AND NOT contains(upper(b_), 'WITH CHAIN')
       THEN b_ || ' WITH CHAIN' ELSE b_ END AS chain_remark FROM r3),
r5 AS (SELECT *,
  CASE WHEN contains(upper(withchain), 'BANGLE') AND {_V} = 'B1' THEN chain_remark || ' {DEFAULT.variant_note['B1']}'
       WHEN contains(upper(withchain), 'BANGLE') AND {_V} = 'B2' THEN chain_remark || ' {DEFAULT.variant_note['B2']}'
       ELSE chain_remark END AS bangle_remark,
  'IGI CERT-(' || coalesce({case_map('right(item_id, 2)', DEFAULT.grade_label)}, 'UNKNOWN')
  || '), HALLMARK (STAMPING ON BOTH PART)'
  || CASE WHEN contains(upper(withchain), 'BANGLE') AND {_V} = 'B2' THEN ' NEED CERTIFICATE OF PAIR' ELSE '' END
    AS instruction
  FROM r4),
remarks AS (SELECT *, CASE WHEN checking_set = 1 AND merged_set = 0
    AND {case_map('article_code', DEFAULT.article_name)} IS NOT NULL
  THEN bangle_remark || ' MAKE ONLY ' || {case_map('article_code', DEFAULT.article_name)} ELSE bangle_remark END
    AS final_remark FROM r5)"""

WEIGHT_REMARK_SQL = "WITH " + REMARKS_SQL + "\nSELECT batch_id, wo_srl, weight_remark AS remark FROM remarks"
CHAIN_SUFFIX_SQL = "WITH " + REMARKS_SQL + "\nSELECT batch_id, wo_srl, chain_remark AS remark FROM remarks"
BANGLE_INSTRUCTION_SQL = "WITH " + REMARKS_SQL + """
SELECT batch_id, wo_srl, bangle_remark AS remark, instruction FROM remarks"""
MAKE_ONLY_SUFFIX_SQL = "WITH " + REMARKS_SQL + "\nSELECT batch_id, wo_srl, final_remark AS remark FROM remarks"
FORCE_STANDARD_NOTE_SQL = "WITH " + WORK_ORDERS_SQL + f"""
SELECT batch_id, wo_srl, {quote(DEFAULT.standard_note)} AS special_remarks FROM work_orders"""

MIRROR_REMARKS_SQL = """
SELECT DISTINCT batch_id, file_no, row_no, coalesce(special_remarks, '') AS special_remarks_a,
  coalesce(special_remarks, '') AS special_remarks_b FROM order_lines"""

_N = quote(DEFAULT.standard_note)


def _append_sql(x: str) -> str:
    return (f"CASE WHEN contains(lower({x}), lower({_N})) THEN {x} WHEN {x} = '' THEN {_N} "
            f"ELSE {x} || ' ' || {_N} END")


APPEND_STANDARD_NOTE_SQL = f"""
WITH m AS ({MIRROR_REMARKS_SQL})
SELECT batch_id, file_no, row_no, {_append_sql('special_remarks_a')} AS special_remarks_a,
  {_append_sql('special_remarks_b')} AS special_remarks_b FROM m"""

_ALIKE_SQL = "nullif(regexp_replace(lower(regexp_replace({c}, '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', '', 'g')), 'dt$', ''), '')"
STYLE_CODE_REPAIRS_SQL = "WITH " + EXPLODED_SQL + f""",
unknown AS (SELECT ext_item_id, {_ALIKE_SQL.format(c='ext_item_id')} AS alike,
    count(DISTINCT (batch_id, coalesce(wo_srl, '<none>'))) AS work_orders
  FROM exploded WHERE ext_item_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM style_master m WHERE m.style_code = exploded.ext_item_id) GROUP BY ext_item_id),
named AS (SELECT style_code, {_ALIKE_SQL.format(c='style_code')} AS alike, false AS by_sku FROM style_master
  UNION ALL SELECT style_code, {_ALIKE_SQL.format(c='sku_no')}, true FROM style_master)
SELECT u.ext_item_id, n.style_code, bool_and(n.by_sku) AS by_sku, any_value(u.work_orders) AS work_orders
FROM unknown u JOIN named n ON u.alike = n.alike WHERE n.style_code IS NOT NULL
GROUP BY u.ext_item_id, n.style_code"""


# ---- jobs -----------------------------------------------------------------------------------

def flag_sets(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders that are multi-piece sets (``merged_set`` 1) or not (0)."""
    return work_orders(spark, folder, profile).select(*KEY, "merged_set")


def explode_sets(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """One row per component style of each set; other work orders pass whole."""
    return enrich.explode_sets(work_orders(spark, folder, profile)).select(
        *KEY, "component_no", "merged_set", "ext_item_id", "dia_wt", "diamond_pieces")


def stamp_instruction(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Karat stamp and grade letter instruction of each work order."""
    w = work_orders(spark, folder, profile)
    return w.select(*KEY, "merged_set", codes.stamp_instruction(
        F.col("item_id"), F.col("article_code"), F.col("merged_set"), profile).alias("stamp"))


def fill_style_code(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Missing style codes filled from the design cross-reference."""
    w = rollup.roll_up_work_orders(tables.order_lines(spark, folder), ["item_id", "ext_item_id"], profile)
    return enrich.fill_style_code(w, tables.design_xref(spark, folder)).select(
        *KEY, "item_id", "ext_item_id", "filled")


def flag_set_members(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """``checking_set`` of each work order: its style is registered as a set for its grade party."""
    w = rollup.roll_up_work_orders(tables.order_lines(spark, folder), ["item_id", "ext_item_id", "article_code"],
                                   profile)
    return enrich.flag_set_members(w, _master(spark, folder), profile).select(*KEY, "checking_set")


def attach_category(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """The style's main product category (last master row wins) as ``withchain``."""
    w = rollup.roll_up_work_orders(tables.order_lines(spark, folder), ["item_id", "ext_item_id"], profile)
    return enrich.attach_reference(w, _master(spark, folder)).select(*KEY, "ext_item_id", "withchain")


def _validated(spark: SparkSession, folder: str, profile: Profile) -> DataFrame:
    w = rollup.roll_up_work_orders(tables.order_lines(spark, folder), ["item_id", "ext_item_id"], profile)
    return enrich.validate_orders(w, _master(spark, folder), profile)


def validate_orders(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Each work order checked against its style's first master row."""
    return _validated(spark, folder, profile).select(*KEY, "wrong_style_code", "error")


def unmatched_styles(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Per order book, style codes the master does not know and how many work orders carry each."""
    v = _validated(spark, folder, profile).filter(F.col("wrong_style_code") == 1)
    return v.groupBy("batch_id", "ext_item_id").agg(F.count("*").alias("work_orders"))


def validation_summary(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Per order book, work orders by validation outcome."""
    v = _validated(spark, folder, profile)
    err = F.col("error")
    return v.groupBy("batch_id").agg(
        F.count("*").alias("work_orders"),
        F.count_if(F.col("wrong_style_code") == 1).alias("wrong_style"),
        F.count_if(F.coalesce(err.contains("Dia Wt doesn't match"), F.lit(False))).alias("weight_fail"),
        F.count_if(F.coalesce(err.contains("Diamond Pieces didn't match"), F.lit(False))).alias("pieces_fail"),
        F.count_if(F.coalesce(err.contains("PLEASE CHECK BANGLE SIZE"), F.lit(False))).alias("bangle_check"),
        F.count_if(err.isNull()).alias("clean"))


def set_components_check(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Every exploded set component checked alone against the style master."""
    comps = enrich.explode_sets(work_orders(spark, folder, profile)).filter(F.col("merged_set") == 1)
    return enrich.validate_orders(comps, _master(spark, folder), profile).select(
        *KEY, "component_no", "ext_item_id", "wrong_style_code", "error")


def alike(code: Column) -> Column:
    """What similar spellings of a style code share: no white space, lower case, one final ``dt`` removed."""
    squeezed = F.lower(F.regexp_replace(code, r"(?U)\s+", ""))
    return F.nullif(F.regexp_replace(squeezed, "dt$", ""), F.lit(""))


def style_code_repairs(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Master styles that the orders' unknown style codes may mean, by spelling or by the retailer's own code.

    Codes are reduced to one row each before they meet the master, so hot codes cost nothing extra.
    """
    master = _master(spark, folder).filter(F.col("style_code").isNotNull()).select("style_code", "sku_no")
    used = enrich.explode_sets(work_orders(spark, folder, profile)).filter(F.col("ext_item_id").isNotNull())
    unknown = (used.groupBy("ext_item_id", *KEY).agg(F.lit(1).alias("one"))
               .groupBy("ext_item_id").agg(F.count("*").alias("work_orders"))
               .join(master.select(F.col("style_code").alias("ext_item_id")), "ext_item_id", "left_anti"))
    names = master.select("style_code", F.explode(F.array(
        F.struct(alike(F.col("style_code")).alias("alike"), F.lit(False).alias("by_sku")),
        F.struct(alike(F.col("sku_no")).alias("alike"), F.lit(True).alias("by_sku")))).alias("n"))
    named = names.groupBy("n.alike", "style_code").agg(F.min("n.by_sku").alias("by_sku"))
    return (unknown.withColumn("alike", alike(F.col("ext_item_id"))).join(named, "alike")
            .select("ext_item_id", "style_code", "by_sku", "work_orders"))


def remarks(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders with set flags, master lookups and every stage of the computed remarks."""
    master = _master(spark, folder)
    w = enrich.flag_set_members(work_orders(spark, folder, profile), master, profile)
    return enrich.add_remarks(enrich.attach_reference(w, master), profile)


def weight_remark(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Diamond weight to maintain, with the earring fitting note where needed."""
    w = work_orders(spark, folder, profile)
    return w.select(*KEY, rm.weight_remark(F.col("dia_wt"), F.col("item_id"), F.col("article_code"),
                                           F.col("sub_product_code"), F.col("merged_set"), profile).alias("remark"))


def chain_suffix(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Remarks with the WITH CHAIN instruction for chains, pendants with chain and necklaces."""
    return remarks(spark, folder, profile).select(*KEY, F.col("chain_remark").alias("remark"))


def bangle_instruction(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Remarks and production instruction with the single or pair bangle notes."""
    return remarks(spark, folder, profile).select(*KEY, F.col("bangle_remark").alias("remark"), "instruction")


def make_only_suffix(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """The final computed special remark, with the make-only note for single set pieces."""
    return remarks(spark, folder, profile).select(*KEY, F.col("computed_remark").alias("remark"))


def force_standard_note(spark: SparkSession, folder: str, remarks_mode: str = "fixed",
                        profile: Profile = DEFAULT) -> DataFrame:
    """The exported special remarks: the standard note ('fixed') or the computed remark."""
    if remarks_mode == "computed":
        return make_only_suffix(spark, folder, profile).select(*KEY, F.col("remark").alias("special_remarks"))
    w = rollup.roll_up_work_orders(tables.order_lines(spark, folder), ["item_id"], profile)
    return w.select(*KEY, F.lit(profile.standard_note).alias("special_remarks"))


def _web_lines(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.distinct_positions(tables.order_lines(spark, folder), ["special_remarks"])


def mirror_remarks(spark: SparkSession, folder: str) -> DataFrame:
    """Both remark columns on every web-upload line, each empty one taking the other's value."""
    lines = _web_lines(spark, folder)
    a, b = rm.mirror(F.lit(""), F.col("special_remarks"))
    return lines.select("batch_id", "file_no", "row_no", a.alias("special_remarks_a"), b.alias("special_remarks_b"))


def append_standard_note(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Both remark columns with the standard diamond-weight note appended once."""
    m = mirror_remarks(spark, folder)
    return m.select("batch_id", "file_no", "row_no",
                    rm.append_note(F.col("special_remarks_a"), profile).alias("special_remarks_a"),
                    rm.append_note(F.col("special_remarks_b"), profile).alias("special_remarks_b"))
