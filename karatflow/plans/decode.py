"""Line-level decoding jobs: metal, tone, grade, size, karat and dates of every order line.

All of them are narrow projections over distinct positions, evaluated in one
whole-stage-codegen span after the position de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.functions import codes, dates, karat
from karatflow.operators import rollup
from karatflow.plans.sqltext import case_map, karat_from_text_sql, normalize_karat_sql
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import tables

POS = ["batch_id", "file_no", "row_no"]


def _lines(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return rollup.distinct_positions(tables.order_lines(spark, folder), columns)


METAL_SQL_EXPR = case_map("substring(item_id, 1, 1)", DEFAULT.metal)

DECODE_METAL_SQL = f"""
SELECT DISTINCT batch_id, file_no, row_no, {METAL_SQL_EXPR} AS metal,
  coalesce({METAL_SQL_EXPR}, '') AS metal_or_empty
FROM order_lines"""


def decode_metal(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Metal and karat of each line from its item code's first character."""
    item = F.col("item_id")
    return _lines(spark, folder, ["item_id"]).select(
        *POS, codes.metal(item, profile).alias("metal"), codes.metal_or_empty(item, profile).alias("metal_or_empty"))


_TONE_CHAR = "CASE WHEN length(item_id) >= 16 THEN substring(item_id, 16, 1) END"
DECODE_TONE_SQL = f"""
SELECT DISTINCT batch_id, file_no, row_no, coalesce({case_map(_TONE_CHAR, DEFAULT.tone)}, {_TONE_CHAR}) AS tone
FROM order_lines"""


def decode_tone(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Metal tone of each line from the item code's sixteenth character."""
    return _lines(spark, folder, ["item_id"]).select(*POS, codes.tone(F.col("item_id"), profile).alias("tone"))


GRADE_LABEL_SQL_EXPR = f"coalesce({case_map('right(item_id, 2)', DEFAULT.grade_label)}, 'UNKNOWN')"
CERTIFICATE_INSTRUCTION_SQL = f"""
SELECT DISTINCT batch_id, file_no, row_no, {GRADE_LABEL_SQL_EXPR} AS grade_label,
  'IGI CERT-(' || {GRADE_LABEL_SQL_EXPR} || '), HALLMARK (STAMPING ON BOTH PART)' AS instruction
FROM order_lines"""


def certificate_instruction(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Grade certificate and hallmark instruction of each line."""
    item = F.col("item_id")
    return _lines(spark, folder, ["item_id"]).select(
        *POS, codes.grade_label(item, profile).alias("grade_label"),
        codes.certificate_instruction(item, profile).alias("instruction"))


_S = "(CASE WHEN length(item_id) >= 13 THEN substring(item_id, 12, 2) ELSE '' END)"
_V = "coalesce(substring(item_id, 14, 2), '')"
ITEM_SIZE_SQL_EXPR = f"""CASE
  WHEN article_code = 'RNG' THEN coalesce({case_map(_S, DEFAULT.ring_size)}, '')
  WHEN article_code IN ('BRC', 'BAN', 'BLT') THEN coalesce({case_map(_S, DEFAULT.bracelet_size)}, '')
  WHEN article_code IN ('BNG', 'BAG') THEN coalesce({case_map(_S, DEFAULT.bangle_size)}, '')
  WHEN article_code = 'MSR' THEN coalesce({case_map(_S, DEFAULT.chain_length)}, '')
  WHEN article_code = 'PDC' THEN coalesce({case_map(_S, DEFAULT.chain_length)}, '') || ' INCH'
  WHEN article_code = 'ERG' THEN CASE WHEN coalesce(length(item_id), 0) < 15 THEN ''
                                     WHEN {_V} IN ('71', '76') THEN '' ELSE {_V} END
  ELSE '' END"""
DECODE_ITEM_SIZE_SQL = f"""
SELECT DISTINCT batch_id, file_no, row_no, {ITEM_SIZE_SQL_EXPR} AS item_size FROM order_lines"""


def decode_item_size(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Production size of each line by article type."""
    return _lines(spark, folder, ["item_id", "article_code"]).select(
        *POS, codes.item_size(F.col("item_id"), F.col("article_code"), profile).alias("item_size"))


KARAT_FROM_TEXT_SQL = f"""
SELECT DISTINCT batch_id, file_no, row_no,
  {karat_from_text_sql("coalesce(" + METAL_SQL_EXPR + ", '')")} AS from_metal,
  {karat_from_text_sql("item_id")} AS from_item
FROM order_lines"""


def karat_from_text(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Karat named in the decoded metal and in the item code of each line."""
    item = F.col("item_id")
    return _lines(spark, folder, ["item_id"]).select(
        *POS, karat.karat_from_text(codes.metal_or_empty(item, profile)).alias("from_metal"),
        karat.karat_from_text(item).alias("from_item"))


NORMALIZE_KARAT_SQL = f"SELECT kt, {normalize_karat_sql('kt')} AS kt_norm FROM (SELECT DISTINCT kt FROM order_lines)"


def normalize_karat(spark: SparkSession, folder: str) -> DataFrame:
    """Each declared karat spelling and its standard code."""
    kts = tables.order_lines(spark, folder).select("kt").distinct()
    return kts.select("kt", karat.normalize_karat(F.col("kt")).alias("kt_norm"))


_CHOSEN = f"""coalesce(nullif(kt, ''), nullif({karat_from_text_sql("coalesce(" + METAL_SQL_EXPR + ", '')")}, ''),
  nullif({karat_from_text_sql("item_id")}, ''))"""
KT_FINAL_SQL_EXPR = f"CASE WHEN {_CHOSEN} IS NULL THEN '' ELSE {normalize_karat_sql(_CHOSEN)} END"
RESOLVE_KARAT_SQL = f"SELECT DISTINCT batch_id, file_no, row_no, {KT_FINAL_SQL_EXPR} AS kt_final FROM order_lines"


def kt_final(profile: Profile = DEFAULT):
    item = F.col("item_id")
    return karat.resolve_karat(F.col("kt"), codes.metal_or_empty(item, profile), item)


def resolve_karat(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Final karat of each line: declared, else from the metal, else from the item code."""
    return _lines(spark, folder, ["item_id", "kt"]).select(*POS, kt_final(profile).alias("kt_final"))


def _edge_trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


KARAT_QUALITY_LABEL_SQL = f"""
WITH l AS (SELECT DISTINCT * EXCLUDE (received_at) FROM order_lines),
a AS (SELECT batch_id, count(quality) AS q, count(code) AS c FROM l GROUP BY batch_id),
s AS (SELECT l.batch_id, l.file_no, l.row_no, {KT_FINAL_SQL_EXPR} AS kt_final,
        coalesce(CASE WHEN a.q = 0 THEN l.code ELSE l.quality END, '') AS stone_quality
      FROM l JOIN a ON l.batch_id = a.batch_id)
SELECT batch_id, file_no, row_no,
  {_edge_trim_sql(_edge_trim_sql('kt_final') + " || ' ' || " + _edge_trim_sql('stone_quality'))} AS kt_quality
FROM s"""


def karat_quality_label(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Combined karat and stone-quality label of each line."""
    from karatflow.operators import columns as colops

    lines = _lines(spark, folder, ["item_id", "kt", "quality", "code"])
    filled = colops.apply_column_fallbacks(lines)
    return filled.select(*POS, karat.karat_quality(kt_final(profile), F.col("stone_quality")).alias("kt_quality"))


def _date_sql(x: str) -> str:
    """SQL for the accepted delivery-date forms, as a date (null when unreadable)."""
    s = f"regexp_replace(trim({x}), ' 00:00:00$', '')"
    months = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"
    return f"""(CASE
      WHEN regexp_full_match({s}, '(\\d{{1,2}})-(\\d{{1,2}})-(\\d{{4}})') THEN
        try_strptime(regexp_extract({s}, '^(\\d+)-(\\d+)-(\\d+)$', 3) || '-' || regexp_extract({s}, '^(\\d+)-(\\d+)-(\\d+)$', 2)
          || '-' || regexp_extract({s}, '^(\\d+)-(\\d+)-(\\d+)$', 1), '%Y-%m-%d')
      WHEN regexp_full_match({s}, '(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})') THEN try_strptime({s}, '%d/%m/%Y')
      WHEN regexp_full_match({s}, '(\\d{{2}})\\.(\\d{{2}})\\.(\\d{{4}})') THEN try_strptime({s}, '%d.%m.%Y')
      WHEN regexp_full_match({s}, '(\\d{{1,2}})-(\\d{{1,2}})-(\\d{{2}})') THEN
        try_strptime('20' || regexp_extract({s}, '^(\\d+)-(\\d+)-(\\d+)$', 3) || '-' || regexp_extract({s}, '^(\\d+)-(\\d+)-(\\d+)$', 2)
          || '-' || regexp_extract({s}, '^(\\d+)-(\\d+)-(\\d+)$', 1), '%Y-%m-%d')
      WHEN regexp_full_match({s}, '(\\d{{2}})-([A-Za-z]{{3}})-(\\d{{4}})')
           AND list_position({months}, upper(regexp_extract({s}, '-([A-Za-z]{{3}})-', 1))) IS NOT NULL THEN
        try_strptime(regexp_extract({s}, '(\\d{{4}})$', 1) || '-'
          || list_position({months}, upper(regexp_extract({s}, '-([A-Za-z]{{3}})-', 1))) || '-'
          || regexp_extract({s}, '^(\\d{{2}})', 1), '%Y-%m-%d')
      WHEN regexp_full_match({s}, '(\\d{{4}})-(\\d{{2}})-(\\d{{2}})') THEN try_strptime({s}, '%Y-%m-%d')
    END)::DATE"""


DELIVERY_DATE_SQL_EXPR = _date_sql("target_date")
DELIVERY_DATES_SQL = f"""
SELECT DISTINCT batch_id, file_no, row_no, strftime({DELIVERY_DATE_SQL_EXPR}, '%d-%m-%Y') AS expected,
  strftime({DELIVERY_DATE_SQL_EXPR} - INTERVAL 5 DAY, '%d-%m-%Y') AS production
FROM order_lines"""


def delivery_dates(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Expected delivery and production dates of each line, day first."""
    t = F.col("target_date")
    return _lines(spark, folder, ["target_date"]).select(
        *POS, dates.expected_date(t).alias("expected"), dates.production_date(t, profile).alias("production"))


KARAT_METAL_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT batch_id, file_no, row_no, {normalize_karat_sql('kt')} AS declared,
    {karat_from_text_sql("coalesce(" + METAL_SQL_EXPR + ", '')")} AS encoded
  FROM order_lines)
WHERE declared <> '' AND encoded <> '' AND declared <> encoded"""


def karat_metal_mismatch(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Lines whose declared karat contradicts the karat of the item code's metal character."""
    item = F.col("item_id")
    decoded = _lines(spark, folder, ["item_id", "kt"]).select(
        *POS, karat.normalize_karat(F.col("kt")).alias("declared"),
        karat.karat_from_text(codes.metal_or_empty(item, profile)).alias("encoded"))
    return decoded.filter((F.col("declared") != "") & (F.col("encoded") != "")
                          & (F.col("declared") != F.col("encoded")))
