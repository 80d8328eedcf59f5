"""Set, lookup, validation and remark jobs against their SQL statements, plus hand cases."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same
from karatflow.functions import remarks as rm
from karatflow.operators import enrich
from karatflow.plans import orders

CASES = [
    ("flag_sets", orders.flag_sets, orders.FLAG_SETS_SQL),
    ("explode_sets", orders.explode_sets, orders.EXPLODE_SETS_SQL),
    ("stamp_instruction", orders.stamp_instruction, orders.STAMP_INSTRUCTION_SQL),
    ("fill_style_code", orders.fill_style_code, orders.FILL_STYLE_CODE_SQL),
    ("flag_set_members", orders.flag_set_members, orders.FLAG_SET_MEMBERS_SQL),
    ("attach_category", orders.attach_category, orders.ATTACH_CATEGORY_SQL),
    ("validate_orders", orders.validate_orders, orders.VALIDATE_ORDERS_SQL),
    ("unmatched_styles", orders.unmatched_styles, orders.UNMATCHED_STYLES_SQL),
    ("validation_summary", orders.validation_summary, orders.VALIDATION_SUMMARY_SQL),
    ("set_components_check", orders.set_components_check, orders.SET_COMPONENTS_CHECK_SQL),
    ("weight_remark", orders.weight_remark, orders.WEIGHT_REMARK_SQL),
    ("chain_suffix", orders.chain_suffix, orders.CHAIN_SUFFIX_SQL),
    ("bangle_instruction", orders.bangle_instruction, orders.BANGLE_INSTRUCTION_SQL),
    ("make_only_suffix", orders.make_only_suffix, orders.MAKE_ONLY_SUFFIX_SQL),
    ("force_standard_note", orders.force_standard_note, orders.FORCE_STANDARD_NOTE_SQL),
    ("mirror_remarks", orders.mirror_remarks, orders.MIRROR_REMARKS_SQL),
    ("style_code_repairs", orders.style_code_repairs, orders.STYLE_CODE_REPAIRS_SQL),
    ("append_standard_note", orders.append_standard_note, orders.APPEND_STANDARD_NOTE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, job, sql):
    assert_same(job(spark, folder), duck, sql)


def test_explode_examples(spark):
    df = spark.createDataFrame(
        [("1", "A+BDT", 1), ("2", "ADT+B", 1), ("3", "A & B", 1), ("4", "A+", 1), ("5", None, 0)],
        "wo_srl string, ext_item_id string, merged_set int")
    got = sorted((r.wo_srl, r.component_no, r.ext_item_id) for r in enrich.explode_sets(df).collect())
    assert got == [("1", 1, "A"), ("1", 2, "B"), ("2", 1, "ADT"), ("2", 2, "B"), ("3", 1, "A & B"),
                   ("4", 1, "A"), ("4", 2, ""), ("5", 1, None)]


def test_validation_tolerance_is_inclusive(spark):
    df = spark.createDataFrame(
        [("0.97", 1), ("1.03", 1), ("1.0301", 1), ("1.00", 2)], "w string, p int"
    ).select(F.col("w").cast("decimal(18,4)").alias("w"), F.col("p").cast("decimal(18,4)").alias("p"))
    wrong, err = enrich.validation(F.col("w"), F.col("p"), F.lit(None).cast("string"), F.lit(True),
                                   F.lit(Decimal("1.0000")).cast("decimal(18,4)"), F.lit(1).cast("bigint"))
    got = [r.e for r in df.select(err.alias("e")).collect()]
    assert got[0] is None and got[1] is None
    assert got[2] == "Dia Wt doesn't match (±3% tolerance), This is the master diamond weight 1.0"
    assert got[3] == "Diamond Pieces didn't match, This is the master diamond pieces 1"


def test_decimal_text(spark):
    df = spark.createDataFrame([("0.2500",), ("2.0000",), ("0",), ("10.0100",)], "d string")
    got = [r.t for r in df.select(rm.decimal_text(F.col("d").cast("decimal(18,4)")).alias("t")).collect()]
    assert got == ["0.25", "2.0", "0.0", "10.01"]


def test_weight_remark_example(spark):
    df = spark.createDataFrame([("90000000003ZZ72VHD", "ERG", None, 0, "0.25")],
                               "item string, art string, sub string, m int, w string")
    r = df.select(rm.weight_remark(F.col("w").cast("decimal(18,4)"), F.col("item"), F.col("art"), F.col("sub"),
                                   F.col("m")).alias("r")).first().r
    assert r == "72 (USE SOUTH SCREW) MAINTAIN DIA.WT- 0.25 CTS, DIA TOL (+ - 3%)"


def test_append_note_is_idempotent(spark):
    df = spark.createDataFrame([("",), ("x",), ("maintain dia.wt- 0.03 cts,dia tol (+ - 3%),",)], "v string")
    once = df.select(rm.append_note(F.col("v")).alias("v"))
    twice = once.select(rm.append_note(F.col("v")).alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]
