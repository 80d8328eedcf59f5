"""Corrections of order books: style codes that can only mean one style, and orders that a new master judges anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.operators import enrich, masters
from karatflow.operators.orders import master_from_client
from karatflow.plans.masters import CLIENT_MASTER_SQL
from karatflow.plans.orders import (EXPLODED_SQL, REFERENCE_SQL, STYLE_CODE_REPAIRS_SQL, VALIDATED_SQL, _validated_sql,
                                    style_code_repairs, work_orders)
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import store, tables

_REPAIRS = STYLE_CODE_REPAIRS_SQL.removeprefix("WITH " + EXPLODED_SQL + ",\n")
APPLY_STYLE_REPAIRS_SQL = f"WITH {EXPLODED_SQL}{REFERENCE_SQL},\nrepairs AS (WITH {_REPAIRS})" + """,
single AS (SELECT ext_item_id AS old_code, min(style_code) AS new_code FROM repairs GROUP BY ext_item_id HAVING count(*) = 1),
corrected AS (SELECT e.* EXCLUDE (ext_item_id), s.old_code, s.new_code, s.new_code AS ext_item_id
              FROM exploded e JOIN single s ON e.ext_item_id = s.old_code),
validated AS (""" + _validated_sql("corrected") + """)
SELECT batch_id, wo_srl, component_no, old_code, new_code, error FROM validated"""

_DATABASE = "WITH " + VALIDATED_SQL.replace("style_master", "client_master")
RECHECK_AFTER_MASTER_UPDATE_SQL = f"""WITH {CLIENT_MASTER_SQL},
by_file AS (WITH {VALIDATED_SQL} SELECT * FROM validated),
by_database AS ({_DATABASE} SELECT * FROM validated)
SELECT f.batch_id, f.wo_srl, f.ext_item_id, f.error AS error_file, d.error AS error_database
FROM by_file f JOIN by_database d ON f.batch_id = d.batch_id AND f.wo_srl IS NOT DISTINCT FROM d.wo_srl
WHERE f.error IS DISTINCT FROM d.error"""


def apply_style_repairs(spark: SparkSession, folder: str, out: str | None = None, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders and set components whose unknown style code can mean one master style only, checked with that style.

    All work orders and components are written with the corrected codes to the store at ``out`` (a new one by
    default), where they replace their books (see :func:`karatflow.sources.store.read_groups`).  Codes that may mean
    several styles stay as they are; :func:`ambiguous_style_codes` lists them.
    """
    proposed = style_code_repairs(spark, folder, profile).groupBy("ext_item_id").agg(F.count("*").alias("n"), F.min("style_code").alias("new_code"))
    single = proposed.where("n = 1").select(F.col("ext_item_id").alias("old_code"), "new_code")
    rows = enrich.explode_sets(work_orders(spark, folder, profile))
    corrected = (rows.join(single, rows["ext_item_id"] == single["old_code"], "left")
                 .withColumn("ext_item_id", F.coalesce("new_code", "ext_item_id")))
    path = out or store.scratch_path(spark, "corrected_orders")
    books = tables.order_lines(spark, folder).select("batch_id").distinct()
    store.replace_groups(spark, corrected, books, path)
    repaired = store.read_groups(spark, path).join(books, "batch_id", "left_semi").where("new_code is not null")
    return enrich.validate_orders(repaired, tables.style_master(spark, folder), profile).select(
        "batch_id", "wo_srl", "component_no", "old_code", "new_code", "error")


def ambiguous_style_codes(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Unknown style codes that may mean several master styles, for the desk to decide."""
    return (style_code_repairs(spark, folder, profile).groupBy("ext_item_id")
            .agg(F.array_sort(F.collect_set("style_code")).alias("style_codes"), F.max("work_orders").alias("work_orders"))
            .where(F.size("style_codes") > 1))


def recheck_after_master_update(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders that the database's current style master judges differently than the master file did."""
    database = master_from_client(masters.client_style_master(tables.master_tables(spark, folder), profile, numbered=False))
    judged = work_orders(spark, folder, profile).select("batch_id", "wo_srl", "ext_item_id", "dia_wt", "diamond_pieces")
    for master, name in ((tables.style_master(spark, folder), "error_file"), (database, "error_database")):
        judged = enrich.validate_orders(judged, master, profile).withColumnRenamed("error", name).drop(
            "withchain", "master_wt", "master_pcs", "wrong_style_code")
    return judged.where(~F.col("error_file").eqNullSafe(F.col("error_database"))).select(
        "batch_id", "wo_srl", "ext_item_id", "error_file", "error_database")
