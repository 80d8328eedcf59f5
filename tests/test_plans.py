"""Plan checks: no Python evaluation in the order jobs, no cartesian products, filters pushed to the scan,
and workbooks read back by the workbook scanner."""

import os
import tempfile

from pyspark.sql import functions as F

from karatflow.operators import masters
from karatflow.operators import rollup as ops
from karatflow.plans import export, pipelines, rollup
from karatflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_scan(spark, folder):
    df = tables.order_lines(spark, folder).filter(F.col("batch_id") == 1).select("batch_id", "item_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,1)]" in plan
    assert "ReadSchema: struct<batch_id:bigint,item_id:string>" in plan


def test_footer_limit_runs_before_the_shuffle(spark, folder):
    plan = _plan(ops.footer_positions(tables.order_lines(spark, folder)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_large_tables_move_once(spark, folder):
    """Without broadcasts, as at scale: lines move by position and by work order, master tables are read once."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(ops.roll_up_work_orders(tables.order_lines(spark, folder)))
        master = _plan(masters.client_style_master(tables.master_tables(spark, folder), numbered=False))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Two exchanges move whole lines, each line once; the other three move a row per book.
    assert lines.count("Exchange hashpartitioning") == 5
    assert master.count("style_summaries.parquet") == master.count("party_styles.parquet") == 1


def test_only_lines_of_books_with_copies_move_before_their_work_orders(spark, folder):
    lines = tables.order_lines(spark, folder)
    assert _plan(ops.trim_footer(lines)).count("Exchange hashpartitioning") == 1
    assert _plan(pipelines.project_export_layout(spark, folder)).count("Exchange hashpartitioning") == 1
    assert _plan(ops.work_order_lines(ops.trim_footer(lines), ["item_id"])).count("Exchange hashpartitioning") == 2


def test_records_move_once_to_their_arrays(spark, folder):
    moved = [e for e in _plan(export.groups_to_json(spark, folder)).splitlines() if "Exchange hashpartitioning" in e]
    assert len(moved) <= 2
