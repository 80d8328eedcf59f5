"""End-to-end jobs: nothing is lost between export and rejection, sheets are consistent."""

import dataclasses
import os
import tempfile

from pyspark.sql import functions as F

from karatflow.plans import pipelines
from karatflow.profile import DEFAULT


def test_process_orders_accounts_for_every_component(spark, folder):
    rows = pipelines.process_orders(spark, folder)
    rejected = pipelines.rejected_orders(spark, folder, explode=True)
    from karatflow.operators import enrich, rollup
    from karatflow.sources import tables

    w = enrich.explode_sets(enrich.flag_sets(rollup.roll_up_work_orders(tables.order_lines(spark, folder))))
    total = w.count()
    assert rows.count() + rejected.count() == total
    assert rows.filter(F.col("sheet_name").isNull()).count() == 0
    assert set(rows.columns) >= {"StyleCode", "SpecialRemarks", "Error", "OrderGroup"}


def test_optional_masters_without_masters(spark, folder):
    with_m = pipelines.process_orders_optional_masters(spark, folder)
    without = pipelines.process_orders_optional_masters(spark, folder, use_master=False, use_xref=False)
    assert without.filter(F.col("Error").isNotNull()).count() == 0
    assert with_m.filter(F.col("Error").isNotNull()).count() > 0


def test_sheet_limit_refuses_only_in_workbooks(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tiny = dataclasses.replace(DEFAULT, max_sheet_rows=5)
    whole, limited = pipelines.process_orders(spark, small), pipelines.process_orders(spark, small, profile=tiny)
    assert limited.exceptAll(whole).count() == 0 and whole.count() == limited.count()
    refused = pipelines.refused_sheets(limited, tiny)
    assert refused.count() > 0 and refused.filter("row_count < 5").count() == 0
