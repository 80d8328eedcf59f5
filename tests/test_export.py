"""Export jobs against SQL statements; dataset and workbook round trips."""

import dataclasses
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same
from karatflow.operators import layout
from karatflow.operators.export import GROUP
from karatflow.plans import export, pipelines
from karatflow.profile import DEFAULT, EXPORT_LAYOUT

CASES = [
    ("distinct_metals", export.distinct_metals, export.DISTINCT_METALS_SQL),
    ("group_manifest", export.group_manifest, export.GROUP_MANIFEST_SQL),
    ("group_label", export.group_label, export.GROUP_LABEL_SQL),
    ("drop_unknown_groups", export.drop_unknown_groups, export.DROP_UNKNOWN_GROUPS_SQL),
    ("rejected_components", export.rejected_components, export.REJECTED_COMPONENTS_SQL),
    ("rejected_export_rows", export.rejected_export_rows, export.REJECTED_EXPORT_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, job, sql):
    assert_same(job(spark, folder), duck, sql)


def test_groups_to_json(spark, folder):
    rows = layout.export_frame(export.export_lines(spark, folder)).join(
        export.kept_sheets(layout.export_frame(export.export_lines(spark, folder))).select(*GROUP, "sheet_no"), GROUP)
    want = {}
    for r in rows.orderBy("file_no", "row_no").collect():
        want.setdefault((r.batch_id, r.sheet_no), []).append({c: r["metal" if c == "Metal" else c] for c in EXPORT_LAYOUT})
    arrays = export.groups_to_json(spark, folder).collect()
    assert {r.part_no for r in arrays} == {1} and len(arrays) == len(want)
    assert {(r.batch_id, r.sheet_no): json.loads(r.records_json) for r in arrays} == want
    # Large sheets are cut into parts that follow each other.
    parts, joined = export.groups_to_json(spark, folder, array_rows=20).orderBy("part_no").collect(), {}
    for r in parts:
        own = json.loads(r.records_json)
        assert len(own) < 40 and r.part_no == 1 + (r.part_no > 1) * len([p for p in parts if (p.batch_id, p.sheet_no) == (r.batch_id, r.sheet_no) and p.part_no < r.part_no])
        joined.setdefault((r.batch_id, r.sheet_no), []).extend(own)
    assert joined == want and len(parts) > len(want)


def test_groups_over_the_sheet_limit_are_reported(spark, folder, duck):
    tiny = dataclasses.replace(DEFAULT, max_sheet_rows=20)
    assert_same(export.refused_groups(spark, folder, profile=tiny), duck, export.WRITE_ORDER_GROUPS_SQL + " WHERE row_count >= 20")


def test_layout_holds_every_line_in_its_group(spark, folder, duck):
    rows = pipelines.project_export_layout(spark, folder)
    assert_same(rows.groupBy("batch_id", "merged", "metal", "grade_code").agg(F.count("*").alias("row_count")), duck, export.WRITE_ORDER_GROUPS_SQL)


def test_order_groups_are_the_sheets_of_the_order_job(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    groups = {(r.batch_id, r.sheet_no, r.sheet_name): r for r in pipelines.order_export_groups(spark, small).collect()}
    sheets = pipelines.sheet_sizes(pipelines.process_orders(spark, small)).collect()
    assert {(r.batch_id, r.sheet_no, r.sheet_name): r.row_count for r in sheets} == {k: r.row_count for k, r in groups.items()}
    ordered = [groups[k] for k in sorted(groups)]
    for a, b in zip(ordered, ordered[1:]):
        if a.batch_id == b.batch_id:
            assert b.sheet_no == a.sheet_no + 1 and a.merged <= b.merged
            assert (a.merged, a.metal) != (b.merged, b.metal) or a.grade_code < b.grade_code
