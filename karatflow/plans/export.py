"""Export jobs: group manifest, labels, unknown groups, rejected orders and the writers.

The web-upload rows come from ``order_lines`` (every line kept, decoded and
remarked); the order routes' rows come from :mod:`karatflow.plans.pipelines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from karatflow.operators import enrich, export, layout, rollup
from karatflow.plans.decode import KT_FINAL_SQL_EXPR, METAL_SQL_EXPR
from karatflow.plans.orders import EXPLODED_SQL, FLAGGED_SQL
from karatflow.plans.sqltext import case_map
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import sinks, store, tables
from karatflow.sources.tables import ORDER_TEXT_COLUMNS

RUN_DATE = "2027-01-10"

# ---- SQL statements -------------------------------------------------------------------------

_NOT_BLANK = " OR ".join(f"{c} IS NOT NULL" for c in ORDER_TEXT_COLUMNS)
EXPORT_LINES_SQL = f"""
lines AS (SELECT DISTINCT * EXCLUDE (received_at) FROM order_lines WHERE {_NOT_BLANK}),
grouped AS (SELECT *, 0 AS merged, coalesce({METAL_SQL_EXPR}, '') AS metal,
              coalesce(right(item_id, 2), '') AS grade_code, {KT_FINAL_SQL_EXPR} AS kt_final FROM lines),
metals AS (SELECT batch_id, metal, file_no AS first_file_no, row_no AS first_row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, metal ORDER BY file_no, row_no) AS k_ FROM grouped
  WHERE merged = 0) WHERE k_ = 1),
metal_order AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY first_file_no, first_row_no)
                AS INTEGER) AS metal_order FROM metals),
groups AS (SELECT batch_id, merged, metal, grade_code, count(*) AS row_count,
             arg_min(kt_final, (file_no, row_no)) AS karat FROM grouped GROUP BY ALL),
manifest AS (SELECT g.*, coalesce({case_map('g.grade_code', DEFAULT.grade_label)}, 'UNKNOWN') AS grade_label,
  m.metal_order,
  CAST(row_number() OVER (PARTITION BY g.batch_id ORDER BY g.merged, m.metal_order, g.grade_code) AS INTEGER)
    AS group_order
  FROM groups g JOIN metal_order m ON g.batch_id = m.batch_id AND g.metal = m.metal),
labelled AS (SELECT *, substring(grade_label || ' ' || karat || CASE WHEN merged = 1 THEN '_merged' ELSE '' END
  || '-' || strftime(DATE '{RUN_DATE}', '%d-%m-%y') || '-' || row_count || ' PCS', 1, 31) AS label FROM manifest),
marked AS (SELECT *, contains(lower(regexp_replace(label, '\\s', '', 'g')), 'unknown') AS unknown FROM labelled),
flagged_groups AS (SELECT *, unknown AND bool_or(NOT unknown) OVER (PARTITION BY batch_id) AS dropped FROM marked)"""

WRITE_ORDER_GROUPS_SQL = "WITH " + EXPORT_LINES_SQL + """
SELECT batch_id, merged, metal, grade_code, row_count FROM groups"""

DISTINCT_METALS_SQL = "WITH " + EXPORT_LINES_SQL + """
SELECT batch_id, metal, metal_order, first_file_no, first_row_no FROM metal_order"""

GROUP_MANIFEST_SQL = "WITH " + EXPORT_LINES_SQL + """
SELECT batch_id, merged, metal, grade_code, row_count, grade_label, karat, group_order FROM manifest"""

GROUP_LABEL_SQL = "WITH " + EXPORT_LINES_SQL + """
SELECT batch_id, merged, metal, grade_code, label FROM labelled"""

DROP_UNKNOWN_GROUPS_SQL = "WITH " + EXPORT_LINES_SQL + """
SELECT batch_id, merged, metal, grade_code, unknown, dropped FROM flagged_groups"""

EXPORT_WORKBOOKS_SQL = "WITH " + EXPORT_LINES_SQL + """,
sheets AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY group_order) AS INTEGER) AS sheet_no
           FROM flagged_groups WHERE NOT dropped),
named AS (SELECT *, row_number() OVER (PARTITION BY batch_id, label ORDER BY sheet_no) AS rep_ FROM sheets)
SELECT batch_id, sheet_no, CASE WHEN rep_ = 1 THEN label
  ELSE substring(label, 1, 31 - length('~' || rep_)) || '~' || rep_ END AS sheet_name,
  metal, grade_code, row_count FROM named"""

REJECTED_EXPORT_ROWS_SQL = "WITH " + FLAGGED_SQL + f""",
m AS (SELECT *, {METAL_SQL_EXPR} AS metal FROM flagged),
ordinary AS (SELECT DISTINCT batch_id, metal FROM m WHERE merged_set = 0 AND metal IS NOT NULL)
SELECT * FROM (
  SELECT m.batch_id, m.wo_srl, m.merged_set, m.metal,
    CASE WHEN m.metal IS NULL THEN 'no metal'
         WHEN m.merged_set = 1 AND o.metal IS NULL THEN 'set metal without ordinary rows' END AS reason
  FROM m LEFT JOIN ordinary o ON m.batch_id = o.batch_id AND m.metal = o.metal) WHERE reason IS NOT NULL"""


REJECTED_COMPONENTS_SQL = "WITH " + EXPLODED_SQL + f""",
m AS (SELECT *, {METAL_SQL_EXPR} AS metal FROM exploded),
ordinary AS (SELECT DISTINCT batch_id, metal FROM m WHERE merged_set = 0 AND metal IS NOT NULL)
SELECT batch_id, wo_srl, component_no, merged_set, ext_item_id, metal,
  CASE WHEN metal IS NULL THEN 'no metal' ELSE 'set metal without ordinary rows' END AS reason
FROM m WHERE metal IS NULL OR (merged_set = 1 AND NOT EXISTS (
  SELECT 1 FROM ordinary o WHERE o.batch_id = m.batch_id AND o.metal = m.metal))"""

JSON_ROWS = 50_000

# ---- jobs -----------------------------------------------------------------------------------

def export_lines(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Web-upload export rows of every order line, with their group keys."""
    return layout.web_lines(rollup.distinct_lines(tables.order_lines(spark, folder)), profile)


def manifest_of(rows: DataFrame, run_date: str = RUN_DATE, profile: Profile = DEFAULT) -> DataFrame:
    """Groups with row counts, labels, sheet order and unknown/dropped flags."""
    m = export.group_manifest(rows, "kt_final", profile)
    return export.mark_unknown(export.label_groups(m, run_date, profile))


def write_order_groups(spark: SparkSession, folder: str, out: str | None = None,
                       profile: Profile = DEFAULT) -> DataFrame:
    """Write the export rows as a dataset partitioned by book, set flag, metal and grade.

    Returns one row per written group with its row count.  Without ``out`` the
    dataset goes to a folder under the session's checkpoint folder.
    """
    path = out or store.scratch_path(spark, "order_groups")
    rows = layout.export_frame(export_lines(spark, folder, profile), profile=profile)
    rows = store.materialize(rows, "export_rows")
    sinks.write_groups_dataset(rows, path)
    # The same rows in one table: the dataset has a folder for every group, which are slow to list and read.
    return sinks.groups_manifest(rows)


def distinct_metals(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Each book's metals in order of first appearance (the export sheet order)."""
    return export.distinct_metals(export_lines(spark, folder, profile))


def group_manifest(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Each export group's size, grade label, karat and place in the sheet order."""
    return export.group_manifest(export_lines(spark, folder, profile), "kt_final", profile)


def group_label(spark: SparkSession, folder: str, run_date: str = RUN_DATE, profile: Profile = DEFAULT) -> DataFrame:
    """Each export group's sheet label for the given run date."""
    return manifest_of(export_lines(spark, folder, profile), run_date, profile).select(*export.GROUP, "label")


def drop_unknown_groups(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                        profile: Profile = DEFAULT) -> DataFrame:
    """Which export groups are unknown and which of those are dropped."""
    return manifest_of(export_lines(spark, folder, profile), run_date, profile).select(
        *export.GROUP, "unknown", "dropped")


def rejected_export_rows(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders the export leaves out, with the reason."""
    w = rollup.roll_up_work_orders(tables.order_lines(spark, folder), profile=profile)
    return export.rejected_rows(enrich.flag_sets(w), profile).select(
        "batch_id", "wo_srl", "merged_set", "metal", "reason")


def rejected_components(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders and set components that ``process_orders`` leaves out, with the reason.

    With the exported rows they make up every work order after sets are split.
    """
    w = enrich.flag_sets(rollup.roll_up_work_orders(tables.order_lines(spark, folder), profile=profile))
    return export.rejected_rows(enrich.explode_sets(w), profile).select(
        "batch_id", "wo_srl", "component_no", "merged_set", "ext_item_id", "metal", "reason")


def kept_sheets(rows: DataFrame, run_date: str = RUN_DATE, profile: Profile = DEFAULT,
                drop_unknown: bool = True) -> DataFrame:
    """Sheets of each book, numbered and uniquely named.

    With ``drop_unknown`` (the web-upload route) groups whose label says unknown
    are left out unless the book has no other group.
    """
    m = manifest_of(rows, run_date, profile).filter(F.col("group_order").isNotNull())
    if drop_unknown:
        m = m.filter(~F.col("dropped"))
    return export.sheet_names(m, profile)


def fits_sheet(profile: Profile = DEFAULT):
    """Whether a group's rows and a header fit one workbook sheet; only the workbook writer asks."""
    return F.col("row_count") < profile.max_sheet_rows


def refused_groups(spark: SparkSession, folder: str, run_date: str = RUN_DATE,
                   profile: Profile = DEFAULT) -> DataFrame:
    """Export groups too large for one sheet; they are reported and written only to the dataset."""
    m = manifest_of(export_lines(spark, folder, profile), run_date, profile)
    return m.filter(~fits_sheet(profile)).select(*export.GROUP, "row_count")


def export_workbooks(spark: SparkSession, folder: str, out: str | None = None, run_date: str = RUN_DATE,
                     profile: Profile = DEFAULT) -> DataFrame:
    """Write one workbook per book with a labelled sheet per kept group; return the sheet manifest."""
    path = out or store.scratch_path(spark, "workbooks")
    rows = layout.export_frame(export_lines(spark, folder, profile), profile=profile)
    rows = store.materialize(rows, "export_rows")
    sheets = store.materialize(kept_sheets(rows, run_date, profile).filter(fits_sheet(profile)), "sheets")
    header = layout.header_of(rows, profile)
    to_write = rows.join(sheets.select(*export.GROUP, "sheet_no"), export.GROUP)
    sinks.write_workbooks(to_write, sheets, path, header)
    return sheets.select("batch_id", "sheet_no", "sheet_name", "metal", "grade_code", "row_count")


def groups_to_json(spark: SparkSession, folder: str, run_date: str = RUN_DATE, profile: Profile = DEFAULT,
                   array_rows: int = JSON_ROWS) -> DataFrame:
    """Each exported sheet as a JSON array of its records in sheet order (nulls included), keyed by sheet name.

    Only a sheet of more than ``array_rows`` records is several arrays, told apart by ``part_no`` (from 1).  Each of
    them holds fewer than twice as many, so no group makes one huge value.
    """
    rows = store.materialize(layout.export_frame(export_lines(spark, folder, profile), profile=profile), "export_rows")
    sheets = store.materialize(kept_sheets(rows, run_date, profile).select(*export.GROUP, "sheet_no", "sheet_name", "row_count"), "sheets")
    large = store.materialize(sheets.filter(F.col("row_count") > array_rows).select(*export.GROUP), "large_sheets")
    # In large sheets runs of row numbers are counted, and parts are cut between runs, by how many records come before.
    run = [*export.GROUP, "file_no", "run"]
    numbered = rows.withColumn("run", F.floor(F.col("row_no") / array_rows))
    earlier = Window.partitionBy(*export.GROUP).orderBy("file_no", "run").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    parts = (numbered.join(large, export.GROUP, "left_semi").groupBy(*run).agg(F.count("*").alias("n"))
             .select(*run, (F.floor(before / array_rows) + 1).cast("int").alias("part_no")))
    parts = store.materialize(parts, "sheet_parts")
    # Large sheets are few, so their parts are sent to the records, which then move once, to their arrays.
    part = F.coalesce("part_no", F.lit(1)).alias("part_no")
    array = [*export.GROUP, "part_no"]
    named = sheets.join(parts.select(*array).distinct(), export.GROUP, "left").select(*export.GROUP, part, "sheet_no", "sheet_name")
    record = F.struct(*[layout.header_column(c).alias(c) for c in layout.header_of(rows, profile)])
    joined = numbered.join(parts, run, "left").select(*rows.columns, part).join(named, array)
    arrays = joined.groupBy(*array, "sheet_no", "sheet_name").agg(
        F.sort_array(F.collect_list(F.struct("file_no", "row_no", record.alias("r")))).alias("_rows"))
    return arrays.select("batch_id", "sheet_no", "sheet_name", "part_no",
                         F.to_json(F.transform("_rows", lambda x: x["r"]), {"ignoreNullFields": "false"})
                         .alias("records_json"))
