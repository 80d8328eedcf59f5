"""The three end-to-end jobs.

* ``process_orders``: order books to validated, production-ready rows with the
  style master assembled from the database tables, sets exploded into their
  component styles, grouped into labelled sheets by set flag, metal and grade.
* ``process_orders_optional_masters``: the same with the flat style master file
  and cross-reference as optional inputs; sets stay whole.
* ``merge_and_convert``: the web-upload route from raw workbook rows: every line
  kept, decoded, karat resolved, remarks and dates written, unknown groups left
  out of the sheets.

Each returns the exported rows with their sheet; ``rejected_orders`` returns
what an order route leaves out, with the reason.  With ``out`` the rows are
also written as one workbook per book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.operators import enrich, export, ingest, layout, masters, orders
from karatflow.plans.export import RUN_DATE, fits_sheet, kept_sheets
from karatflow.profile import DEFAULT, Profile
from karatflow.sources import sinks, store, tables
from karatflow.sources.tables import ORDER_TEXT_COLUMNS


def _with_sheets(rows: DataFrame, run_date: str, profile: Profile, drop_unknown: bool = False) -> DataFrame:
    """Rows of the kept sheets with their sheet number and name.

    The rows are needed twice (for the per-group manifest and for the rows
    themselves), so they are written once to the shared checkpoint folder
    instead of running the whole order plan twice; this also cuts the lineage.
    """
    rows = store.materialize(rows, "export_rows")
    sheets = kept_sheets(rows, run_date, profile, drop_unknown).select(*export.GROUP, "sheet_no", "sheet_name")
    return rows.join(sheets, export.GROUP).select("sheet_no", "sheet_name", *rows.columns)


def _maybe_write(rows: DataFrame, out: str | None, profile: Profile) -> None:
    if out is None:
        return
    sheets = sheet_sizes(rows).filter(fits_sheet(profile))
    header = layout.header_of(rows, profile)
    sinks.write_workbooks(rows.join(sheets, ["batch_id", "sheet_no"], "left_semi"), sheets, out, header)


def sheet_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_id", "sheet_no", "sheet_name").agg(F.count("*").alias("row_count"))


def refused_sheets(rows: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Sheets of a job's result with more rows than a workbook sheet holds; workbooks leave them out."""
    return sheet_sizes(rows).filter(~fits_sheet(profile))


def database_masters(spark: SparkSession, folder: str, profile: Profile = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Style master assembled from the database tables, and the cross-reference in database read order.

    Both carry ``ord`` as their read-order key (a struct) rather than a row
    number: the lookups only take the first or last row per key.  The database
    reads the cross-reference ordered by both codes, so within one design code
    its first row is the smallest (maker code, file order), nulls first.
    """
    t = tables.master_tables(spark, folder)
    if not masters.has_client_party(t, profile):
        raise ValueError(f"no party of client {profile.client!r} in the master tables")
    client = masters.client_style_master(t, profile, numbered=False)
    xref = tables.design_xref(spark, folder)
    xref_db = xref.select(F.struct("maker_design_code", "ord").alias("ord"), "retail_design_code",
                          "maker_design_code")
    return orders.master_from_client(client), xref_db


def order_route_rows(spark: SparkSession, folder: str, master: DataFrame | None, xref: DataFrame | None,
                     explode: bool, remarks_mode: str = "fixed", profile: Profile = DEFAULT) -> DataFrame:
    rows = orders.order_rows(tables.order_lines(spark, folder), master, xref, explode, profile)
    exportable = rows.filter(F.col("metal").isNotNull())
    return layout.export_frame(exportable, remarks_mode, profile, with_error=True)


def process_orders(spark: SparkSession, folder: str, run_date: str = RUN_DATE, remarks_mode: str = "fixed",
                   out: str | None = None, profile: Profile = DEFAULT) -> DataFrame:
    """Flagship job: validated production rows per labelled sheet, masters from the database tables."""
    master, xref = database_masters(spark, folder, profile)
    rows = _with_sheets(order_route_rows(spark, folder, master, xref, True, remarks_mode, profile),
                        run_date, profile)
    _maybe_write(rows, out, profile)
    return rows


def process_orders_optional_masters(spark: SparkSession, folder: str, use_master: bool = True,
                                    use_xref: bool = True, run_date: str = RUN_DATE, remarks_mode: str = "fixed",
                                    out: str | None = None, profile: Profile = DEFAULT) -> DataFrame:
    """The order job with the flat style master file and cross-reference, each optional; sets stay whole."""
    master = tables.style_master(spark, folder) if use_master else None
    xref = tables.design_xref(spark, folder) if use_xref else None
    rows = _with_sheets(order_route_rows(spark, folder, master, xref, False, remarks_mode, profile),
                        run_date, profile)
    _maybe_write(rows, out, profile)
    return rows


def rejected_orders(spark: SparkSession, folder: str, explode: bool = True, profile: Profile = DEFAULT) -> DataFrame:
    """Work orders (or set components) an order route leaves out of the export, with the reason."""
    w = enrich.flag_sets(orders.rollup.roll_up_work_orders(tables.order_lines(spark, folder), profile=profile))
    w = enrich.explode_sets(w) if explode else w
    return export.rejected_rows(w, profile)


def web_rows(cells: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Raw workbook rows to web-upload export rows (every ingested line kept)."""
    lines = ingest.headed_lines(cells, profile)
    return layout.web_lines(lines.select(*layout.POS, "received_at", *ORDER_TEXT_COLUMNS), profile)


def merge_and_convert(spark: SparkSession, folder: str, run_date: str = RUN_DATE, out: str | None = None,
                      profile: Profile = DEFAULT) -> DataFrame:
    """Web-upload job over raw workbook rows: merged books, decoded lines, sheets without unknown groups."""
    rows = layout.export_frame(web_rows(tables.sheet_cells(spark, folder), profile), profile=profile)
    result = _with_sheets(rows, run_date, profile, drop_unknown=True)
    _maybe_write(result, out, profile)
    return result


def order_export_groups(spark: SparkSession, folder: str, run_date: str = RUN_DATE, explode: bool = True,
                        profile: Profile = DEFAULT) -> DataFrame:
    """Sheet order of each book for the order route: ordinary groups before sets, metals by first
    appearance, grades ascending, with the sheet names and row counts."""
    master, xref = database_masters(spark, folder, profile)
    rows = store.materialize(order_route_rows(spark, folder, master, xref, explode, profile=profile), "order_rows")
    sheets = kept_sheets(rows, run_date, profile, drop_unknown=False)
    return sheets.select("batch_id", "sheet_no", "sheet_name", "merged", "metal", "grade_code", "row_count")


def project_export_layout(spark: SparkSession, folder: str, remarks_mode: str = "fixed",
                          profile: Profile = DEFAULT) -> DataFrame:
    """Every web-upload line in the order-import layout, with its group keys and position."""
    from karatflow.plans.export import export_lines

    return layout.export_frame(export_lines(spark, folder, profile), remarks_mode, profile)
