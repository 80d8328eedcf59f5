"""Every exported value of the three end-to-end jobs, for made-up order books."""

from decimal import Decimal

import pytest

from karatflow.plans import pipelines
from karatflow.profile import EXPORT_LAYOUT, STANDARD_NOTE
from made_books import line, stone, write_tables

RING, SET, BANGLE, UNKNOWN = "80000000001A600RBC", "80000000002A600UBC", "70000000003B6B2YHC", "Q0000000004A600RBC"
CERTIFICATE = "IGI CERT-({}), HALLMARK (STAMPING ON BOTH PART)"
WEIGHT_ERROR = "Dia Wt doesn't match (±3% tolerance), This is the master diamond weight {}"
PIECES_ERROR = "Diamond Pieces didn't match, This is the master diamond pieces {}"

LINES = [
    line(1, "1", item_id=RING, ext_item_id="ST1", article_code="RNG", sub_product_code="STD", sku_number="K1", indent_name="PO1",
         special_remarks="by post", min_wt="1.1", max_wt="1.3", target_date="03-03-2024"),
    stone(2, "1", "0.10", "2"), stone(3, "1", " 0.15 ", "3"),
    line(4, "2", item_id=SET, ext_item_id="ST2+ST3DT", article_code="SET", sub_product_code="STD", target_date="31-02-2025"),
    stone(5, "2", "1.00", "5"),
    line(6, "3", item_id=BANGLE, article_code="BNG"), stone(7, "3", "2", "4"),
    line(8, "4", item_id=UNKNOWN, ext_item_id="ST1", article_code="RNG"),
    *(line(n, "total") for n in range(9, 13)),
]
XREF = [{"ord": 1, "retail_design_code": BANGLE, "maker_design_code": "ST4"}, {"ord": 2, "retail_design_code": BANGLE, "maker_design_code": "ST5"}]
# Style code, main group, sub-group, diamond weight and pieces.
STYLES = [("ST1", "RING", "ENS RING", "0.25", 5), ("ST2", "PENDANT", "PENDANT", "1.04", 5), ("ST4", "BANGLE", "BANGLE", "2.00", 3)]


def exported(style, item, article, metal, tone, **values):
    """A whole export row; columns that are not given are as the jobs leave them by default."""
    row = dict.fromkeys(EXPORT_LAYOUT, "") | {"OrderQty": "1", "OrderItemPcs": "1", "SpecialRemarks": STANDARD_NOTE}
    row |= dict.fromkeys(("ItemPoNo", "ItemRefNo", "SKUNo", "Basemetalminwt", "Basemetalmaxwt", "Productiondeliverydate",
                          "Expecteddeliverydate", "Sub Product Code", "Error"))
    return row | {"StyleCode": style, "OrderGroup": item, "Article code": article, "Metal": metal, "Tone": tone} | values


RING_ROW = exported("ST1", RING, "RNG", "GA18", "P", ItemSize="12", ItemPoNo="PO1", ItemRefNo="by post", SKUNo="K1", Basemetalminwt="1.1", Basemetalmaxwt="1.3",
                    CustomerProductionInstruction=CERTIFICATE.format("VVS-GH"), StampInstruction="18KT, D-DIA.WT,CS.WT",
                    Productiondeliverydate="27-02-2024", Expecteddeliverydate="03-03-2024", **{"Sub Product Code": "STD"})
SET_ROW = exported("ST2", SET, "SET", "GA18", "PY", CustomerProductionInstruction=CERTIFICATE.format("VVS-GH"),
                   StampInstruction="18KT, D-SET DIA.WT, SET CS.WT", **{"Sub Product Code": "STD"})
BANGLE_ROW = exported("ST4", BANGLE, "BNG", "GA14", "Y", ItemSize="2.4 OPN", StampInstruction="14KT, G-DIA.WT,CS.WT",
                      CustomerProductionInstruction=CERTIFICATE.format("SI-GH") + " NEED CERTIFICATE OF PAIR",
                      Error=f"{PIECES_ERROR.format(3)}, PLEASE CHECK BANGLE SIZE")


def rows_of(job):
    """Exported rows by sheet name, in sheet order."""
    found = {}
    for r in sorted(job.collect(), key=lambda r: (r.batch_id, r.sheet_no, r.file_no, r.row_no, r.component_no)):
        found.setdefault(r.sheet_name, []).append({c: r["metal" if c == "Metal" else c] for c in EXPORT_LAYOUT})
    return found


@pytest.fixture(scope="module")
def folder(spark):
    retailer = {"party_no": 1, "legal_name": "Meridian Retail Limited", "firm_name": "Meridian Retail Ltd D", "party_code": "M"}
    numbered = list(enumerate(STYLES, 1))
    return write_tables(
        spark, order_lines=LINES, design_xref=XREF, parties=[retailer],
        product_groups=[{"grp_no": n, "grp_group_name": group, "grp_name": sub} for n, (_, group, sub, _, _) in numbered],
        party_styles=[{"style_id": n, "style_code": code, "reference_id": 10 + n, "grp_no": n, "customer_id": 1} for n, (code, *_) in numbered],
        base_styles=[{"style_id": 10 + n, "style_code": code} for n, (code, *_) in numbered],
        style_summaries=[{"style_id": n, "tot_dia_wt": Decimal(wt), "tot_dia_pc": pcs} for n, (*_, wt, pcs) in numbered],
        style_master=[{"ord": n, "style_code": code, "sku_no": code, "party_name": "Meridian Retail Ltd D", "main_group_prdct_ctg": group,
                       "sub_group_prdct_ctg": sub, "diamond_wt": Decimal(wt), "diamond_pcs": pcs} for n, (code, group, sub, wt, pcs) in numbered])


def test_order_job_with_database_masters(spark, folder):
    second = SET_ROW | {"StyleCode": "ST3", "Error": "Design number is wrong"}
    assert rows_of(pipelines.process_orders(spark, folder)) == {
        "VVS-GH GA18-10-01-27-1 PCS": [RING_ROW],
        "SI-GH GA14-10-01-27-1 PCS": [BANGLE_ROW],
        "VVS-GH GA18_merged-10-01-27-2 P": [SET_ROW | {"Error": WEIGHT_ERROR.format("1.04")}, second]}


def test_computed_remarks(spark, folder):
    rows = pipelines.process_orders(spark, folder, remarks_mode="computed").collect()
    assert sorted((r.StyleCode, r.SpecialRemarks) for r in rows) == [
        ("ST1", "MAINTAIN DIA.WT- 0.25 CTS, DIA TOL (+ - 3%) MAKE ONLY RING"),
        ("ST2", "MAINTAIN SET DIA.WT- 1.0 CTS, DIA TOL (+ - 3%)"), ("ST3", "MAINTAIN SET DIA.WT- 1.0 CTS, DIA TOL (+ - 3%)"),
        ("ST4", "MAINTAIN DIA.WT- 2.0 CTS, DIA TOL (+ - 3%) [QUANTITY FOR PAIR BANGLE, MAKE PAIR]")]


def test_order_job_with_and_without_files(spark, folder):
    whole = SET_ROW | {"StyleCode": "ST2+ST3DT"}
    sheets = ["VVS-GH GA18-10-01-27-1 PCS", "SI-GH GA14-10-01-27-1 PCS", "VVS-GH GA18_merged-10-01-27-1 P"]
    rows = rows_of(pipelines.process_orders_optional_masters(spark, folder))
    assert rows == dict(zip(sheets, [[RING_ROW], [BANGLE_ROW], [whole | {"Error": "Design number is wrong"}]]))
    bare = BANGLE_ROW | {"StyleCode": None, "CustomerProductionInstruction": CERTIFICATE.format("SI-GH"), "Error": None}
    rows = rows_of(pipelines.process_orders_optional_masters(spark, folder, use_master=False, use_xref=False))
    assert rows == dict(zip(sheets, [[RING_ROW], [bare], [whole]]))
    rows = rows_of(pipelines.process_orders_optional_masters(spark, folder, use_master=False))
    assert rows == dict(zip(sheets, [[RING_ROW], [bare | {"StyleCode": "ST4"}], [whole]]))


def cells(file_no, row_no, *values):
    return {"batch_id": 1, "file_no": file_no, "file": f"{file_no}.xlsx", "sheet_no": 1, "sheet": "Orders", "row_no": row_no, "cells": list(values)}


@pytest.fixture(scope="module")
def uploads(spark):
    """Two workbooks of one book whose headers differ, with a title row, an empty column and a blank row."""
    return write_tables(spark, sheet_cells=[
        cells(1, 1, "Purchase order"), cells(1, 2, "Item Id", "EXT  ITEM ID", "Article\ncode", "KT", "Special Remarks", "Target Date", "Empty"),
        cells(1, 3, RING, "ST1", "RNG", "18 k", "by post", "2024-03-03", None), cells(1, 4, None, None, None, None, None, None, None),
        cells(1, 5, UNKNOWN, "ST9", "RNG", None, None, None, None),
        cells(2, 1, "Code", "item_id", "Indent Name", "Qty", "SKU"), cells(2, 2, "VS", BANGLE, "PO2", "1", "K2")])


def test_upload_job(spark, uploads):
    ring = RING_ROW | {"ItemPoNo": None, "SKUNo": None, "Basemetalminwt": None, "Basemetalmaxwt": None, "Sub Product Code": None, "Error": "",
                       "ItemRefNo": f"by post {STANDARD_NOTE}"}
    bangle = exported(None, BANGLE, None, "GA14", "Y", StampInstruction="14KT, G-DIA.WT,CS.WT", CustomerProductionInstruction=CERTIFICATE.format("SI-GH"),
                      ItemPoNo="PO2", SKUNo="K2", ItemRefNo=STANDARD_NOTE, StoneQuality="VS", Error="")
    # The line of unknown metal has a known grade, so its sheet is kept.
    other = ring | {"StyleCode": "ST9", "OrderGroup": UNKNOWN, "Metal": "", "StampInstruction": ", D-DIA.WT,CS.WT", "ItemRefNo": STANDARD_NOTE,
                    "Productiondeliverydate": None, "Expecteddeliverydate": None}
    assert rows_of(pipelines.merge_and_convert(spark, uploads)) == {
        "VVS-GH 18KT-10-01-27-1 PCS": [ring], "VVS-GH -10-01-27-1 PCS": [other], "SI-GH 14KT-10-01-27-1 PCS": [bangle]}
