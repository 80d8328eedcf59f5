"""Export rows: order lines or work orders projected to the order-import sheet layout.

Both routes end here.  The web-upload route keeps every line; the order
routes use validated work orders.  Engine column names are turned into the
sheet's column names last; columns that a route does not produce are empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karatflow.functions import codes, dates, karat
from karatflow.functions import remarks as rm
from karatflow.operators import columns as colops
from karatflow.operators import export
from karatflow.profile import DEFAULT, Profile
from karatflow.sources.tables import ORDER_TEXT_COLUMNS

POS = ["batch_id", "file_no", "row_no"]


def other_value(other: Column, key: str) -> Column:
    """Value of a non-canonical column in ``other`` by its key (lower case, spaces removed)."""
    hit = F.map_filter(other, lambda k, v: F.replace(F.lower(k), F.lit(" "), F.lit("")) == key)
    return F.try_element_at(F.map_values(hit), F.lit(1))


def lines_from_ingest(ingested: DataFrame) -> DataFrame:
    """Headed workbook lines in the order-line shape (columns named by header text come from ``other``)."""
    o = F.col("other")
    extra = {
        "qty": other_value(o, "qty"),
        "pds_cw_qty": other_value(o, "pdscwqty"),
        "trans_date": other_value(o, "transdate"),
        "target_date": other_value(o, "targetdate"),
        "sku_number": F.coalesce(F.col("sku_no"), other_value(o, "skunumber")),
        "indent_name": other_value(o, "indentname"),
        "special_remarks": other_value(o, "specialremarks"),
        "min_wt": other_value(o, "minwt"),
        "max_wt": other_value(o, "maxwt"),
    }
    df = ingested.withColumns(extra)
    return df.select(*POS, "received_at", *[F.col(c) for c in ORDER_TEXT_COLUMNS])


def not_blank(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return cond


def web_lines(lines: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Every line kept (no roll-up), decoded, with karat, remarks and dates: the web-upload rows."""
    kept = lines.filter(not_blank(list(ORDER_TEXT_COLUMNS)))
    filled = colops.apply_column_fallbacks(kept)
    item, art = F.col("item_id"), F.col("article_code")
    metal = codes.metal_or_empty(item, profile)
    a, b = rm.mirror(F.lit(""), F.col("special_remarks"))
    df = filled.withColumns({
        "metal": metal,
        "kt_final": karat.resolve_karat(F.col("kt"), metal, item),
        "tone": codes.tone(item, profile),
        "item_size": codes.item_size(item, art, profile),
        "instruction": codes.certificate_instruction(item, profile),
        "stamp": codes.stamp_instruction(item, art, F.lit(0), profile),
        "special_remarks_a": rm.append_note(a, profile),
        "special_remarks_b": rm.append_note(b, profile),
        "expected": dates.expected_date(F.col("target_date")),
        "production": dates.production_date(F.col("target_date"), profile),
        "merged": F.lit(0),
        "component_no": F.lit(1),
        "grade_code": F.coalesce(codes.grade_code(item), F.lit("")),
    })
    df = df.withColumn("kt_quality", karat.karat_quality(F.col("kt_final"), F.col("stone_quality")))
    return colops.ensure_columns(df)


def sheet_columns(profile: Profile = DEFAULT) -> list[str]:
    """The layout's column names in order; special remarks are always there, job work numbers never."""
    names = [c for c in profile.export_layout if c.strip().upper() != "JOBWORKNUMBER"]
    return names if "SpecialRemarks" in names else [*names, "SpecialRemarks"]


def layout_columns(remarks_mode: str = "fixed", profile: Profile = DEFAULT, with_error: bool = False) -> list[Column]:
    """The sheet's columns, in layout order, from engine columns; a column that no route fills is empty text."""
    special = (F.lit(profile.standard_note) if remarks_mode == "fixed"
               else F.coalesce(F.col("special_remarks_a"), F.lit("")))
    cols = {
        "SrNo": F.lit(""),
        "StyleCode": F.col("ext_item_id"),
        "ItemSize": F.col("item_size"),
        "OrderQty": F.col("order_qty").cast("string"),
        "OrderItemPcs": F.col("order_item_pcs").cast("string"),
        "Tone": F.col("tone"),
        "ItemPoNo": F.col("indent_name"),
        "ItemRefNo": F.col("special_remarks_b"),
        "StockType": F.col("stock_type"),
        "MakeType": F.col("make_type"),
        "CustomerProductionInstruction": F.col("instruction"),
        "SpecialRemarks": special,
        "DesignProductionInstruction": F.col("design_production_instruction"),
        "StampInstruction": F.col("stamp"),
        "OrderGroup": F.col("item_id"),
        "Certificate": F.col("certificate"),
        "SKUNo": F.col("sku_number"),
        "Basestoneminwt": F.col("basestoneminwt"),
        "Basestonemaxwt": F.col("basestonemaxwt"),
        "Basemetalminwt": F.col("min_wt"),
        "Basemetalmaxwt": F.col("max_wt"),
        "Productiondeliverydate": F.col("production"),
        "Expecteddeliverydate": F.col("expected"),
        "SetPrice": F.col("set_price"),
        "StoneQuality": F.col("stone_quality"),
        "Article code": F.col("article_code"),
        "Sub Product Code": F.col("sub_product_code"),
    }
    cols["Error"] = F.col("error") if with_error else F.lit("")
    # The frame's group key is the layout's Metal column.
    return [cols.get(name, F.lit("")).alias(name) for name in sheet_columns(profile) if name != "Metal"]


def header_of(frame: DataFrame, profile: Profile = DEFAULT) -> list[str]:
    """The sheet header for an export frame: layout columns it carries, in layout order.

    The layout's ``Metal`` column is the group key ``metal`` (Spark column names
    ignore case, so the frame carries it once).
    """
    return [c for c in sheet_columns(profile) if c in frame.columns or c == "Metal"]


def header_column(name: str) -> Column:
    return F.col("metal") if name == "Metal" else F.col(f"`{name}`")


def export_frame(rows: DataFrame, remarks_mode: str = "fixed", profile: Profile = DEFAULT,
                 with_error: bool = False) -> DataFrame:
    """Group keys, position, work order, karat and the layout columns of export rows.

    Components of one set share a position; ``component_no`` orders them.
    """
    return rows.select(*export.GROUP, "file_no", "row_no", "component_no", "wo_srl", "kt_final",
                       *layout_columns(remarks_mode, profile, with_error))
