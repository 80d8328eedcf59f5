"""Business profile: the code tables, layouts and constants of the order jobs.

Every value here is data the retailer and the manufacturer agreed on; the
jobs read them from a :class:`Profile` so that a second client can bring its
own tables without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType


def _frozen(d: dict) -> MappingProxyType:
    return MappingProxyType(dict(d))


# Metal and karat by the first character of the item code.
METAL = {
    "2": "GA22",
    "3": "GA23",
    "6": "GA24(99.5)",
    "4": "GA24(99.9)",
    "7": "GA14",
    "8": "GA18",
    "9": "GA09",
    "S": "S999",
    "A": "S925",
    "P": "PT95",
    "W": "GAWHI18KT",
    "Y": "GAWHI14KT",
    "Z": "GAWHI9KT",
}

# Karat stamp by the first character of the item code.
STAMP_KARAT = {
    "2": "22KT",
    "3": "23KT",
    "6": "24KT",
    "4": "24KT",
    "7": "14KT",
    "8": "18KT",
    "9": "9KT",
    "S": "S999",
    "A": "S925",
    "P": "PT95",
    "W": "GAWHI18KT",
    "Y": "GAWHI14KT",
    "Z": "GAWHI9KT",
}

# Metal tone by the sixteenth character of the item code.
TONE = {"R": "P", "U": "PY", "V": "YW", "X": "PW", "Z": "PYW"}

# Diamond grade label by the last two characters of the item code.
GRADE_LABEL = {
    "BC": "VVS-GH",
    "BB": "VVS-EF",
    "EC": "VS-GH",
    "HD": "SI-JK",
    "HC": "SI-GH",
    "ED": "VS-IJ",
    "BD": "VVS-IJ",
}

# Diamond grade letter (used in stamps and party names) by the same two characters.
GRADE_LETTER = {"BC": "D", "BB": "C", "EC": "E", "HD": "F", "HC": "G", "ED": "X", "BD": "Z"}

# Ring size by size code (characters 12-13 of the item code).
RING_SIZE = {
    "A1": "04", "A2": "06", "A3": "07", "A4": "09", "A5": "10",
    "A6": "12", "A7": "13", "A8": "15", "A9": "17", "B1": "18",
    "B2": "20", "B3": "21", "B4": "23", "B5": "24", "B6": "26",
    "B7": "28", "B8": "29", "B9": "31", "C1": "32",
}

# Bangle size by size code.
BANGLE_SIZE = {"B6": "2.4 OPN", "B8": "2.6 AANI", "A8": "FS", "B9": "2.7 AANI", "C1": "2.8 AANI"}

# Bracelet size by size code: every bangle size plus these (A6 keeps its trailing space).
BRACELET_SIZE = {
    **BANGLE_SIZE,
    "E2": "2.2 OPN", "E3": "2.3 OPN", "E4": "2.4 OPN", "E5": "2.6 OPN",
    "A5": "6 INCH", "A6": "6.5 INCH ", "A7": "7 INCH", "A9": "8 INCH",
    "B1": "8.5 INCH", "B2": "9 INCH", "B3": "9.5",
}

# Chain length by size code.
CHAIN_LENGTH = {"A8": "16", "B1": "18", "B3": "20", "B5": "22"}

# Remark notes by variant code (characters 14-15 of the item code).
VARIANT_NOTE = {
    "A1": "Prefix_A1",
    "A2": "Prefix_A2",
    "B1": "QUANTITY FOR SINGLE BANGLE (MAKE SINGLE PCS)",
    "B2": "[QUANTITY FOR PAIR BANGLE, MAKE PAIR]",
    "75": "75 (FULL BALI)",
    "72": "72 (USE SOUTH SCREW)",
    "70": "70 (USE TAR)",
}

# Piece name by article code, for the "make only" instruction.
ARTICLE_NAME = {
    "ERG": "EARRING",
    "BLT": "BRACELET",
    "BNG": "BANGLE",
    "NLS": "NECKLACE",
    "NKL": "NECKLACE",
    "RNG": "RING",
    "PDC": "PENDANT",
    "PDT": "PENDANT",
}

# Style-master sub-groups that register a style as part of a set (spellings are data).
SET_CATEGORIES = (
    "ENS BRACELETE", "ENS PENDANT", "ENS NECKLACE", "ENS EARRING", "ENS RING",
    "NLS EARRING", "NLS NECKLACE", "PDS PENDANT", "ENS TANMANYA", "PDS EARRING",
    "SET ENS NECKLACE", "SET ENS NECKLACE EARRING", "SET ENS LADIES RING",
    "ENS TANMANIYA EARRING", "SET ENS BANGLE", "SET ENS PENDANT EARRING",
    "SET ENS PENDANT", "SET ENS TANMANYA EARRING", "SET ENS BRACELET",
    "SET ENS TANMANYA", "SET ENS NOSEPIN", "SET ENS OVEL BANGLE (BRC)",
    "SET ENS NECKLET", "SET ENS MANG TIKKA", "NECKLET SET", "NECKLET EARRING",
)

# Words that mark a header row of an order sheet.
HEADER_WORDS = (
    "item id", "itemid", "item_id", "work order id", "wo srl", "article code",
    "sub product code", "ext item id", "skuno", "sku", "trans date", "qty",
    "net qty", "pure qty", "diamond pieces", "dia wt", "quality", "kt", "code",
)

# Canonical column name by header key (lower case, no spaces, '-' as '_').
HEADER_ALIASES = {
    "Item Id": ("itemid", "item_id"),
    "Ext Item Id": ("extitemid", "ext_item_id", "extitemid."),
    "SKUNo": ("skuno", "sku", "skunumber", "sku_no", "sku.number"),
    "Article code": ("articlecode", "article_code"),
    "Sub Product Code": ("subproductcode", "sub_product_code"),
    "Work Order Id": ("workorderid", "work_order_id"),
    "WO Srl": ("wosrl", "wo_srl", "wo.serial", "wo_srno"),
    "Qty.1": ("qty.1", "qty1", "qty_1"),
    "Item Id Stone": ("itemidstone", "item_id_stone"),
    "Code": ("code",),
    "QUALITY": ("quality",),
    "KT": ("kt", "karat"),
}

# Canonical names that make a sheet an order sheet.
ORDER_SHEET_COLUMNS = (
    "Item Id", "Ext Item Id", "Work Order Id", "Article code", "Sub Product Code",
    "SKUNo", "Code", "QUALITY", "KT",
)

# Canonical header name -> engine column name for the headed order lines.
CANONICAL_COLUMNS = {
    "WO Srl": "wo_srl",
    "Work Order Id": "work_order_id",
    "Item Id": "item_id",
    "Ext Item Id": "ext_item_id",
    "Article code": "article_code",
    "Sub Product Code": "sub_product_code",
    "SKUNo": "sku_no",
    "Qty.1": "qty_1",
    "Item Id Stone": "item_id_stone",
    "Code": "code",
    "QUALITY": "quality",
    "KT": "kt",
}

# Export layout: the order-import sheet's columns, in order.
EXPORT_LAYOUT = (
    "SrNo", "StyleCode", "ItemSize", "OrderQty", "OrderItemPcs", "Metal", "Tone", "ItemPoNo",
    "ItemRefNo", "StockType", "MakeType", "CustomerProductionInstruction", "SpecialRemarks",
    "DesignProductionInstruction", "StampInstruction", "OrderGroup", "Certificate", "SKUNo",
    "Basestoneminwt", "Basestonemaxwt", "Basemetalminwt", "Basemetalmaxwt",
    "Productiondeliverydate", "Expecteddeliverydate", "SetPrice", "StoneQuality",
    "Article code", "Sub Product Code", "Error",
)

# A second order sheet's columns, in order, for makers that take orders in this form.
VENDOR_ORDER_LAYOUT = (
    "Customer", "OrderType", "MakeType", "OrderDate", "DelDate", "MfgDate", "DiaReqDate", "OrderBy",
    "OrderRemarks", "BatchNo", "ProdCode", "LineId", "CatelogNo/Style No", "MetalShape", "Purity",
    "METALCOLOR", "Qty", "ItemSize", "Stamping", "CertName", "Remarks", "DMetalGroup", "DMetalShape",
    "PLATING", "MinWt", "MaxWt", "DesignProductionInstruction", "CustomerProductionInstruction",
    "OrderNumber", "ReqNo", "VendorSite", "TitanCollection", "TitanJobworkNo", "TitanDVRNO",
    "TitanOfflineNo", "TitanTOCOrderType",
)

# Standard diamond-weight note written to the remark columns.
STANDARD_NOTE = "MAINTAIN DIA.WT- 0.03 CTS,DIA TOL (+ - 3%),"

# Stone code of a certified diamond line.
CERTIFIED_STONE = "DRD-IGI"



@dataclass(frozen=True)
class Profile:
    """What one client's order jobs are parameterised by."""

    client: str = "Meridian"
    party_prefix: str = "Meridian Retail Ltd"
    certified_stone: str = CERTIFIED_STONE
    footer_rows: int = 4
    sparse_threshold: float = 0.99
    tolerance: str = "0.03"
    lead_days: int = 5
    standard_note: str = STANDARD_NOTE
    label_width: int = 31
    max_sheet_rows: int = 1_048_576
    metal: MappingProxyType = field(default_factory=lambda: _frozen(METAL))
    stamp_karat: MappingProxyType = field(default_factory=lambda: _frozen(STAMP_KARAT))
    tone: MappingProxyType = field(default_factory=lambda: _frozen(TONE))
    grade_label: MappingProxyType = field(default_factory=lambda: _frozen(GRADE_LABEL))
    grade_letter: MappingProxyType = field(default_factory=lambda: _frozen(GRADE_LETTER))
    ring_size: MappingProxyType = field(default_factory=lambda: _frozen(RING_SIZE))
    bangle_size: MappingProxyType = field(default_factory=lambda: _frozen(BANGLE_SIZE))
    bracelet_size: MappingProxyType = field(default_factory=lambda: _frozen(BRACELET_SIZE))
    chain_length: MappingProxyType = field(default_factory=lambda: _frozen(CHAIN_LENGTH))
    variant_note: MappingProxyType = field(default_factory=lambda: _frozen(VARIANT_NOTE))
    article_name: MappingProxyType = field(default_factory=lambda: _frozen(ARTICLE_NAME))
    set_categories: tuple = SET_CATEGORIES
    header_words: tuple = HEADER_WORDS
    export_layout: tuple = EXPORT_LAYOUT


DEFAULT = Profile()
