"""Column rules on small hand-built rows, including odd ones (nulls, short codes, unknown characters)."""

from pyspark.sql import functions as F

from karatflow.functions import codes, dates, karat
from karatflow.operators import export


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_item_code_decoding(spark):
    rows = [
        ("80000000001A600RBC", "RNG", "GA18", "P", "12", "18KT, D-DIA.WT,CS.WT"),
        ("70000000002A800YEC", "BLT", "GA14", "Y", "FS", "14KT, E-DIA.WT,CS.WT"),
        ("90000000003ZZ75VHD", "ERG", "GA09", "YW", "75", "9KT, F-DIA.WT,CS.WT"),
        ("90000000004ZZ71VHD", "ERG", "GA09", "YW", "", "9KT, F-DIA.WT,CS.WT"),
        ("P0000000005ZZ00XBB", "PDC", "PT95", "PW", " INCH", "PT95, C-DIA.WT,CS.WT"),
        ("Q1", "RNG", None, None, "", ", -DIA.WT,CS.WT"),
        (None, "RNG", None, None, "", ", -DIA.WT,CS.WT"),
    ]
    df = spark.createDataFrame(rows, "item string, art string, metal string, tone string, size string, stamp string")
    got = df.select(codes.metal(F.col("item")).alias("metal"), codes.tone(F.col("item")).alias("tone"),
                    codes.item_size(F.col("item"), F.col("art")).alias("size"),
                    codes.stamp_instruction(F.col("item"), F.col("art"), F.lit(0)).alias("stamp")).collect()
    for row, g in zip(rows, got):
        assert (g.metal, g.tone, g.size, g.stamp) == row[2:], row


def test_set_stamp(spark):
    df = spark.createDataFrame([("80000000006A100UBC", "SET", 1)], "i string, a string, m int")
    assert df.select(codes.stamp_instruction(F.col("i"), F.col("a"), F.col("m"))).first()[0] == \
        "18KT, D-SET DIA.WT, SET CS.WT"


def test_normalize_karat(spark):
    cases = {"18 k": "18KT", "GA09": "09KT", "GAWHI9KT": "GAWHI9KT", "s925": "SILVER", "22": "22",
             None: "", " 14kt ": "14KT", "PT950": "PT95"}
    for value, want in cases.items():
        assert _one(spark, karat.normalize_karat, value) == want, value


def test_karat_from_text(spark):
    cases = {"GA09": "9KT", "GA22": "", "S999": "SILVER", "PT95": "PT95", "": "", None: "", "gawhi18kt": "18KT"}
    for value, want in cases.items():
        assert _one(spark, karat.karat_from_text, value) == want, value


def test_delivery_dates(spark):
    cases = {"03-03-2024": ("03-03-2024", "27-02-2024"), "31-02-2025": (None, None), "TBD": (None, None),
             "3-4-24": ("03-04-2024", "29-03-2024"), "05-Jan-2025": ("05-01-2025", "31-12-2024"),
             "2024-06-04": ("04-06-2024", "30-05-2024"), "01-07-2024 00:00:00": ("01-07-2024", "26-06-2024"),
             "15/09/2024": ("15-09-2024", "10-09-2024"), "15.09.2024": ("15-09-2024", "10-09-2024"), None: (None, None)}
    for value, want in cases.items():
        df = spark.createDataFrame([(value,)], "v string")
        got = df.select(dates.expected_date(F.col("v")), dates.production_date(F.col("v"))).first()
        assert tuple(got) == want, value


def test_group_label(spark):
    df = spark.createDataFrame([("VVS-GH", "GA18", 0, 2), ("VVS-GH", "GA18", 1, 2)], "g string, k string, m int, n long")
    got = [r[0] for r in df.select(export.group_label(F.col("g"), F.col("k"), F.col("m"), F.col("n"),
                                                      "2027-01-10")).collect()]
    assert got == ["VVS-GH GA18-10-01-27-2 PCS", "VVS-GH GA18_merged-10-01-27-2 P"]
