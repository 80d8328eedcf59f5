"""Readers for the order and master tables, each with an explicit schema.

Tables are Parquet files named ``<folder>/<table>.parquet``.  Reading with a
declared schema keeps column types stable across files and lets Spark prune
columns and push filters into the scan.  Flat master files exported as CSV are
read with the same schema (``read_style_master_csv``, ``read_design_xref_csv``)
and keep their file order as ``ord``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()
W4, W3 = T.DecimalType(18, 4), T.DecimalType(18, 3)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_TEXT_COLUMNS = (
    "wo_srl", "work_order_id", "item_id", "ext_item_id", "article_code", "sub_product_code",
    "item_id_stone", "qty", "qty_1", "pds_cw_qty", "trans_date", "target_date", "sku_number",
    "indent_name", "special_remarks", "min_wt", "max_wt", "code", "quality", "kt",
)

SCHEMAS = {
    "order_lines": _schema(("batch_id", L), ("file_no", I), ("row_no", L), ("received_at", TS),
                           *[(c, S) for c in ORDER_TEXT_COLUMNS]),
    "sheet_cells": _schema(("batch_id", L), ("file_no", I), ("file", S), ("sheet_no", I), ("sheet", S),
                           ("row_no", L), ("received_at", TS), ("cells", T.ArrayType(S, True))),
    "style_master": _schema(
        ("ord", L), ("is_complete", S), ("style_id", S), ("sku_no", S), ("image_name", S),
        ("image_ext", S), ("main_group_prdct_ctg", S), ("sub_group_prdct_ctg", S), ("style_code", S),
        ("style_date", S), ("base_collection_name", S), ("base_collection_code", S), ("restricted", S),
        ("customer_id", S), ("legal_name", S), ("party_name", S), ("party_code", S), ("base_metal", S),
        ("base_stone", S), ("item_size", S), ("stamping_instruction", S),
        ("customer_production_instruction", S), ("design_production_instruction", S),
        ("client_diamond_pcs", L), ("client_diamond_wt", W4), ("colorstone_pcs", L),
        ("colorstone_wt", W4), ("cz_pcs", L), ("cz_wt", W4), ("diamond_pcs", L), ("diamond_wt", W4),
        ("net_wt", W3), ("net_wt_base", W3), ("net_wt_not_base", W3), ("gross_wt", W3),
        ("make_type", S), ("manufacturer", S)),
    "design_xref": _schema(("ord", L), ("retail_design_code", S), ("maker_design_code", S)),
    "party_styles": _schema(
        ("style_id", L), ("style_code", S), ("reference_id", L), ("grp_no", L), ("customer_id", L),
        ("company_id", L), ("item_size_id", L), ("make_type_no", L), ("is_complete", S),
        ("image_name", S), ("image_ext", S), ("style_date", TS), ("restricted", S),
        ("stamping_instruction", S), ("customer_production_instruction", S),
        ("design_production_instruction", S)),
    "style_summaries": _schema(
        ("style_id", L), ("base_desg_no", L), ("base_metal_id", L), ("base_stone_id", L),
        ("tot_cdia_pc", L), ("tot_cdia_wt", W4), ("tot_imi_pc", L), ("tot_imi_wt", W4),
        ("tot_cz_pc", L), ("tot_cz_wt", W4), ("tot_dia_pc", L), ("tot_dia_wt", W4),
        ("net_wt", W3), ("net_wt_not_base", W3), ("gross_wt", W3)),
    "base_styles": _schema(("style_id", L), ("style_code", S)),
    "parties": _schema(("party_no", L), ("legal_name", S), ("firm_name", S), ("party_code", S)),
    "product_groups": _schema(("grp_no", L), ("grp_group_name", S), ("grp_name", S)),
    "stock_items": _schema(("item_id", L), ("item_code", S), ("item_kind", S)),
    "common_masters": _schema(("common_master_id", L), ("master_kind", S), ("code", S), ("name", S)),
    "design_collections": _schema(("desg_no", L), ("desg_name", S), ("desg_code", S)),
}

MASTER_TABLES = ("party_styles", "style_summaries", "base_styles", "product_groups", "parties",
                 "design_collections", "stock_items", "common_masters")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_cells")


def style_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "style_master")


def design_xref(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "design_xref")


def master_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The database tables behind the style master, by name."""
    return {name: read_table(spark, folder, name) for name in MASTER_TABLES}


def _with_file_order(df: DataFrame) -> DataFrame:
    """Number rows of a CSV scan 1.. in file order when the file has no ``ord`` column.

    CSV has no row index.  Rows of one split are contiguous in one task, so a
    row's place is its split's offset (rows in earlier splits, by file path and
    start byte) plus its distance from the split's first row id.  Only the small
    per-split table is ranked globally; the rows themselves are never sorted.
    """
    from pyspark.sql.window import Window

    scan = df.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = scan.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    running = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (scan.join(offsets, ["_path", "_block"])
            .withColumn("ord", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_path", "_block", "_mid", "_first", "_offset"))


def read_csv_table(spark: SparkSession, path: str, name: str, options: dict | None = None) -> DataFrame:
    """Read a flat CSV export of a master table, its columns by header name in any order.

    Quotes inside quoted text are doubled.  Columns that the file lacks are null, and a file without an
    ``ord`` column gets one numbered in file order.  ``options`` are CSV reader options, for example the
    file's null marker, or ``multiLine`` where text holds line breaks (such a file is read by one task).
    """
    schema = SCHEMAS[name]
    reader = spark.read.option("header", True).option("escape", '"')
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    header = {c.strip().lower(): c for c in df.columns}
    typed = {f.name: (F.col(f"`{header[f.name]}`") if f.name in header else F.lit(None)).cast(f.dataType) for f in schema.fields}
    if "ord" in header:
        return df.select(*[c.alias(n) for n, c in typed.items()])
    return _with_file_order(df.select(*[c.alias(n) for n, c in typed.items() if n != "ord"])).select(*schema.fieldNames())


def read_style_master_csv(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    return read_csv_table(spark, path, "style_master", options)


def read_design_xref_csv(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    return read_csv_table(spark, path, "design_xref", options)


def read_jdbc_table(spark: SparkSession, url: str, table: str, options: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read one database table in parallel slices of ``partition_column``.

    Credentials and driver names come in ``options``; the reader never stores them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_master_tables_jdbc(spark: SparkSession, url: str, options: dict | None = None,
                            key_ranges: dict | None = None, num_partitions: int = 8) -> dict[str, DataFrame]:
    """Read every master table from a database; big tables in parallel by key range.

    ``key_ranges`` maps a table name to ``(key_column, lower, upper)``.
    """
    out = {}
    for name in MASTER_TABLES:
        rng = (key_ranges or {}).get(name)
        if rng:
            out[name] = read_jdbc_table(spark, url, name, options, rng[0], rng[1], rng[2], num_partitions)
        else:
            out[name] = read_jdbc_table(spark, url, name, options)
    return out
