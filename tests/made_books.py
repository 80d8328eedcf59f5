"""Small folders of tables with made-up order books, styles and parties."""

from __future__ import annotations

import os
import tempfile

from karatflow.sources.tables import SCHEMAS


def write_tables(spark, **tables: list[dict]) -> str:
    """A new folder with one Parquet table for each name; columns that a row leaves out are null, other tables empty."""
    folder = tempfile.mkdtemp(prefix="kf-made-")
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(c) for c in schema.fieldNames()) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def line(row_no: int, wo_srl: str | None, **columns) -> dict:
    return {"batch_id": 1, "file_no": 1, "row_no": row_no, "wo_srl": wo_srl, **columns}


def stone(row_no: int, wo_srl: str | None, weight: str, pieces: str) -> dict:
    return line(row_no, wo_srl, item_id_stone="DRD-IGI", qty_1=weight, pds_cw_qty=pieces)
