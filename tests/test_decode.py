"""Line decoding and per-book column jobs against their SQL statements."""

import pytest

from sqlcheck import assert_same
from karatflow.plans import columns, decode

CASES = [
    ("decode_metal", decode.decode_metal, decode.DECODE_METAL_SQL),
    ("decode_tone", decode.decode_tone, decode.DECODE_TONE_SQL),
    ("certificate_instruction", decode.certificate_instruction, decode.CERTIFICATE_INSTRUCTION_SQL),
    ("decode_item_size", decode.decode_item_size, decode.DECODE_ITEM_SIZE_SQL),
    ("karat_from_text", decode.karat_from_text, decode.KARAT_FROM_TEXT_SQL),
    ("normalize_karat", decode.normalize_karat, decode.NORMALIZE_KARAT_SQL),
    ("resolve_karat", decode.resolve_karat, decode.RESOLVE_KARAT_SQL),
    ("karat_quality_label", decode.karat_quality_label, decode.KARAT_QUALITY_LABEL_SQL),
    ("delivery_dates", decode.delivery_dates, decode.DELIVERY_DATES_SQL),
    ("karat_metal_mismatch", decode.karat_metal_mismatch, decode.KARAT_METAL_MISMATCH_SQL),
    ("drop_sparse_columns", columns.drop_sparse_columns, columns.DROP_SPARSE_COLUMNS_SQL),
    ("apply_column_fallbacks", columns.apply_column_fallbacks, columns.APPLY_COLUMN_FALLBACKS_SQL),
    ("ensure_columns", columns.ensure_columns, columns.ENSURE_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, job, sql):
    assert_same(job(spark, folder), duck, sql)
