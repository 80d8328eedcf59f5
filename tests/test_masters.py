"""Style-master jobs against their SQL statements, and the row numbering they rely on."""

import pytest

from sqlcheck import assert_same
from karatflow.plans import masters

CASES = [
    ("join_style_master", masters.join_style_master, masters.JOIN_STYLE_MASTER_SQL),
    ("lookup_style_attributes", masters.lookup_style_attributes, masters.LOOKUP_STYLE_ATTRIBUTES_SQL),
    ("client_style_master", masters.client_style_master, masters.CLIENT_STYLE_MASTER_SQL),
    ("load_style_master_file", masters.load_style_master_file, masters.LOAD_STYLE_MASTER_FILE_SQL),
    ("master_duplicate_keys", masters.master_duplicate_keys, masters.MASTER_DUPLICATE_KEYS_SQL),
    ("order_master_rows", masters.order_master_rows, masters.ORDER_MASTER_ROWS_SQL),
    ("style_master_conflicts", masters.style_master_conflicts, masters.STYLE_MASTER_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, job, sql):
    assert_same(job(spark, folder), duck, sql)
