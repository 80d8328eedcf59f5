"""Plain-SQL forms of the code tables and karat rules, for checking the jobs.

The statements built here read the same tables as the jobs and state their
results independently of Spark; the tests run them in DuckDB.
"""

from __future__ import annotations

from collections.abc import Mapping


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def case_map(expr: str, table: Mapping[str, str], default: str = "NULL") -> str:
    """``CASE expr WHEN key THEN value ... END`` for a code table."""
    whens = " ".join(f"WHEN {quote(k)} THEN {quote(v)}" for k, v in table.items())
    return f"(CASE {expr} {whens} ELSE {default} END)"


def karat_from_text_sql(x: str) -> str:
    t = f"replace(upper({x}), ' ', '')"
    return f"""(CASE WHEN {x} IS NULL OR {x} = '' THEN ''
      WHEN contains({t}, '18K') OR contains({t}, 'GA18') THEN '18KT'
      WHEN contains({t}, '14K') OR contains({t}, 'GA14') THEN '14KT'
      WHEN contains({t}, '9K') OR contains({t}, 'GA09') THEN '9KT'
      WHEN contains({t}, 'PT') THEN 'PT95'
      WHEN contains({t}, 'S925') OR contains({t}, 'S999') THEN 'SILVER'
      ELSE '' END)"""


def normalize_karat_sql(x: str) -> str:
    v = f"coalesce(replace(upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')), ' ', ''), '')"
    return f"""(CASE WHEN regexp_full_match({v}, '(9|14|18)(K|KT)?') THEN regexp_extract({v}, '^(9|14|18)', 1) || 'KT'
      WHEN {v} = 'GA18' THEN '18KT' WHEN {v} = 'GA14' THEN '14KT' WHEN {v} = 'GA09' THEN '09KT'
      WHEN starts_with({v}, 'GAWHI18') THEN '18KT' WHEN starts_with({v}, 'GAWHI14') THEN '14KT'
      WHEN contains({v}, 'PT95') THEN 'PT95'
      WHEN {v} IN ('S925', 'S999') THEN 'SILVER'
      ELSE {v} END)"""
