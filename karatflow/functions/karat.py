"""Karat rules: derive, normalise and resolve a line's karat."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (tabs, non-breaking spaces, line breaks).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of every kind (Spark's trim only removes ' ')."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _squeeze(c: Column) -> Column:
    return F.replace(F.upper(c), F.lit(" "), F.lit(""))


def karat_from_text(text: Column) -> Column:
    """Karat named anywhere in free text, by the first matching substring rule."""
    t = _squeeze(text)

    def has(*parts: str) -> Column:
        cond = F.lit(False)
        for p in parts:
            cond = cond | F.contains(t, F.lit(p))
        return cond

    return (
        F.when(text.isNull() | (text == ""), F.lit(""))
        .when(has("18K", "GA18"), F.lit("18KT"))
        .when(has("14K", "GA14"), F.lit("14KT"))
        .when(has("9K", "GA09"), F.lit("9KT"))
        .when(has("PT"), F.lit("PT95"))
        .when(has("S925", "S999"), F.lit("SILVER"))
        .otherwise(F.lit(""))
    )


def normalize_karat(kt: Column) -> Column:
    """Standard karat code of a declared karat spelling ('' for null)."""
    v = F.coalesce(_squeeze(strip_space(kt)), F.lit(""))
    number = F.regexp_extract(v, r"^(9|14|18)(K|KT)?$", 1)
    return (
        F.when(number != "", F.concat(number, F.lit("KT")))
        .when(v == "GA18", F.lit("18KT"))
        .when(v == "GA14", F.lit("14KT"))
        .when(v == "GA09", F.lit("09KT"))
        .when(F.startswith(v, F.lit("GAWHI18")), F.lit("18KT"))
        .when(F.startswith(v, F.lit("GAWHI14")), F.lit("14KT"))
        .when(F.contains(v, F.lit("PT95")), F.lit("PT95"))
        .when(v.isin("S925", "S999"), F.lit("SILVER"))
        .otherwise(v)
    )


def resolve_karat(kt: Column, metal_or_empty: Column, item_id: Column) -> Column:
    """Final karat: the declared one, else the metal's, else the item code's, normalised."""
    chosen = F.coalesce(
        F.nullif(kt, F.lit("")),
        F.nullif(karat_from_text(metal_or_empty), F.lit("")),
        F.nullif(karat_from_text(item_id), F.lit("")),
    )
    return F.when(chosen.isNull(), F.lit("")).otherwise(normalize_karat(chosen))


def karat_quality(kt_final: Column, stone_quality: Column) -> Column:
    """Karat and stone quality in one label, single-spaced and trimmed."""
    a = F.coalesce(strip_space(kt_final), F.lit(""))
    b = F.coalesce(strip_space(stone_quality), F.lit(""))
    return strip_space(F.concat(a, F.lit(" "), b))
