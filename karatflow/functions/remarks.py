"""Production remarks and validation messages as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from karatflow.functions.codes import lookup, variant_code
from karatflow.profile import DEFAULT, Profile


def decimal_text(d: Column) -> Column:
    """A decimal printed without trailing zeros but with one decimal at least (2.0000 as 2.0)."""
    s = F.regexp_replace(d.cast("string"), r"0+$", "")
    s = F.when(F.contains(d.cast("string"), F.lit(".")), s).otherwise(F.concat(d.cast("string"), F.lit(".")))
    return F.when(F.endswith(s, F.lit(".")), F.concat(s, F.lit("0"))).otherwise(s)


def has_set(article_code: Column, sub_product_code: Column) -> Column:
    """Article or sub-product names a set (any case); null counts as no."""
    return (F.coalesce(F.upper(article_code).contains("SET"), F.lit(False))
            | F.coalesce(F.upper(sub_product_code).contains("SET"), F.lit(False)))


def weight_remark(dia_wt: Column, item_id: Column, article_code: Column, sub_product_code: Column,
                  merged_set: Column, profile: Profile = DEFAULT) -> Column:
    """Diamond weight to maintain, after the earring fitting note for ERG, NSO and NSP."""
    is_set = has_set(article_code, sub_product_code) & F.coalesce(merged_set == 1, F.lit(False))
    head = F.when(is_set, F.lit("MAINTAIN SET DIA.WT- ")).otherwise(F.lit("MAINTAIN DIA.WT- "))
    base = F.concat(head, decimal_text(dia_wt), F.lit(" CTS, DIA TOL (+ - 3%)"))
    note = F.coalesce(lookup(profile.variant_note, variant_code(item_id)), F.lit(""))
    return F.when(F.coalesce(article_code.isin("ERG", "NSO", "NSP"), F.lit(False)),
                  F.concat(note, F.lit(" "), base)).otherwise(base)


def _suffix(cond: Column, text: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(F.lit(""))


def chain_suffix(remark: Column, article_code: Column, sub_product_code: Column, withchain: Column) -> Column:
    """Append WITH CHAIN for chains, pendants with chain and necklace styles.

    Each rule adds a suffix; the remark itself is referenced once, so the
    expression stays linear however many rules follow.
    """
    chain = " WITH CHAIN"
    msr = F.coalesce(article_code == "MSR", F.lit(False))
    pendant = (F.coalesce(article_code == "PDC", F.lit(False))
               | F.coalesce(sub_product_code.isin("PDC", "NECKLACE SET"), F.lit(False)))
    necklace = (F.coalesce(F.upper(withchain).contains("NECKLACE"), F.lit(False)) & ~msr & ~pendant
                & ~F.upper(remark).contains("WITH CHAIN"))
    return F.concat(remark, _suffix(msr, chain), _suffix(pendant, chain), _suffix(necklace, chain))


def _bangle_variant(item_id: Column, withchain: Column, code: str) -> Column:
    return F.coalesce(F.upper(withchain).contains("BANGLE"), F.lit(False)) & (variant_code(item_id) == code)


def bangle_remark(remark: Column, item_id: Column, withchain: Column, profile: Profile = DEFAULT) -> Column:
    """Append the single or pair bangle quantity note for bangle styles."""
    return F.concat(remark, _suffix(_bangle_variant(item_id, withchain, "B1"), " " + profile.variant_note["B1"]),
                    _suffix(_bangle_variant(item_id, withchain, "B2"), " " + profile.variant_note["B2"]))


def bangle_instruction(instruction: Column, item_id: Column, withchain: Column) -> Column:
    """Ask for a pair certificate on pair bangles."""
    return F.concat(instruction, _suffix(_bangle_variant(item_id, withchain, "B2"), " NEED CERTIFICATE OF PAIR"))


def make_only_suffix(remark: Column, article_code: Column, checking_set: Column, merged_set: Column,
                     profile: Profile = DEFAULT) -> Column:
    """Tell production to make only the ordered piece of a registered set style."""
    name = lookup(profile.article_name, article_code)
    cond = F.coalesce((checking_set == 1) & (merged_set == 0) & name.isNotNull(), F.lit(False))
    return F.concat(remark, F.when(cond, F.concat(F.lit(" MAKE ONLY "), name)).otherwise(F.lit("")))


def mirror(a: Column, b: Column) -> tuple[Column, Column]:
    """Both remark columns, each empty one taking the other's value; never null."""
    a0, b0 = F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))
    return (F.when(a0 != "", a0).otherwise(b0), F.when(b0 != "", b0).otherwise(a0))


def append_note(value: Column, profile: Profile = DEFAULT) -> Column:
    """Append the standard note unless present (ignoring case); idempotent."""
    note = F.lit(profile.standard_note)
    v = F.coalesce(value, F.lit(""))
    return (F.when(F.lower(v).contains(profile.standard_note.lower()), v)
            .when(v == "", note)
            .otherwise(F.concat(v, F.lit(" "), note)))
