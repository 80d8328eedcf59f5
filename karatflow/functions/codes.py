"""Decoding of the positional item code and the instructions derived from it.

Positions are 1-based: character 1 is the metal, 12-13 the size code, 14-15
the variant, 16 the tone and the last two the diamond grade.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from karatflow.profile import DEFAULT, Profile


def lookup(table: Mapping[str, str], key: Column) -> Column:
    """Value of ``key`` in a code table; null for a missing or null key."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def first_char(item_id: Column) -> Column:
    return F.substring(item_id, 1, 1)


def size_code(item_id: Column) -> Column:
    """Characters 12-13, or '' when the code is shorter than 13 or null."""
    return F.when(F.length(item_id) >= 13, F.substring(item_id, 12, 2)).otherwise(F.lit(""))


def variant_code(item_id: Column) -> Column:
    """Characters 14-15 ('' when absent)."""
    return F.coalesce(F.substring(item_id, 14, 2), F.lit(""))


def grade_code(item_id: Column) -> Column:
    """The last two characters, white space included (null for a null code)."""
    return F.right(item_id, F.lit(2))


def metal(item_id: Column, profile: Profile = DEFAULT) -> Column:
    """Metal and karat of character 1; null when unknown, empty or null."""
    return lookup(profile.metal, first_char(item_id))


def metal_or_empty(item_id: Column, profile: Profile = DEFAULT) -> Column:
    """The web-upload form of :func:`metal`: '' instead of null."""
    return F.coalesce(metal(item_id, profile), F.lit(""))


def tone(item_id: Column, profile: Profile = DEFAULT) -> Column:
    """Tone of character 16; an unknown character passes through; null if shorter."""
    c = F.when(F.length(item_id) >= 16, F.substring(item_id, 16, 1))
    return F.coalesce(lookup(profile.tone, c), c)


def grade_label(item_id: Column, profile: Profile = DEFAULT) -> Column:
    """Diamond grade label of the last two characters, UNKNOWN when not listed."""
    return F.coalesce(lookup(profile.grade_label, grade_code(item_id)), F.lit("UNKNOWN"))


def grade_letter(item_id: Column, profile: Profile = DEFAULT) -> Column:
    """Diamond grade letter of the last two characters; null when not listed."""
    return lookup(profile.grade_letter, grade_code(item_id))


def certificate_instruction(item_id: Column, profile: Profile = DEFAULT) -> Column:
    """Customer production instruction naming the grade certificate and hallmark."""
    return F.concat(F.lit("IGI CERT-("), grade_label(item_id, profile),
                    F.lit("), HALLMARK (STAMPING ON BOTH PART)"))


def item_size(item_id: Column, article_code: Column, profile: Profile = DEFAULT) -> Column:
    """Production size by article type; '' for articles without a size rule."""
    s = size_code(item_id)
    v = variant_code(item_id)
    blank = F.lit("")
    erg = (F.when(F.coalesce(F.length(item_id), F.lit(0)) < 15, blank)
           .when(v.isin("71", "76"), blank)
           .otherwise(v))
    return (
        F.when(article_code == "RNG", F.coalesce(lookup(profile.ring_size, s), blank))
        .when(article_code.isin("BRC", "BAN", "BLT"), F.coalesce(lookup(profile.bracelet_size, s), blank))
        .when(article_code.isin("BNG", "BAG"), F.coalesce(lookup(profile.bangle_size, s), blank))
        .when(article_code == "MSR", F.coalesce(lookup(profile.chain_length, s), blank))
        .when(article_code == "PDC", F.concat(F.coalesce(lookup(profile.chain_length, s), blank), F.lit(" INCH")))
        .when(article_code == "ERG", erg)
        .otherwise(blank)
    )


def stamp_instruction(item_id: Column, article_code: Column, merged_set: Column,
                      profile: Profile = DEFAULT) -> Column:
    """Karat stamp and grade letter; the set form for merged sets of article SET."""
    k = F.coalesce(lookup(profile.stamp_karat, first_char(item_id)), F.lit(""))
    g = F.coalesce(grade_letter(item_id, profile), F.lit(""))
    is_set = F.coalesce((article_code == "SET") & (merged_set == 1), F.lit(False))
    ending = F.when(is_set, F.lit("-SET DIA.WT, SET CS.WT")).otherwise(F.lit("-DIA.WT,CS.WT"))
    return F.concat(k, F.lit(", "), g, ending)
