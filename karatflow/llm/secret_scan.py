"""Finding secrets in texts: keys that patterns know, and random strings that a character model tells apart.

The patterns find values behind words such as ``token =``, access keys and long hexadecimal runs.  Strings that
no pattern knows are judged by two Markov models of characters, one of random strings and one of ordinary
identifiers: the logarithm of the ratio of their likelihoods, summed over the string, decides.  Both models are
bigram counts of labelled samples.  Everything is made of built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, group that holds the secret, least length of that group
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
KINDS = (*(kind for kind, *_ in PATTERNS), "random")
# Strings that the models judge: long runs of key characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
CODES = 128
PORTION = 200


def spans_of(text: str, pattern: str, kind: int, keep: str) -> Column:
    """Leftmost non-overlapping matches of a pattern as an array of (start, kind, end), in code points.

    The text between matches comes from a split, so positions are running sums of lengths.  ``keep`` is a
    condition on ``match``; matches that fail it still take their place.
    """
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    none = "cast(array() as array<struct<start: int, kind: int, end: int>>)"
    # Matches are taken in portions, so that a text of many matches does not copy all spans for each new one.
    return F.expr(f"""
        if(not coalesce({text} rlike {quoted}, false), {none},
           aggregate(
             transform(array(zip_with(split({text}, {quoted}), regexp_extract_all({text}, {quoted}, 0), (gap, match) -> struct(gap, match))),
                       all -> transform(sequence(0, (size(all) - 1) div {PORTION}), i -> slice(all, i * {PORTION} + 1, {PORTION})))[0],
             struct(0 as at, cast(array() as array<array<struct<start: int, kind: int, end: int>>>) as found),
             (whole, portion) -> aggregate(
               portion, struct(whole.at as at, {none} as found),
               (a, x) -> struct(
                 a.at + length(x.gap) + coalesce(length(x.match), 0) as at,
                 if(coalesce({keep.replace('match', 'x.match')}, false),
                    array_append(a.found, struct(a.at + length(x.gap) as start, {kind} as kind,
                                                 a.at + length(x.gap) + length(x.match) as end)),
                    a.found) as found),
               a -> struct(a.at as at, array_append(whole.found, a.found) as found)),
             whole -> flatten(whole.found)))""")


def bigrams(samples: DataFrame) -> DataFrame:
    """Counts of neighbouring character codes (``a`` before ``b``) in random and ordinary samples."""
    codes = samples.select("is_random", F.transform(F.split("sample", ""), F.ascii).alias("c"))
    pairs = codes.select("is_random", F.explode(F.expr("zip_with(c, slice(c, 2, size(c)), (a, b) -> struct(a, b))")).alias("p"))
    return pairs.where(f"p.a between 1 and {CODES - 1} and p.b between 1 and {CODES - 1}").groupBy("is_random", "p.a", "p.b").count()


def train(samples: DataFrame) -> list[float]:
    """Logarithms of the likelihood ratio of each character after each other, from labelled samples.

    ``samples`` has ``sample`` (a string) and ``is_random``.  At most 2 x 128 x 128 counts are collected.
    """
    counts = {True: [0.5] * CODES ** 2, False: [0.5] * CODES ** 2}
    for r in bigrams(samples).collect():
        counts[r["is_random"]][r["a"] * CODES + r["b"]] += r["count"]
    ratio = [0.0] * CODES ** 2
    for a in range(CODES):
        row = slice(a * CODES, (a + 1) * CODES)
        random, ordinary = counts[True][row], counts[False][row]
        for b in range(CODES):
            ratio[a * CODES + b] = math.log(random[b] / sum(random)) - math.log(ordinary[b] / sum(ordinary))
    return ratio


def labelled_samples(docs: DataFrame, text: str = "text", bound: int = 5_000) -> DataFrame:
    """Samples to train on: keys made from hashes, and the identifiers of about ``bound`` documents.

    Ordinary identifiers are words of the documents, alone and joined with others and a number as code does.
    Documents are chosen by a hash of their text, so that equal input gives an equal model.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.base64(F.unhex(digest))
    keys = spark.range(2_000).select(F.explode(F.array(
        digest, F.upper(digest), F.substring(encoded, 1, 32), F.regexp_replace(encoded, "[+/=]", ""),
        F.upper(F.regexp_replace(encoded, "[+/=]", "")))).alias("sample"), F.lit(True).alias("is_random"))
    every = max(1, docs.count() // bound)
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(every)) == 0)
    words = chosen.select(F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{2,}(?![A-Za-z0-9])"), F.lit(0)).alias("w"))
    joined = words.select(F.explode(F.expr("""
        zip_with(w, slice(w, 2, size(w)), (a, b) -> concat_ws(substr('_-/', 1 + length(a) % 3, 1), a, b,
                 if(length(b) % 2 = 0, string(length(a) * length(b)), null)))""")).alias("sample"), F.lit(False).alias("is_random"))
    return keys.unionByName(joined.where("sample is not null"))


def score(match: str, table: str) -> str:
    """SQL for the summed log-likelihood ratio of a string's characters."""
    return f"""aggregate(split({match}, ''), struct(0 as before, 0D as total),
        (a, c) -> struct(ascii(c) as before,
                         a.total + if(a.before = 0, 0D, get({table}, a.before * {CODES} + ascii(c))) as total),
        a -> a.total)"""


def find_secrets(docs: DataFrame, ratio: list[float], text: str = "text", least_ratio: float = 12.0,
                 spans: str = "spans") -> DataFrame:
    """Add every span of a secret, an array of (start, kind, end) ordered by start and then kind.

    Positions count code points, ends are exclusive, and ``kind`` indexes ``KINDS``.  Pattern spans may overlap
    across kinds; random strings that touch a pattern span are left out.  A null or empty text has no spans.
    Repeated rows give repeated results; a column that is already named ``spans`` is replaced.
    """
    values = ",".join(f"{x:.3f}" for x in ratio)
    table = f"cast(split('{values}', ',') as array<double>)"
    known = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
        value = f"regexp_extract(match, {quoted}, {group})" if group else "match"
        known.append(spans_of(text, pattern, kind, f"length({value}) >= {least}"))
    random = spans_of(text, CANDIDATE, len(PATTERNS), f"{score('match', table)} >= {least_ratio}")
    found = docs.withColumn(spans, F.struct(F.concat(*known).alias("known"), random.alias("random")))
    apart = F.filter(F.col(spans)["random"], lambda r: ~F.exists(
        F.col(spans)["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return found.withColumn(spans, F.array_sort(F.concat(F.col(spans)["known"], apart)))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", ratio: list[float] | None = None) -> DataFrame:
    """Replace every secret in the texts with ``mask``; overlapping spans give one mask, other texts stay as they are.

    ``ratio`` is a model from :func:`train`, by default one trained on these documents.
    """
    packed = docs.select(F.col(text).alias("text"), F.struct(*docs.columns).alias("document"))
    found = find_secrets(packed, ratio or train(labelled_samples(docs, text)))
    # Spans are taken in portions with the part of the text that they cover, so that the whole text is not copied for each.
    masked = F.expr(f"""
        if(size(spans) = 0, text,
           aggregate(
             transform(sequence(0, (size(spans) - 1) div {PORTION}), i -> slice(spans, i * {PORTION} + 1, {PORTION})),
             struct(0 as at, cast(array() as array<string>) as done),
             (whole, portion) -> transform(
               array(substring(text, whole.at + 1, greatest(array_max(transform(portion, s -> s.end)) - whole.at, 0))),
               part -> aggregate(
                 portion, struct(whole.at as at, '' as done),
                 (a, s) -> struct(greatest(a.at, s.end) as at,
                                  if(s.start >= a.at, concat(a.done, substring(part, a.at - whole.at + 1, s.start - a.at), '{mask}'), a.done) as done),
                 a -> struct(a.at as at, array_append(whole.done, a.done) as done)))[0],
             whole -> concat(array_join(whole.done, ''), substring(text, whole.at + 1))))""")
    return found.select(*[masked.alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns])


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each kind, a checksum of the pattern spans, and all spans as text."""
    docs = docs.select("doc_id", "text")
    found = find_secrets(docs, train(labelled_samples(docs)))
    names = F.array(*map(F.lit, KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(told(F.filter("spans", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        told(F.col("spans")).alias("spans"), count("random").alias("n_random"))
