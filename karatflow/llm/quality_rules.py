"""Quality filtering by weak supervision: rules vote, and their accuracies are estimated, not assumed.

Each rule looks at one measure of a text and votes good (1), bad (-1) or abstains (0).  Votes are treated as
independent given the text's unknown quality.  Expectation maximisation over all texts estimates how often each
rule votes what for good and for bad texts; the posterior probability of good quality then decides.
Everything per text is made of built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karatflow.sources.store import materialize

SPACE = r"[ \x09-\x0D]+"

# name, measure, limit up to which the rule votes good, limit from which it votes bad
RULES = (
    ("symbols", "n_symbols / n_words", 0.02, 0.2),
    ("marks", "n_marks / n_chars", 0.05, 0.1),
    ("capitals", "n_capitals / n_chars", 0.1, 0.3),
    ("exclaimed", "n_exclaimed / n_words", 0.02, 0.2),
    ("repeated_words", "n_repeat_words / n_words", 0.05, 0.2),
    ("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.5),
    ("few_words", "1 - n_distinct_words / sqrt(n_words) / 5", 0.4, 0.58),
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text; a null text has no words.

    Words are runs of characters other than the six ASCII white-space characters.  ``n_repeat_words`` counts the
    words that lie in a run of five words found at least twice in the text, the first find included.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumns({
        "_text": whole,
        "_words": F.filter(F.split(whole, SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")),
    })
    kept = lambda pattern: F.length(F.regexp_replace("_text", pattern, "")).cast("long")
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_chars": F.length("_text").cast("long"),
        "n_symbols": kept(r"[^#*$%&|<>]+"),
        "n_marks": kept(r"[\p{L}\p{N}\s]+"),
        "n_capitals": kept(r"[^\p{Lu}]+"),
        "n_exclaimed": kept(r"[^!]+"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
        "_runs": F.expr("if(size(_words) < 5, array(), transform(sequence(1, size(_words) - 4), i -> xxhash64(slice(_words, i, 5))))"),
    })
    return counted.withColumn("n_repeat_words", repeated_words("_runs", 5)).drop("_text", "_words", "_lines", "_runs")


def repeated_words(runs: str, width: int) -> Column:
    """Positions covered by runs of ``width`` that occur at least twice; ``runs`` holds the hash at each start.

    Texts without a repeated run, which are most, are told by their distinct hashes alone.  For the others the
    hashes are sorted with their positions, so that equal ones are neighbours.
    """
    return F.expr(f"""
        if(size(array_distinct({runs})) = size({runs}), 0L,
           aggregate(
             array_sort(flatten(transform(
               array(array_sort(transform({runs}, (h, i) -> struct(h as h, i as i)))),
               s -> filter(transform(s, (x, k) -> if(get(s, k - 1).h <=> x.h or get(s, k + 1).h <=> x.h, x.i, -1)),
                           i -> i >= 0)))),
             struct(-{width} as last, 0L as n),
             (a, i) -> struct(i as last, a.n + least({width}, i - a.last) as n),
             a -> a.n))""")


def vote(measured: DataFrame) -> DataFrame:
    """Add ``votes``, one of -1, 0 and 1 for each rule; texts without words get no votes (all 0)."""
    votes = [F.when(F.col("n_words") == 0, 0).when(F.expr(value) <= good, 1).when(F.expr(value) >= bad, -1).otherwise(0)
             for _, value, good, bad in RULES]
    return measured.withColumn("votes", F.array(*votes))


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Posterior probability of good quality for each pattern of votes, given how many texts show it.

    The first guess counts votes: each bad vote halves what is left of the trust in a text twice over.
    """
    total = sum(n for _, n in patterns)
    good = {votes: 0.95 * 0.25 ** votes.count(-1) for votes, _ in patterns}
    for _ in range(rounds if total else 0):
        prior = (1 + sum(n * good[v] for v, n in patterns)) / (2 + total)
        weight = {}
        for side in (0, 1):
            mass = {v: n * (good[v] if side else 1 - good[v]) for v, n in patterns}
            whole = sum(mass.values())
            weight[side] = [{x: math.log((1 + sum(m for v, m in mass.items() if v[k] == x)) / (3 + whole)) for x in (-1, 0, 1)}
                            for k in range(len(RULES))]
        for v, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(weight[1][k][x] - weight[0][k][x] for k, x in enumerate(v))
            good[v] = 1 / (1 + math.exp(-max(-500, min(500, odds))))
    return good


def judge(voted: DataFrame, least_words: int = 10, most_repeated: int = 20, least_quality: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior) and ``kept`` to texts with measures and votes.

    ``base_failed``: under ``least_words`` words, or more than ``most_repeated`` percent of them in repeated runs;
    null and empty texts fail.  Rows are judged one by one, so repeated rows get equal results.  The input is
    stored once, because accuracies need all votes before the first verdict.  Only the counts of vote patterns
    (at most 3 to the number of rules) are collected.
    """
    voted = materialize(voted, "votes")
    counts = voted.groupBy("votes").count().collect()
    quality = estimate([(tuple(r["votes"]), r["count"]) for r in counts])
    code = lambda votes: sum((vote + 1) * 3 ** k for k, vote in enumerate(votes))
    posterior = F.lit(0.0)
    if quality:
        table = F.create_map(*[F.lit(x) for votes, q in sorted(quality.items()) for x in (code(votes), float(q))])
        posterior = table[code([F.col("votes")[k] for k in range(len(RULES))])]
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = voted.withColumns({"base_failed": base_failed, "quality": posterior})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents whose verdict is good, with their columns as they were, whatever their names."""
    packed = docs.select(F.col(text).alias("text"), F.struct(*docs.columns).alias("document"))
    return judge(vote(measure(packed)).drop("text")).where("kept").select("document.*")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: the counts behind the verdict, the verdict and the posterior probability of good quality."""
    return judge(vote(measure(docs.select("doc_id", "text"))).drop("text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", "votes")
