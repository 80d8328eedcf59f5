"""Passages that documents share, found by chaining seeds.

Runs of a few words that two documents share are seeds.  Only the smallest hash of each stretch of runs is a seed,
so any longer shared run has one.  Each seed points to the first document that holds it.  Seeds of a pair of
documents that keep their order are chained; a Fenwick tree over positions in the first document yields the best
chain so far that a seed can continue, at a cost for the gap.  Chains are then aligned word by word beyond their
ends, across single changed words, which gives the passages and their exact limits.

The first document that holds a seed may hold too little around it, while a later one holds a whole passage.  So
where short chains lie close together, runs as long as a passage are seeds too: their first holder has all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from karatflow.llm.near_duplicates import whole_groups
from karatflow.llm.shingles import FACTOR, mixed, run_hashes
from karatflow.llm.word_hashes import SPACED, Words, listed, text_portions
from karatflow.sources.store import intermediates, materialize, remove_intermediates

RUN = 8
STRETCH = 7  # at most RUN; so 14 equal words in a row are sure to hold a seed
NO_KEY = (1 << 63) - 1  # stands for a null key, after all others


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the smallest run in each stretch; texts of fewer words than a run have none.

    Where text repeats itself at once, equal runs are told apart by their count, so that they match in order.
    """
    if len(words.hashes) < RUN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = words.text[RUN - 1 :]
    text = words.text[: len(last)]
    whole = text == last  # runs that lie in one text
    none = np.full(STRETCH - 1, 2 ** 64 - 1, np.uint64)
    found = np.concatenate([np.where(whole, run_hashes(words.hashes, RUN), none[0]), none])
    smallest = np.lib.stride_tricks.sliding_window_view(found, STRETCH).argmin(axis=1) + np.arange(len(last))
    # A stretch lies in one text too; a text of fewer runs is one stretch.
    inside = np.concatenate([last[STRETCH - 1 :], np.full(min(STRETCH - 1, len(last)), -1)]) == text
    begins = np.concatenate([[True], text[1:] != text[:-1]])
    at = np.unique(smallest[whole & (inside | begins)])
    order = np.lexsort((at, found[at]))
    same = (np.diff(found[at][order]) == 0) & (np.diff(at[order]) <= RUN + STRETCH) & (np.diff(words.text[at][order]) == 0)
    place = np.arange(len(at))
    count = np.empty(len(at), dtype=np.uint64)
    count[order] = place - np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), place, 0))
    return mixed(found[at] + count * FACTOR), at


class PrefixMaximum:
    """Fenwick tree: the largest value put at or below a position."""

    def __init__(self, size: int):
        self.tree = [(0.0, -1)] * (size + 1)

    def put(self, at: int, value: float, item: int) -> None:
        at += 1
        while at < len(self.tree):
            if value > self.tree[at][0]:
                self.tree[at] = (value, item)
            at += at & -at

    def most(self, at: int) -> tuple[float, int]:
        best, at = (0.0, -1), at + 1
        while at:
            best = max(best, self.tree[at])
            at -= at & -at
        return best


def chains(at: np.ndarray, ref: np.ndarray, run: int = RUN, gap_cost: float = 1.0) -> list[tuple[int, int, int, int]]:
    """Chains of seeds at positions ``at`` of one document and ``ref`` of the other: both starts and ends in words.

    Neighbours without an insertion between them are joined first.  With a gap cost in proportion to the words
    skipped in both documents, the best predecessor is a maximum over a prefix of positions.
    """
    order = np.lexsort((at, at - ref))
    at, ref = at[order], ref[order]
    new = np.concatenate([[True], (np.diff(at - ref) != 0) | (np.diff(at) > run + STRETCH)])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(at)]]) - 1
    pieces = sorted(zip(at[first].tolist(), (at[last] + run).tolist(), ref[first].tolist(), (ref[last] + run).tolist()))
    if len(pieces) == 1:
        return pieces
    ranks = {r: i for i, r in enumerate(sorted({p[3] for p in pieces}))}
    limits = np.array(sorted(ranks))
    tree, score, start, continued = PrefixMaximum(len(ranks)), [0.0] * len(pieces), [p[0::2] for p in pieces], set()
    by_end, done = sorted(range(len(pieces)), key=lambda i: pieces[i][1]), 0
    for i, (a, b, r, s) in enumerate(pieces):
        while done < len(by_end) and pieces[by_end[done]][1] <= a:  # those before it in this document can be continued
            j = by_end[done]
            tree.put(ranks[pieces[j][3]], score[j] + gap_cost * (pieces[j][1] + pieces[j][3]), j)
            done += 1
        before = int(np.searchsorted(limits, r, side="right")) - 1
        value, j = tree.most(before) if before >= 0 else (0.0, -1)
        gain = value - gap_cost * (a + r) if j >= 0 else 0.0
        score[i] = b - a + max(0.0, gain)
        if gain > 0:
            start[i] = start[j]
            continued.add(j)
    return [(start[i][0], p[1], start[i][1], p[3]) for i, p in enumerate(pieces) if i not in continued]


def aligned(own: np.ndarray, other: np.ndarray, least: int = -4) -> np.ndarray:
    """How many words beyond its end each chain goes on: +1 for an equal word, -2 for another, until the sum falls.

    Row by row, the words that follow the end in both documents; 0 stands for no word.
    """
    total = np.cumsum(np.where((own == other) & (own != 0), 1, -2), axis=1)
    best = np.maximum(np.maximum.accumulate(total, axis=1), 0)
    total[np.logical_or.accumulate(total - best < least, axis=1)] = -1
    reach = total.argmax(axis=1)
    return np.where(total[np.arange(len(total)), reach] > 0, reach + 1, 0)


def meetings(runs: DataFrame) -> DataFrame:
    """Runs (``h``, ``k``, ``v``, ``p``) that an earlier document holds too, with its ``rk``, ``rv`` and ``rp``.

    The runs are shuffled once.  A run that very many documents hold streams through its task in order.
    """
    order = Window.partitionBy("h").orderBy("k", "v", "p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = runs.withColumn("r", F.first(F.struct("k", "v", "p")).over(order)).where("k != r.k or v != r.v")
    return met.select("h", "k", "v", "p", F.col("r.k").alias("rk"), F.col("r.v").alias("rv"), F.col("r.p").alias("rp"))


def linked_runs(met: DataFrame, run: int, least_words: int) -> DataFrame:
    """Chains of the runs that each pair of documents shares; those under ``least_words`` list their runs' hashes."""

    def chain(batches):
        names = ["k", "v", "rk", "rv", "s", "e", "rs", "re", "weak"]
        for table in whole_groups(batches, "g"):
            columns = {c: table[c].to_numpy() for c in table.column_names}
            out = []
            cuts = [0, *(np.flatnonzero(np.diff(columns["g"])) + 1).tolist(), len(table)]
            for a, b in zip(cuts, cuts[1:]):
                pair, at = [int(columns[c][a]) for c in names[:4]], columns["p"][a:b].astype(np.int64)
                for c in chains(at, columns["rp"][a:b].astype(np.int64), run):
                    out.append((*pair, *c, columns["h"][a:b][(at >= c[0]) & (at < c[1])] if c[1] - c[0] < least_words else None))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), *[pa.int32()] * 4, pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return met.withColumn("g", F.xxhash64("k", "v", "rk", "rv")).repartition("g").sortWithinPartitions("g").mapInArrow(
        chain, "k bigint, v int, rk bigint, rv int, s int, e int, rs int, re int, weak array<bigint>")


def whole_runs(docs: DataFrame, met: DataFrame, linked: DataFrame, least_words: int) -> DataFrame:
    """Runs of ``least_words`` words, in all documents, wherever short chains may hide a passage.

    Every seed inside a repeated passage is met, so its chains follow each other without a gap in some document.
    """
    order = Window.partitionBy("k", "v").orderBy("s", "e")
    before = F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    zones = (linked.select("k", "v", "s", "e", "weak", F.coalesce(F.col("s") > before + (STRETCH - RUN), F.lit(True)).cast("int").alias("new"))
             .withColumn("zone", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    zone = Window.partitionBy("k", "v", "zone")
    wide = zones.withColumn("n", F.max("e").over(zone) - F.min("s").over(zone)).where(f"weak is not null and n >= {least_words - 2 * (STRETCH - 1)}")
    held = met.join(wide.select(F.explode("weak").alias("h")).distinct(), "h", "left_semi").select(
        F.explode(F.expr("array(struct(k, v, p), struct(rk as k, rv as v, rp as p))")).alias("x")).select("x.*")
    asked = held.groupBy("k", "v").agg(F.collect_set("p").alias("asked"))

    def cut(batches):
        for batch in batches:
            for first, portion in text_portions(batch.column("text")):
                words, rows = Words(portion, SPACED), batch.slice(first, len(portion))
                if len(words.hashes) < least_words:
                    continue
                asked = rows.column("asked")
                at = asked.flatten().to_numpy() + np.repeat(words.first, asked.value_lengths().to_numpy())
                near = np.unique(at[:, None] - np.arange(least_words - RUN + 1))
                near = near[(near >= 0) & (near <= len(words.hashes) - least_words)]
                near = near[words.text[near] == words.text[near + least_words - 1]]
                text = words.text[near]
                yield pa.RecordBatch.from_arrays([pa.array(run_hashes(words.hashes, least_words)[near].view(np.int64)), rows.column("k").take(pa.array(text)),
                                                  rows.column("v").take(pa.array(text)), pa.array(near - words.first[text], pa.int32())], names=["h", "k", "v", "p"])

    return docs.join(asked, ["k", "v"]).mapInArrow(cut, "h bigint, k bigint, v int, p int")


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50) -> DataFrame:
    """Passages of ``least_words`` words or more that an earlier document holds too, with few words changed.

    Words may be changed anywhere in a passage, as long as it keeps 14 words in a row between changes.

    Returns ``key``, ``version`` (a hash of the text), ``start`` and ``end`` in code points, ``n_words`` and
    ``first_key``, the smallest key among the documents that hold a common part of the passage.  That document's
    own copy is not listed, so removing all listed passages keeps one.  Copies of whole documents are passages too.
    A-Z count as lower case.  Repeated rows are one document; null and empty texts have no passages; rows with a
    null key come after all others.
    """
    name = lambda d: d.select(F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("k"), F.hash(text).alias("v"), F.col(text).alias("text"))

    def sow(batches):
        for batch in batches:
            for first, portion in text_portions(batch.column("text")):
                words, rows = Words(portion, SPACED), batch.slice(first, len(portion))
                found, at = seeds(words)
                text = words.text[at]
                yield pa.RecordBatch.from_arrays([rows.column("k"), rows.column("v"), listed(found.view(np.int64), text, len(portion)),
                                                  listed((at - words.first[text]).astype(np.int32), text, len(portion))], names=["k", "v", "h", "p"])

    sown = name(docs).mapInArrow(sow, "k bigint, v int, h array<bigint>, p array<int>")
    met = materialize(meetings(sown.select("k", "v", F.inline(F.arrays_zip("h", "p")))), "meetings")
    done = intermediates()[-1:]
    linked = materialize(linked_runs(met, RUN, least_words), "chains")
    whole = materialize(whole_runs(name(docs), met, linked, least_words), "whole_runs")
    done += intermediates()[-1:]
    linked = linked.drop("weak").union(materialize(linked_runs(meetings(whole), least_words, least_words).drop("weak"), "whole_chains"))
    remove_intermediates(docs.sparkSession, done)

    # The words around both ends of every chain, in both documents, from one reading of the texts.
    asked = linked.select("k", "v", "s", "e").union(linked.select("rk", "rv", "rs", "re")).distinct()
    asked = asked.groupBy("k", "v").agg(F.collect_list(F.struct("s", "e")).alias("asked"))

    def look(batches):
        ahead = np.arange(least_words + 1)
        packed = lambda rows: pa.array(list(map(bytes, rows)), pa.binary())
        for batch in batches:
            for first, portion in text_portions(batch.column("text")):
                words, rows = Words(portion, SPACED), batch.slice(first, len(portion))
                asked = rows.column("asked")
                text, own = np.repeat(np.arange(len(portion)), asked.value_lengths().to_numpy()), asked.flatten()
                begin, end = words.first[text][:, None], np.append(words.first, len(words.hashes))[text + 1][:, None]
                back = own.field("s").to_numpy()[:, None] + begin - ahead  # the chain's first word and those before it
                on = own.field("e").to_numpy()[:, None] + begin - 1 + ahead
                short = np.append(np.maximum(words.hashes >> np.uint64(32), 1), 0).astype(np.uint32)
                place = words.places()
                chars = lambda limits: packed((place[limits] - place[words.offsets[text]][:, None]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("k").take(pa.array(text)), rows.column("v").take(pa.array(text)), own.field("s"), own.field("e"),
                     packed(short[np.where(back >= begin, back, -1)[:, 1:]]), packed(short[np.where(on < end, on, -1)[:, 1:]]),
                     chars(words.starts[np.maximum(back, begin)]), chars(words.ends[np.minimum(on, end - 1)])],
                    names=["k", "v", "s", "e", "before", "after", "starts", "ends"])

    # Repeated rows ask for the same words, so their answers are reduced to one.
    seen = (name(docs).join(asked, ["k", "v"]).mapInArrow(
        look, "k bigint, v int, s int, e int, before binary, after binary, starts binary, ends binary"))
    seen = materialize(seen, "surroundings").dropDuplicates(["k", "v", "s", "e"])
    other = seen.select(F.col("k").alias("rk"), F.col("v").alias("rv"), F.col("s").alias("rs"), F.col("e").alias("re"), F.col("before").alias("r_before"), F.col("after").alias("r_after"))

    def align(batches):
        for batch in batches:
            if len(batch):
                table = lambda column, kind: np.frombuffer(b"".join(batch.column(column).to_pylist()), kind).reshape(len(batch), -1)
                left, right = (aligned(table(c, np.uint32), table(f"r_{c}", np.uint32)) for c in ("before", "after"))
                s, e, row = batch.column("s").to_numpy() - left, batch.column("e").to_numpy() + right, np.arange(len(batch))
                limits = s, e, table("starts", np.int32)[row, left], table("ends", np.int32)[row, right]
                yield pa.RecordBatch.from_arrays([batch.column("k"), batch.column("v"), *(pa.array(x, pa.int64()) for x in limits), batch.column("rk")],
                                                 names=["k", "v", "first_word", "last_word", "start", "end", "rk"]).filter(pa.array(e - s >= least_words))

    found = (linked.join(seen, ["k", "v", "s", "e"]).join(other, ["rk", "rv", "rs", "re"])
             .mapInArrow(align, "k bigint, v int, first_word bigint, last_word bigint, start bigint, end bigint, rk bigint"))
    # Passages of one document that overlap, as found with different partners, are one passage.
    spans = found.groupBy("k", "v").agg(F.array_sort(F.collect_set(F.struct("first_word", "last_word", "start", "end", "rk"))).alias("spans"))
    united = F.expr("""
        aggregate(slice(spans, 2, size(spans)), struct(spans[0] as last, slice(spans, 1, 0) as done),
          (a, x) -> if(x.first_word <= a.last.last_word,
                       struct(struct(a.last.first_word, greatest(a.last.last_word, x.last_word) as last_word, a.last.start,
                                     greatest(a.last.end, x.end) as end, least(a.last.rk, x.rk) as rk) as last, a.done as done),
                       struct(x as last, array_append(a.done, a.last) as done)),
          a -> array_append(a.done, a.last))""")
    single = spans.select("k", F.col("v").alias("version"), F.explode(united).alias("s"))
    null = F.lit(NO_KEY)
    return single.select(F.nullif("k", null).alias(key), "version", "s.start", "s.end", (F.col("s.last_word") - F.col("s.first_word")).alias("n_words"), F.nullif("s.rk", null).alias("first_key"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50) -> DataFrame:
    """Cut out every passage that an earlier document holds too; documents left without a word are dropped.

    Other texts, columns and documents stay as they are.
    """
    spans = shared_passages(docs, key, text, least_words).groupBy(F.col(key).alias("_key"), F.col("version").alias("_version")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    packed = docs.select(F.struct(*docs.columns).alias("document"), F.col(key).alias("_k"), F.hash(text).alias("_v"), F.col(text).alias("_text"))
    joined = packed.join(spans, F.col("_k").eqNullSafe(F.col("_key")) & (F.col("_v") == F.col("_version")), "left")
    rest = F.expr("""
        if(_spans is null, _text,
           aggregate(_spans, struct(0L as at, '' as done),
             (a, s) -> struct(greatest(a.at, s.end) as at,
                              if(s.start > a.at, concat(a.done, substring(_text, int(a.at) + 1, int(s.start - a.at))), a.done) as done),
             a -> concat(a.done, substring(_text, int(a.at) + 1))))""")
    kept = joined.withColumn("_rest", rest).where(r"_spans is null or _rest rlike '[^ \\x09-\\x0D]'")
    return kept.select(*[F.col("_rest").alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage of 50 words or more that an earlier document holds too."""
    return shared_passages(docs.select("doc_id", "text")).select("doc_id", "start", "end", "n_words", F.col("first_key").alias("first_doc_id"))
