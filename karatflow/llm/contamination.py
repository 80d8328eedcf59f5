"""Benchmark passages in training documents, found by winnowing.

Of every window of ten words, the smallest hash of its runs of six words is the fingerprint.  Equal windows have
equal fingerprints, so documents and benchmark items that share a window always meet, while other windows hardly
ever do.  Windows that meet are then compared word by word.  A benchmark item shorter than a window is one window
of its own length.

The fingerprints of the benchmark are sent to the workers as a bitmap of fixed size, which only leaves out windows
that can't meet any; the join that follows is exact whatever the size of the benchmark.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karatflow.llm.shingles import FACTOR, mixed, run_hashes
from karatflow.llm.word_hashes import Words, text_portions
from karatflow.sources.store import materialize

WINDOW = 10
RUN = 6
BITS = 1 << 26  # 8 MB at every size of the benchmark
# Words are runs of digits, letters (A-Z as lower case) and everything beyond ASCII.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` words inside one text, and the fingerprint of each."""
    if len(words.hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    run = min(RUN, length)
    runs = run_hashes(words.hashes, run)
    count = len(words.hashes) - length + 1
    least = runs[:count]
    for shift in range(1, length - run + 1):
        least = np.minimum(least, runs[shift : shift + count])
    starts = np.flatnonzero(words.text[:count] == words.text[length - 1 :])
    return starts, mixed(least[starts] + np.array([length], np.uint64) * FACTOR)


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Every window of the items: ``fingerprint``, ``words`` (joined by spaces), its length ``n`` and the ``item``."""

    def cut(batches):
        for batch in batches:
            own = batch.column("item").to_pylist()
            for first, portion in text_portions(batch.column("text")):
                words = Words(portion, LETTERS)
                sizes = np.bincount(words.text, minlength=len(portion))
                out = []
                for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
                    starts, found = fingerprints(words, length)
                    fits = np.minimum(sizes[words.text[starts]], window) == length
                    out += [(f, words.join(s, length), length, own[first + words.text[s]]) for s, f in zip(starts[fits].tolist(), found[fits].view(np.int64).tolist())]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.int32(), pa.string()))],
                                                     names=["fingerprint", "words", "n", "item"])

    return (items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
            .mapInArrow(cut, "fingerprint bigint, words string, n int, item string").distinct())


def bitmap_of(fingerprint: str, windows: DataFrame) -> np.ndarray:
    """A bitmap of the fingerprints; at most BITS / 32768 rows of 4 kB are collected."""
    bit = F.pmod(F.col(fingerprint), F.lit(BITS)) + 1
    rows = windows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros(BITS // 8, dtype=np.uint8)
    for r in rows:
        out[(r["part"] - 1) * 4096 : r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return out


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, summary: dict[str, Column] | None = None) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark, and which items have one there.

    A passage is ``window`` words in a row of an item, or a whole item of fewer words.  Returns one row for every row
    of ``docs``: ``key``, ``n_words``, ``hits`` (ranges of word numbers, from 0, ends exclusive) and ``items`` (the
    keys of the items, sorted as strings).  ``summary`` may name other columns to return in place of ``items``, as
    expressions over it; documents that hit the same passages share their computation.

    Null and empty texts have no words and no hits.  Texts are read whole.  Repeated rows of documents give repeated
    results; repeated items count once, and a null item key counts as an empty one.
    """
    summary = summary or {"items": F.col("items")}
    windows = materialize(item_windows(items, item_key, item_text, window), "benchmark_windows")
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())  # at most ``window`` numbers
    bits = docs.sparkSession.sparkContext.broadcast(bitmap_of("fingerprint", windows))

    def scan(batches):
        known = bits.value
        for batch in batches:
            for first, portion in text_portions(batch.column("text")):
                words = Words(portion, LETTERS)
                found = [defaultdict(list) for _ in range(len(portion))]
                for length in lengths:
                    starts, prints = fingerprints(words, length)
                    bit = prints & np.uint64(BITS - 1)
                    met = np.flatnonzero(known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    for s, f in zip(starts[met].tolist(), prints[met].view(np.int64).tolist()):
                        found[words.text[s]][f, words.join(s, length), length].append(s - int(words.first[words.text[s]]))
                met = [[{"fingerprint": f, "words": w, "n": n, "starts": at} for (f, w, n), at in own.items()] for own in found]
                rows = batch.slice(first, len(portion))
                met_type = pa.list_(pa.struct([("fingerprint", pa.int64()), ("words", pa.string()), ("n", pa.int32()), ("starts", pa.list_(pa.int32()))]))
                yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("row"), pa.array(np.bincount(words.text, minlength=len(portion)), pa.int64()), pa.array(met, met_type)],
                                                 names=["key", "row", "n_words", "met"])

    key_type = docs.schema[key].dataType.simpleString()
    scanned = materialize(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row")).mapInArrow(
        scan, f"key {key_type}, row bigint, n_words bigint, met array<struct<fingerprint: bigint, words: string, n: int, starts: array<int>>>"), "scanned_documents")

    # Windows with the same items are told apart by nothing but their items, so documents list sets of items.
    known = windows.groupBy("fingerprint", "words").agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn("set", F.sha2(F.to_json("items"), 256))
    known = materialize(known, "known_windows")
    met = scanned.where("size(met) > 0").select("key", "row", "n_words", F.inline("met")).join(known.select("fingerprint", "words", "set"), ["fingerprint", "words"], "left")
    ranges = F.when(F.col("set").isNotNull(), F.expr("transform(starts, s -> struct(s as start, s + n as end))"))
    judged = met.groupBy("row", "key", "n_words").agg(F.array_sort(F.flatten(F.collect_list(ranges))).alias("ranges"), F.array_sort(F.collect_set("set")).alias("sets"))
    hits = F.expr("""
        aggregate(ranges, cast(array() as array<struct<start: int, end: int>>),
          (a, x) -> if(size(a) > 0 and x.start <= element_at(a, -1).end,
                       array_append(slice(a, 1, size(a) - 1), struct(element_at(a, -1).start as start, greatest(element_at(a, -1).end, x.end) as end)),
                       array_append(a, x)))""")
    judged = materialize(judged.select("key", "n_words", hits.alias("hits"), "sets"), "judged_documents")
    items_of = known.select("set", "items").dropDuplicates(["set"])
    listed = (judged.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(items_of, "set")
              .groupBy("sets").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    none = scanned.where("size(met) = 0").select("key", "n_words", F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("hits"))
    none = none.unionByName(judged.where("size(sets) = 0").drop("sets")).withColumn("items", F.expr("cast(array() as array<string>)"))
    told = [e.alias(n) for n, e in summary.items()]
    hit = judged.join(listed.select("sets", *told), "sets").select("key", "n_words", "hits", *summary)
    return hit.unionByName(none.select("key", "n_words", "hits", *told)).withColumnRenamed("key", key)


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of how many items."""
    found = benchmark_hits(docs.select("doc_id", "text"), items, summary={
        "n_items": F.size("items").cast("long"), "items_sha256": F.sha2(F.array_join("items", ","), 256)})
    n_hit = F.expr("aggregate(hits, 0L, (a, x) -> a + x.end - x.start)")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "n_items", "items_sha256", (n_hit > 0).alias("contaminated"))
