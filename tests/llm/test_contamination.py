"""Benchmark passages in documents against a search for every window of every item."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from karatflow.llm import contamination
from karatflow.llm.word_hashes import POWERS, Words, text_portions

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for r in items:
        words = words_of(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(r.item_id) if r.item_id is not None else "")
    out = []
    for r in docs:
        words, hit, found = words_of(r.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out.append((r.doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def told(found):
    n_hit = F.expr("aggregate(hits, 0L, (a, x) -> a + x.end - x.start)")
    return sorted((tuple(r) for r in found.select("doc_id", "n_words", n_hit, "items").collect()), key=repr)


def test_hits_on_test_tables_and_odd_rows(spark, folder, odd_docs, no_docs):
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").cast("string").alias("item_id"), "text")
    # Made-up items: short ones, one within another, repeated ones, one without a key.
    more = [("short", "Word3 WORD4, word5"), ("one", "é"), ("none", ""), ("null", None), (None, "word7 word8"), ("twice", " ".join(f"word{i}" for i in range(20, 45))),
            ("twice", " ".join(f"word{i}" for i in range(30, 60))), ("same", " ".join(f"word{i}" for i in range(30, 60)))]
    items = items.unionByName(spark.createDataFrame(more, "item_id string, text string"))
    for docs in (spark.read.parquet(f"{folder}/documents.parquet"), odd_docs):
        got = told(contamination.benchmark_hits(docs, items))
        assert got == plain(docs.collect(), items.collect()) and any(r[3] for r in got)
    assert contamination.contaminated_documents(no_docs, items).count() == 0
    assert contamination.contaminated_documents(odd_docs, items.limit(0)).where("not contaminated and n_items = 0").count() == odd_docs.count()


def test_word_hashes_tell_words_apart_wherever_they_stand():
    long = "x" * (3 * len(POWERS)) + "y"
    texts = pa.array(["Ab é ab", None, "", "é" + long, long + " ab", "ba"], pa.string())
    words = Words(next(text_portions(texts))[1], contamination.LETTERS)
    assert words.text.tolist() == [0, 0, 0, 3, 4, 4, 5] and words.first.tolist() == [0, 3, 3, 3, 4, 6]
    assert words.hashes[0] == words.hashes[2] == words.hashes[5] and len(np.unique(words.hashes)) == 5
    assert words.join(0, 3) == "ab é ab"
    assert [start for start, _ in text_portions(texts, size=4)] == [0, 1, 3, 4, 5]
    near = [f"{'long' * n}{i}x{'s' * (20 - n)}" for n in range(1, 20) for i in range(1000)] + ["z" * (len(POWERS) + n) + "a" for n in range(9)]
    assert len(np.unique(Words(next(text_portions(pa.array([" ".join(near)]), 1 << 30))[1], contamination.LETTERS).hashes)) == len(near)
