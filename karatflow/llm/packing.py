"""Packing token sequences into training windows by multiway differencing.

Each document is cut into full windows and a rest; only rests need packing.  Rests are gathered into groups of
bounded size, and each group is divided into as many windows as its tokens need at least.  The division is the
Karmarkar-Karp heuristic for many parts: every rest starts as a partition of its own with one filled part, and
the two partitions that are most out of balance are merged, the fullest part of one with the emptiest of the
other, until one partition is left.  Where a window would exceed its capacity, the division is repeated with
one window more.
"""

from __future__ import annotations

import heapq
import json
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.llm.tokens import SPLIT, CachedEncoder, in_portions

END_OF_TEXT = 0

def divide(sizes: list[int], parts: int) -> np.ndarray:
    """The part (from 0) of each size, such that the parts' sums are nearly equal."""
    n = len(sizes)
    sums = np.zeros(parts, dtype=np.int64)
    nodes = np.full(parts, -1, dtype=np.int64)
    heap = []
    for i, size in enumerate(sizes):
        own_sums, own_nodes = sums.copy(), nodes.copy()
        own_sums[-1], own_nodes[-1] = size, i
        heap.append((-size, i, own_sums, own_nodes))
    heapq.heapify(heap)
    joined: list[tuple[int, int]] = []
    serial = n
    while len(heap) > 1:
        _, _, a_sums, a_nodes = heapq.heappop(heap)
        _, _, b_sums, b_nodes = heapq.heappop(heap)
        both, b_nodes = a_sums + b_sums[::-1], b_nodes[::-1]
        new = np.where(a_nodes < 0, b_nodes, a_nodes)
        shared = np.flatnonzero((a_nodes >= 0) & (b_nodes >= 0))
        new[shared] = n + len(joined) + np.arange(len(shared))
        joined += zip(a_nodes[shared].tolist(), b_nodes[shared].tolist())
        order = np.argsort(both, kind="stable")
        both = both[order]
        heapq.heappush(heap, (int(both[0] - both[-1]), serial, both, new[order]))
        serial += 1
    part = np.full(n + len(joined), -1, dtype=np.int64)
    final = heap[0][3]
    part[final[final >= 0]] = np.flatnonzero(final >= 0)
    for k in range(len(joined) - 1, -1, -1):
        left, right = joined[k]
        part[left] = part[right] = part[n + k]
    return part[:n]


def pack(sizes: list[int], capacity: int) -> np.ndarray:
    """The window (from 0) of each size, none over ``capacity``: the window count rises until all fit."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        part = divide(sizes, windows)
        if np.bincount(part, weights=sizes).max() <= capacity:
            return part
        windows += 1


def byte_tokens(definition: str) -> dict[bytes, int]:
    """The tokens of a byte-level tokenizer definition (JSON) as bytes, with their ids.

    Such a definition writes each byte as one character: printable Latin-1 characters stand for themselves,
    and the other bytes, in order, for the characters from U+0100 on.
    """
    model, added = (json.loads(definition)[k] for k in ("model", "added_tokens"))
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in added}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> CachedEncoder:
    """One encoder for each tokenizer definition in a Python worker, kept from task to task.

    Ids rise with the order of merges, so ``tiktoken``, which encodes short pieces several times faster than
    ``tokenizers``, gives the same ids.
    """
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=byte_tokens(definition), special_tokens={})
    return CachedEncoder(lambda texts: (array("I", encoding.encode_ordinary(t)).tobytes() for t in texts))


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   capacity: int = 1024, longest_rest: int = 512, group: int = 512) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens, one row per piece of a document.

    A document's tokens are the ids of its text and a closing 0, so an empty or null text is one token.  Every
    token lies in exactly one piece: a document gives windows that it fills alone and a rest, which is cut once
    more where it exceeds ``longest_rest``.  ``group`` rests at a time are divided into near-equal windows.

    Returns ``key``, ``start`` (the document's tokens before the piece), ``length``, ``token_ids`` (binary:
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (position in the
    sequence).  Rows with equal keys are packed as documents of their own; other columns are left out.
    Each task packs its own rows, in their order, so a task that runs again gives the same sequences.
    """
    spark = docs.sparkSession
    # A tokenizer definition has a fixed size (under 2 MB), so sending it to the workers is safe at every input size.
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    docs = docs.select(key, text)
    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, start bigint, length bigint, token_ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")

    def fill(batches):
        encoder = encoder_of(definition.value)
        first_id = TaskContext.get().partitionId() << 32
        sequences = 0
        rows: list[tuple] = []
        rests: list[tuple] = []

        def packed() -> None:
            nonlocal sequences
            window = pack([len(r[2]) // 4 for r in rests], capacity)
            used = [0] * (int(window.max()) + 1)
            for (k, start, ids, total), w in zip(rests, window.tolist()):
                rows.append((k, start, len(ids) // 4, ids, total, first_id + sequences + w, used[w]))
                used[w] += len(ids) // 4
            sequences += len(used)
            rests.clear()

        def batch_of() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 7
            out = pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)
            rows.clear()
            return out

        names = [key, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
        types = None
        for batch in batches:
            types = types or [batch.column(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for first, own in in_portions(texts):
                for k, ids in zip(keys[first : first + len(own)], encoder.encode(own)):
                    ids += END_OF_TEXT.to_bytes(4, "little")
                    total = len(ids) // 4
                    full = total - total % capacity
                    for start in range(0, full, capacity):
                        rows.append((k, start, capacity, ids[4 * start : 4 * (start + capacity)], total, first_id + sequences, 0))
                        sequences += 1
                    for start in range(full, total, longest_rest):
                        rests.append((k, start, ids[4 * start : 4 * (start + longest_rest)], total))
                        if len(rests) == group:
                            packed()
                if rows:
                    yield batch_of()
        if rests:
            packed()
            yield batch_of()

    return docs.mapInArrow(fill, schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids instead of the ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
