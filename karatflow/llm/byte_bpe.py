"""Byte-level BPE encoding and decoding with a given vocabulary of token ranks.

A piece of text starts as its bytes.  A segment tree over the byte positions holds, at each leaf, the rank of
the pair that begins there, and at its root the leftmost pair of minimum rank.  Merging that pair changes three
leaves only, so a merge costs a few logarithmic updates.  Short pieces are merged side by side, one row of a
matrix each; long ones have a tree of their own.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from karatflow.llm.tokens import SPLIT, CachedEncoder, in_portions

NONE = np.int64(1) << 60
SHORT = 64
SHIFT = 24


def parse_ranks(lines: list[str]) -> dict[bytes, int]:
    """The lines of a rank file: a base64 token, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairCodec:
    """Encoder and decoder of one vocabulary; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_of = {rank: token for token, rank in ranks.items()}
        self.byte_id = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merged[left << SHIFT | right] = rank
        self.merged = merged
        self.pairs = np.array(sorted(merged), dtype=np.int64)
        self.pair_rank = np.array([merged[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.split = regex.compile(SPLIT)
        self.cache = CachedEncoder(self._encode_pieces)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, dtype="<u4") for ids in self.cache.encode(texts)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_of.__getitem__, ids))

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        cut = [self.split.findall(t) for t in texts]
        words = list({w for own in cut for w in own})
        ids = dict(zip(words, self.merge([w.encode("utf-8") for w in words])))
        return [b"".join(map(ids.__getitem__, own)) for own in cut]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, which is merged on its own."""
        out: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > SHORT:
                out[i] = self._merge_long(word)
            else:
                by_width.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(i)
        for width, which in by_width.items():
            for start in range(0, len(which), 20_000):
                part = which[start : start + 20_000]
                for i, ids in zip(part, self._merge_rows([words[i] for i in part], width)):
                    out[i] = ids
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << SHIFT | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_rank[at], NONE)

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge many words of at most ``width`` (a power of two) bytes at once; column ``width`` is a stop."""
        n, length = len(words), np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(n, width)
        column = np.arange(width)
        inside = column < length[:, None]
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[:, :width] = np.where(inside, self.byte_id[raw], -1)
        after = np.where(column + 1 < length[:, None], column + 1, width)
        after = np.concatenate([after, np.full((n, 1), width)], axis=1)
        before = np.concatenate([np.where(column > 0, column - 1, width) * np.ones((n, 1), int), np.full((n, 1), width)], axis=1)
        tree = np.full((n, 2 * width), NONE)
        first = self._rank(ids[:, :width], np.concatenate([ids[:, 1:width], np.full((n, 1), -1)], axis=1))
        tree[:, width:] = np.where(first < NONE, first * width + column, NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.arange(n)
        while len(row := row[tree[row, 1] < NONE]):
            best = tree[row, 1]
            here, new = best % width, best // width
            gone = after[row, here]
            then, earlier = after[row, gone], before[row, here]
            ids[row, here], ids[row, gone] = new, -1
            after[row, here], before[row, then] = then, here
            tree[row, width + gone] = NONE
            rank = self._rank(new, ids[row, then])
            tree[row, width + here] = np.where(rank < NONE, rank * width + here, NONE)
            has = earlier < width
            rank = self._rank(ids[row, earlier], new)
            tree[row[has], width + earlier[has]] = np.where(rank < NONE, rank * width + earlier, NONE)[has]
            for leaf in (gone, here, np.where(has, earlier, here)):
                node = (width + leaf) // 2
                while node[0]:
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                    node = node // 2
        kept = ids[:, :width] >= 0
        flat = ids[:, :width][kept].astype("<u4").tobytes()
        ends = 4 * np.cumsum(kept.sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, word: bytes) -> bytes:
        n, width, none, merged = len(word), 1 << (len(word) - 1).bit_length(), int(NONE), self.merged
        ids = self.byte_id[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        tree = [none] * (2 * width)
        for i in range(n - 1):
            rank = merged.get(ids[i] << SHIFT | ids[i + 1])
            if rank is not None:
                tree[width + i] = rank * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(leaf: int, value: int) -> None:
            node = width + leaf
            tree[node] = value
            while node := node >> 1:
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def pair(left: int) -> int:
            rank = merged.get(ids[left] << SHIFT | ids[after[left]]) if after[left] >= 0 else None
            return none if rank is None else rank * width + left

        while tree[1] < none:
            new, here = divmod(tree[1], width)
            gone = after[here]
            ids[here], ids[gone], after[here] = new, -1, after[gone]
            if after[here] >= 0:
                before[after[here]] = here
            put(gone, none)
            put(here, pair(here))
            if before[here] >= 0:
                put(before[here], pair(before[here]))
        return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def codec_of(lines: tuple[str, ...]) -> BytePairCodec:
    """One codec for each vocabulary in a Python worker, kept from task to task."""
    return BytePairCodec(parse_ranks(list(lines)))


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
                     decoded: str = "decoded") -> DataFrame:
    """Add the token ids of each whole text and the bytes that decoding them gives.

    A null text counts as empty and has no ids.  Other columns are kept; columns that are already named ``ids``
    or ``decoded`` are replaced.  Texts of any length are encoded whole.
    """
    spark = docs.sparkSession
    # A vocabulary has a fixed size (under 1 MB), so sending it to the workers is safe at every input size.
    lines = spark.sparkContext.broadcast(tuple(Path(ranks_path).read_text().splitlines()))
    docs = docs.drop(ids, decoded)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.BinaryType())])

    def encode(batches):
        codec = codec_of(lines.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for start, own in in_portions(texts):
                found = codec.encode(own)
                rows = batch.slice(start, len(own))
                columns = [*rows.columns, pa.array([f.astype(np.int32) for f in found], pa.list_(pa.int32())),
                           pa.array([codec.decode(f.tolist()) for f in found], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, ids, decoded])

    return docs.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of token ids, SHA-256 of the ids in decimal and of the decoded bytes."""
    found = encode_documents(docs.select("doc_id", "text"), ranks_path)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
