"""The tree of conversation prefixes: what conversations share from their first turn on.

Each conversation is a path of digests, one for every prefix.  Equal prefixes are one node, whose members are
counted across the whole table.  Sums over subtrees come in two steps.  Each task takes whole conversations and
makes a table of the nodes it sees: a minimal perfect hash gives every digest a slot in flat arrays, and values move
from each slot to its parent's slot, deepest nodes first.  The partial sums of all tasks are then added by digest,
so a node that most conversations share costs each task one row.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.llm.shingles import FACTOR, mixed
from karatflow.sources.store import materialize

ROOT = bytes(16)


class SlotTable:
    """A minimal perfect hash of 128-bit digests: the n distinct ones have the slots 0 to n - 1.

    Digests that fall on a place of their own get the next slots; the others try again with another seed.  Slots
    remember their digests, so a digest that is not in the table is told apart.
    """

    def __init__(self, digests: np.ndarray):
        left = np.unique(digests, axis=0)
        self.levels, self.digests = [], np.empty_like(left)
        taken = 0
        while len(left):
            at = self.places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            settled = alone[at]
            self.digests[slots[at[settled]]] = left[settled]
            taken += int(alone.sum())
            left = left[~settled]

    @staticmethod
    def places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(digests[:, 0] ^ mixed(digests[:, 1] + np.array([level], np.uint64) * FACTOR)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            out[left] = slots[self.places(digests[left], level, len(slots))]
            left = left[out[left] < 0]
        known = np.flatnonzero(out >= 0)
        out[known[(self.digests[out[known]] != digests[known]).any(axis=1)]] = -1
        return out


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of some whole paths and, for each, the sum of ``values`` over its subtree.

    Rows are steps of the paths; ``values`` has one column for each quantity.
    """
    table = SlotTable(nodes)
    slot = table.slots(nodes)
    count = len(table.digests)
    up, depth, total = np.full(count, -1), np.zeros(count, dtype=np.int64), np.zeros((count, values.shape[1]), dtype=np.int64)
    up[slot], depth[slot] = table.slots(parents), depths
    np.add.at(total, slot, values)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[up[level] >= 0]
        np.add.at(total, up[level], total[level])
    return table.digests, total


def as_digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its ``node`` and ``parent`` digest, ``depth``, the code points of its last
    text, and whether the conversation ends there.

    Only digests of the turns are shuffled.  A conversation's turns are read one after another, so its length
    doesn't matter.
    """
    starts = conversations.select("conv", F.lit(True).alias("begins"), F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("chars"))
    spoken = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    steps = turns.select("conv", F.lit(False).alias("begins"), "turn", F.substring(F.unhex(F.sha2(spoken, 256)), 1, 16).alias("digest"), F.length("text").alias("chars"))

    def chain(batches):
        names = ["conv", "depth", "node", "parent", "chars", "ends"]
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
        told = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        held = None  # the last step, until the next one shows whether its conversation ends there
        for batch in batches:
            rows = []
            for conv, begins, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv", "begins", "digest", "chars"))):
                if held:
                    rows.append((*held, begins))
                held = (conv, 0, ROOT, None, 0) if begins else (conv, held[1] + 1, blake2b(held[2] + digest, digest_size=16).digest(), held[2], chars)
            if rows:
                yield told(rows)
        if held:
            yield told([(*held, True)])

    ordered = starts.unionByName(steps).repartition("conv").sortWithinPartitions("conv", F.desc("begins"), F.asc_nulls_first("turn"), "digest")
    return ordered.select("conv", "begins", "digest", "chars").mapInArrow(chain, "conv bigint, depth bigint, node binary, parent binary, chars bigint, ends boolean")


def sums_below(paths: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` summed over the subtree of every node that the paths pass."""

    def add(batches):
        def told(nodes: list[bytes], totals: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), *(pa.array(c, pa.int64()) for c in totals.T)], names=["node", "leaves", "saved"])

        open_conv, below = None, 0  # the conversation that the last batch ended with, and its sums so far
        for batch in batches:
            if not len(batch):
                continue
            conv, nodes = batch.column("conv").to_numpy(), batch.column("node")
            values = np.stack([batch.column(c).to_numpy() for c in ("leaves", "saved")], axis=1)
            first, last = int(np.searchsorted(conv, conv[0], side="right")), int(np.searchsorted(conv, conv[-1]))
            # The batch may hold parts of its first and last conversation only, so their sums run on from turn to turn.
            for start, end in [(0, first), (last, len(conv))] if first <= last else [(0, len(conv))]:
                sums = np.cumsum(values[start:end], axis=0) + (below if conv[start] == open_conv else 0)
                yield told(nodes[start:end].to_pylist(), sums)
                open_conv, below = conv[start], sums[-1]
            if first < last:
                inner = batch.slice(first, last - first)
                parents = as_digests(inner.column("parent").fill_null(b"\xff" * 16))
                distinct, totals = subtree_sums(as_digests(inner.column("node")), parents, inner.column("depth").to_numpy(), values[first:last])
                yield told([n.tobytes() for n in distinct], totals)

    ordered = paths.repartition("conv").sortWithinPartitions("conv", F.desc("depth"))
    return (ordered.select("conv", "depth", "node", "parent", "leaves", "saved").mapInArrow(add, "node binary, leaves bigint, saved bigint")
            .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars")))


def end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the keys of all conversations that end at a node, in order and joined by commas.

    The keys stream through the hash, so any number of conversations may end at one node.
    """

    def digest(batches):
        told = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.string()))], names=["node", "ends_sha256"])
        open_node, found = None, None
        for batch in batches:
            rows = []
            for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist()):
                if node == open_node:
                    found.update(b",%d" % conv)
                    continue
                if found:
                    rows.append((open_node, found.hexdigest()))
                open_node, found = node, sha256(b"%d" % conv)
            if rows:
                yield told(rows)
        if found:
            yield told([(open_node, found.hexdigest())])

    return paths.where("ends").select("node", "conv").repartition("node").sortWithinPartitions("node", "conv").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row for every distinct prefix of the conversations, the empty one included.

    Turns are ordered by ``turn``, null first; turns of the same number have an order that depends on what they say
    alone, and repeated rows are turns of their own.  A null role or text counts as empty, and so do not merge with
    anything but empty ones.  Turns without a ``key`` belong to no conversation and are left out.
    ``conversations`` may list further keys, for conversations without turns.  Without any conversation the result
    is empty.  Other columns are ignored.

    Returns ``key`` (the smallest among the conversations that begin with the prefix), ``depth`` (turns in it),
    ``parent_`` + ``key`` (null for the empty prefix), ``n_convs``, ``n_children``, ``n_leaves`` (prefixes below that
    nothing continues, or itself), ``saved_chars`` (code points that storing shared turns once saves, here and below)
    and ``ends_sha256`` (a hash of the keys of the conversations that end here).
    """
    named = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("conv"), F.col(turn).cast("bigint").alias("turn"),
                                                       F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    listed = named.select("conv")
    if conversations is not None:
        listed = listed.union(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint")))
    paths = materialize(prefixes(named, listed.distinct()), "prefixes")
    nodes = paths.groupBy("node", "parent", "depth", "chars").agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, "n_children"), "nodes")
    # What a node adds to the sums above it stands on the path of its first conversation alone.
    own = nodes.select("conv", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    sums = sums_below(paths.join(own, ["conv", "depth"], "left").fillna(0, ["leaves", "saved"]))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    return nodes.join(sums, "node").join(end_digests(paths), "node", "left").join(above, "parent", "left").select(
        F.col("conv").alias(key), "depth", F.col("parent_conv").alias(f"parent_{key}"), "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
