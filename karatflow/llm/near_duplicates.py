"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Every document is a set of hashed n-grams.  Candidates share one of their smallest hashes.  Within such a group
documents are compared in tiles of near sizes by bitmaps that hold, bit by bit, the parity of the hashes that fall
there: bits that differ count elements that only one set has, which bounds the overlap from above.  Pairs that pass
tie documents into blocks, and inside a block the sorted hash arrays are intersected exactly, again tile by tile.
Where a key or block fills many tiles, each tile is compared by itself first.  That ties near copies into one
component, and only sets outside it then meet all tiles.

Two sets with a similarity of 0.75 share each of their smallest hashes with a chance of 3 in 4 at least, so they
have none of 24 in common once in 10^14 pairs: rarer than what 64-bit hashes confuse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.llm.shingles import WordHashes, mixed, run_hashes
from karatflow.operators.components import connected_components
from karatflow.sources.store import materialize

KEYS = 24
LEAST_BITS = 512


def bitmap(found: np.ndarray) -> np.ndarray:
    """Parity bitmap with at least 1.5 bits an element, as 64-bit words; half as many bits are its halves' XOR."""
    bits = LEAST_BITS
    while bits < 1.5 * len(found):
        bits *= 2
    spread = mixed(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)) & np.uint64(bits - 1)
    odd = np.bincount(spread.astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.uint64)


def may_link(a: int, b: np.ndarray, differing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` can reach the similarity, given how many elements differ at least."""
    shared = (a + b - differing) // 2
    return (100 * shared >= percent * (a + b - shared)) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))


def spanning(sizes: np.ndarray, maps: np.ndarray, percent: int, exact=None) -> Iterator[tuple[int, int]]:
    """Edges that tie together all rows that links connect; a row that is tied already is not compared again."""
    left = np.arange(len(sizes))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            row = queue.pop()
            hit = may_link(int(sizes[row]), sizes[left], np.bitwise_count(maps[left] ^ maps[row]).sum(axis=1, dtype=np.int64), percent)
            if exact is not None and hit.any():
                hit[hit] = exact(row, left[hit])
            if hit.any():
                for other in left[hit].tolist():
                    yield int(row), other
                queue += left[hit].tolist()
                left = left[~hit]


def by_width(maps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tiles of rows of near sizes: bitmaps of one width, with those of twice the width folded to it."""
    widths = np.array([len(m) for m in maps])
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        if len(rows) > 1:
            yield rows, np.stack([m if len(m := maps[r]) == width else m[:width] ^ m[width:] for r in rows])


def node_of(found: np.ndarray) -> int:
    """A 64-bit name of a set of hashes."""
    total = np.array([len(found), (found * (found | np.uint64(1))).sum(dtype=np.uint64)], dtype=np.uint64)
    return int(mixed(mixed(total)[:1] + total[1:]).view(np.int64)[0])


def sketches(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Size, smallest hashes and bitmap of each document's set; ``node`` names the set."""

    def sketch(batches):
        hashes = WordHashes()
        for batch in batches:
            out = []
            for t in batch.column(text).to_pylist():
                found = np.unique(run_hashes(hashes(t), width))
                out.append((node_of(found), len(found), found[:KEYS].view(np.int64), bitmap(found).tobytes()))
            types = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types))],
                                             names=["key", "node", "n", "keys", "map"])

    return docs.select(F.col(key).cast("bigint").alias(key), text).mapInArrow(sketch, "key bigint, node bigint, n bigint, keys array<bigint>, map binary")


def shared_keys(sets: DataFrame, hot: int, tile: int) -> DataFrame:
    """``node`` and ``ks`` of each set: its keys ``k`` that others have too, and how many ``tiles`` their holders fill.

    A key that over ``hot`` sets share is left out where at most a quarter of a set's keys are such; sets that
    common text makes up for more keep theirs.  Linked sets share far more than a quarter of their keys.
    """
    keyed = sets.select("node", F.size("keys").alias("held"), F.explode("keys").alias("k"))
    shared = keyed.groupBy("k").agg(F.count("*").alias("c")).where("c > 1")
    common = f"x -> x.c > {hot}"
    return (keyed.join(shared, "k").groupBy("node", "held").agg(F.collect_list(F.struct("k", "c")).alias("ks"))
            .withColumn("ks", F.expr(f"if(4 * size(filter(ks, {common})) <= held, filter(ks, x -> not x.c > {hot}), ks)"))
            .select("node", F.expr(f"transform(ks, x -> struct(x.k as k, cast(ceil(x.c / {tile}) as int) as tiles))").alias("ks")))


def place(k: str, deal: int | str, tiles: str) -> str:
    """SQL for the tile, from 0, that a set takes among the ``tiles`` of key ``k`` when they are dealt out."""
    return f"cast(pmod(xxhash64(node, {k}, {deal}), {tiles}) as int)"


def first_groups(k: str, tiles: str) -> str:
    """SQL for the groups in which a set meets others of key ``k``: one tile, or one of each of two deals where there are more.

    Two deals mix the sets, so near copies that fill many tiles are still tied into one component.
    """
    return f"transform(sequence(0, if({tiles} = 1, 0, 1)), deal -> xxhash64({k}, deal, {place(k, 'deal', tiles)}))"


def further_groups(large: DataFrame, roots: DataFrame, tile: int) -> DataFrame:
    """``large`` (``node``, ``k``, ``tiles``) with the ``groups`` in which sets of different components still have to meet.

    The sets of a key's largest component are tied already.  Only the rest meets all others, so what is shipped
    grows with the key's sets as long as that rest fits into a tile.
    """
    placed = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = placed.groupBy("k", "root").agg(F.count("*").alias("c")).groupBy("k").agg(
        F.max(F.struct("c", "root")).alias("main"), F.sum("c").alias("c"))
    rest = sizes.where("c > main.c").select("k", F.col("main.root").alias("main"), F.ceil((F.col("c") - F.col("main.c")) / tile).cast("int").alias("parts"))
    return placed.join(rest, "k").select(*large.columns, F.expr(f"""array_distinct(concat(
        transform(sequence(0, parts - 1), part -> xxhash64(k, part, {place('k', 0, 'tiles')})),
        if(root = main, cast(array() as array<bigint>),
           transform(sequence(0, tiles - 1), t -> xxhash64(k, {place('k', 1, 'parts')}, t)))))""").alias("groups"))


def tied(compare: Callable[[DataFrame], DataFrame], first: DataFrame, large: DataFrame, tile: int) -> DataFrame:
    """Components (``node``, ``root``) of all links that ``compare`` finds between sets that share a key.

    ``first`` has the groups in which sets meet at first, ``large`` the sets of keys with several tiles.
    """
    roots = connected_components(compare(first))
    if large.isEmpty():
        return roots
    more = compare(further_groups(large, roots, tile))
    return connected_components(roots.toDF("a", "b").union(more))


def candidate_links(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that tie together all sets that share one of their ``groups`` and may be similar."""

    def compare(batches):
        for table in whole_groups(batches, "group"):
            group, nodes, sizes = (table[c].to_numpy() for c in ("group", "node", "n"))
            maps = [np.frombuffer(m, np.uint64) for m in table["map"].to_pylist()]
            edges = set()
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    for rows, tile in by_width(maps[a:b]):
                        edges.update((int(nodes[a + rows[i]]), int(nodes[a + rows[j]])) for i, j in spanning(sizes[a + rows], tile, percent))
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], names=["a", "b"])

    met = grouped.select("node", "groups").join(sets.select("node", "n", "map"), "node").select(F.explode("groups").alias("group"), "node", "n", "map")
    return met.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint")


def whole_groups(batches, column: str) -> Iterator[pa.Table]:
    """Tables of the rows of sorted batches, cut only between groups of equal values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if held and (cut or held[-1].column(column)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def exact_links(grouped: DataFrame, docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that tie together all similar sets that share one of their ``groups``.

    ``grouped`` has the ``key`` of one document for each set ``node``.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("_key"), F.col(text).alias("text")).join(grouped, F.col("_key").eqNullSafe(F.col("key"))).select("text", "node", "groups")

    def hashed(batches):
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(run_hashes(hashes(t), width)) for t in batch.column("text").to_pylist()]
            sets = pa.RecordBatch.from_arrays([batch.column("node"), batch.column("groups"), pa.array([f.tobytes() for f in found], pa.binary())], names=["node", "groups", "found"])
            # Where a key repeats with another text, that text is not the set's.
            yield sets.filter(pa.array([node_of(f) == n for f, n in zip(found, batch.column("node").to_pylist())], pa.bool_()))

    sets = texts.mapInArrow(hashed, "node bigint, groups array<bigint>, found binary")

    def intersect(batches):
        for table in whole_groups(batches, "group"):
            group, nodes = table["group"].to_numpy(), table["node"].to_numpy()
            found = [np.frombuffer(f, np.uint64) for f in table["found"].to_pylist()]
            maps, sizes = [bitmap(f) for f in found], np.array([len(f) for f in found])
            edges = []
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                for rows, tile_maps in by_width(maps[a:b]):
                    rows = rows + a

                    def similar(row: int, others: np.ndarray) -> np.ndarray:
                        own, them = found[rows[row]], [found[rows[o]] for o in others]
                        joined = np.concatenate(them)
                        at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
                        lengths = np.array([len(t) for t in them])
                        shared = np.add.reduceat((own[at] == joined).astype(np.int64), np.cumsum(lengths) - lengths)
                        return 100 * shared >= percent * (len(own) + lengths - shared)

                    edges += [(nodes[rows[i]], nodes[rows[j]]) for i, j in spanning(sizes[rows], tile_maps, percent, similar)]
            yield pa.RecordBatch.from_arrays([pa.array([int(e[i]) for e in edges], pa.int64()) for i in (0, 1)], names=["a", "b"])

    met = sets.select(F.explode("groups").alias("group"), "node", "found")
    return met.repartition("group").sortWithinPartitions("group").mapInArrow(intersect, "a bigint, b bigint")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75,
                   hot: int = 1000, tile: int = 3000) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest key that links reach) of every document.

    A document's set holds its distinct runs of ``width`` words, A-Z as lower case; a shorter text is one run.
    Two documents are linked when their sets' intersection is at least ``percent`` percent of their union.
    Null and empty texts have no set and are linked with nothing.  Repeated rows are documents of their own.  A
    document with a null key links others and gets their component; the component is null only where all keys are.
    An empty table gives an empty result; other columns are ignored.
    """
    drawn = materialize(sketches(docs, key, text, width), "sketches")
    # A document without a key names a set only where no other one holds it.
    named = F.min(F.struct(F.col("key").isNull(), "key", "n", "keys", "map"))
    sets = drawn.where("n > 0").groupBy("node").agg(named.alias("s")).select("node", "s.key", "s.n", "s.keys", "s.map")
    sets = materialize(sets, "sets")
    keys = materialize(shared_keys(sets, hot, tile), "shared_keys")
    blocks = tied(lambda grouped: candidate_links(grouped, sets, percent),
                  keys.select("node", F.expr(f"flatten(transform(ks, x -> {first_groups('x.k', 'x.tiles')}))").alias("groups")),
                  keys.select("node", F.explode(F.filter("ks", lambda x: x["tiles"] > 1)).alias("s")).select("node", "s.*"), tile)
    sizes = blocks.groupBy("root").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    members = blocks.join(sizes, "root").join(sets.select("node", "key"), "node").select("node", "key", F.col("root").alias("k"), "tiles")
    roots = tied(lambda grouped: exact_links(grouped, docs, key, text, width, percent),
                 members.withColumn("groups", F.expr(first_groups("k", "tiles"))), members.where("tiles > 1"), tile)
    # Copies of a set far outnumber sets, so the smallest key is found for each set first.
    least = roots.join(sets.select("node", "key"), "node")
    smallest = least.groupBy("root").agg(F.min("key").alias("component_id"))
    named = sets.select("node", "key").join(roots, "node", "left").join(smallest, "root", "left").select("node", F.coalesce("component_id", "key").alias("component_id"))
    full = drawn.select("key", "n", F.when(F.col("n") > 0, F.col("node")).alias("node"))
    return full.join(named, "node", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest key; all columns stay as they are."""
    rows = materialize(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "documents")
    flat = rows.select("row", F.col("document")[text].alias("text"))
    groups = similar_groups(flat, "row", "text").join(rows.select("row", F.col("document")[key].alias("key")), "row")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first")).select(F.col("first.row").alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")
