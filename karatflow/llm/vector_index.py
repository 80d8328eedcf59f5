"""Nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by centroids of its own; a pair of centroids is a
cell.  A query visits cells by growing sum of its distances to the two centroids, which a heap yields in order,
until the cells hold enough vectors.  The vectors in those cells are compared exactly.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from karatflow.sources.store import materialize


def centroids(x: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """k-means from evenly spaced distinct rows; a centroid without rows stays where it is."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(x, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(axis=1)


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by growing sum of distances until they hold ``enough`` vectors."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, held, out = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, 0, []
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            out.append(cell)
            held += int(sizes[cell])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return out


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                       cells_per_side: int = 16, visited: float = 0.6, sample: int = 20_000, block: int = 1024) -> DataFrame:
    """The ``k`` rows of largest cosine to each query row: ``query_id``, ``rank`` (from 1), ``key`` and ``score``.

    Ties go to the smaller key.  A query's own row is no candidate; another row with the same key is.  Vectors
    that are null, zero, of an uncommon length, or hold null or non-finite components take no part.
    Centroids are fitted on about ``sample`` vectors at most, chosen by a hash; every vector is indexed.  ``visited`` is the share of the
    index that a query compares: vectors without any structure need the default for nine tenths of the true
    neighbours, clustered ones far less.  Vectors travel in blocks of at most ``block`` rows.
    """
    clean = vectors.where(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0))
    lengths = clean.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = f"query_id bigint, _query bigint, {key} bigint, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    half = max(1, lengths["n"] // 2)
    clean = clean.where(F.size(vector) == lengths["n"]).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("is_query"))
    share = min(1.0, max(sample, 1) / lengths["count"])  # each task sends its share alone; a small table is taken whole
    drawn = clean.where(F.pmod(F.xxhash64("id", "v"), F.lit(1 << 32)) < int(share * (1 << 32))).select("v").toArrow()["v"].combine_chunks()
    points = unit(matrix(drawn))
    left, right = centroids(points[:, :half], cells_per_side), centroids(points[:, half:] if lengths["n"] > 1 else points * 0, cells_per_side)

    def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = unit(x)
        return distances(x[:, :half], left), distances(x[:, half:] if x.shape[1] > 1 else x * 0, right)

    def place(batches):
        for batch in batches:
            if len(batch):
                a, b = halves(matrix(batch.column("v")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(a.argmin(axis=1) * len(right) + b.argmin(axis=1), pa.int32())], names=[*batch.schema.names, "cell"])

    # Rows are numbered before they are stored, so that a query can leave out itself alone.
    numbered = clean.withColumn("row", F.monotonically_increasing_id())
    index = materialize(numbered.mapInArrow(place, "id bigint, v array<double>, is_query boolean, row bigint, cell int"), "vector_index")
    sizes = np.zeros(len(left) * len(right), dtype=np.int64)
    for r in index.groupBy("cell").count().collect():  # at most cells_per_side squared rows
        sizes[r["cell"]] = r["count"]
    enough = max(100 * k, int(visited * sizes.sum()))

    def packed(rows: list[int], ids: np.ndarray, numbers: np.ndarray, x: np.ndarray) -> tuple:
        return ids[rows].tobytes(), numbers[rows].tobytes(), x[rows].tobytes()

    def visits(batches):
        for batch in batches:
            for start in range(0, len(batch), block):
                part = batch.slice(start, block)
                x, ids, numbers = matrix(part.column("v")), part.column("id").to_numpy(), part.column("row").to_numpy()
                a, b = halves(x)
                of_cell = defaultdict(list)
                for i in range(len(x)):
                    for cell in nearest_cells(a[i], b[i], sizes, enough):
                        of_cell[cell].append(i)
                if of_cell:
                    yield rows_of({cell: packed(rows, ids, numbers, x) for cell, rows in of_cell.items()}.items(), "q")

    def tiles(batches):
        for batch in batches:
            cells, x, ids, numbers = batch.column("cell").to_numpy(), matrix(batch.column("v")), batch.column("id").to_numpy(), batch.column("row").to_numpy()
            found = [(int(cell), packed(rows[i : i + block], ids, numbers, x)) for cell in np.unique(cells)
                     for rows in [np.flatnonzero(cells == cell)] for i in range(0, len(rows), block)]
            if found:
                yield rows_of(found, "t")

    def rows_of(found, prefix: str) -> pa.RecordBatch:
        cells, parts = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*parts))],
                                          names=["cell", *(f"{prefix}_{n}" for n in ("ids", "rows", "x"))])

    def compare(batches):
        best: dict[tuple[int, int], list[tuple[float, int]]] = {}

        def told() -> pa.RecordBatch:
            flat = [(q, row, i, -s) for (row, q), found in best.items() for s, i in found]
            best.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*flat), (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "_query", key, "score"])

        for batch in batches:
            for r in batch.to_pylist():
                q_ids, q_rows, t_ids, t_rows = (np.frombuffer(r[n], np.int64) for n in ("q_ids", "q_rows", "t_ids", "t_rows"))
                q, t = (np.frombuffer(r[n]).reshape(len(i), -1) for n, i in (("q_x", q_ids), ("t_x", t_ids)))
                rough = unit(q) @ unit(t).T
                rough[q_rows[:, None] == t_rows] = -2
                least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(q), -2)
                norms = np.sqrt((t * t).sum(axis=1))
                for i, bound in enumerate(least):
                    held = best.setdefault((int(q_rows[i]), int(q_ids[i])), [])
                    if len(held) == k:
                        bound = max(bound, -held[-1][0])
                    near = np.flatnonzero((rough[i] >= bound - 1e-9) & (rough[i] > -2))
                    if len(near):
                        # Row by row, so that equal vectors get equal scores and ties can go by key.
                        exact = (t[near] * q[i]).sum(axis=1) / (np.sqrt((q[i] * q[i]).sum()) * norms[near])
                        best[int(q_rows[i]), int(q_ids[i])] = sorted([*held, *zip((-exact).tolist(), t_ids[near].tolist())])[:k]
            if len(best) > 100_000:
                yield told()
        if any(best.values()):
            yield told()

    columns = lambda p: f"cell int, {p}_ids binary, {p}_rows binary, {p}_x binary"
    asked = index.where("is_query").mapInArrow(visits, columns("q"))
    # Rows of a cell are dealt by cell and a hash of the row, so that a crowded cell is many tiles in many tasks.
    parts = F.create_map(*[F.lit(x) for c, n in enumerate(sizes.tolist()) if n for x in (c, -(-n // block))])
    dealt = index.repartition("cell", F.pmod(F.xxhash64("row"), parts[F.col("cell")])).sortWithinPartitions("cell")
    pairs = asked.join(dealt.select("id", "v", "row", "cell").mapInArrow(tiles, columns("t")), "cell")
    ranked = pairs.mapInArrow(compare, schema).withColumn("rank", F.row_number().over(W.partitionBy("_query").orderBy(F.desc("score"), key)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", key, "score")
