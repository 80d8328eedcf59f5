"""Dividing a table into shards of nearly equal bytes by sampled splitters.

Keys are sampled with a chance in proportion to their rows' sizes, and quantiles of the sample split the key
space into many ranges of about equal bytes.  Ranges that still hold too many rows, because one key repeats,
are subdivided by a hash of the row.  Exact totals of the ranges then give every row its place in the whole
order, and equal stretches of that order are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from karatflow.sources.store import materialize

SAMPLED_PER_RANGE = 16
MOST_RANGES = 20_000  # the sample never takes more than a few megabytes


def splitters(rows: DataFrame, ranges: int, whole: int) -> list[int]:
    """Upper bounds (exclusive) of all but the last range, from a sample weighted by size.

    Each row draws an exponential waiting time at a rate of its size.  Those that wait less than a limit are the
    sample; the limit follows from ``whole``, the sum of all sizes, so each task sends its share of the sample alone.
    """
    chance = (F.pmod(F.xxhash64("_row", "_key"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    sample = rows.where(-F.log(chance) / F.col("_size") < ranges * SAMPLED_PER_RANGE / whole).select("_key").collect()
    keys = sorted(r["_key"] for r in sample)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def range_of(key: str, bounds: list[int], block: int = 128) -> Column:
    """How many bounds are at or below the key, looked up by blocks of bounds."""
    if not bounds:
        return F.lit(0)
    longs = lambda values: "array(" + ",".join(f"{v}L" if v > -(1 << 63) else "bigint(-9223372036854775808)" for v in values) + ")"
    blocks = [bounds[i : i + block] for i in range(0, len(bounds), block)]
    first = f"size(filter({longs([b[0] for b in blocks])}, b -> b <= {key}))"
    within = f"size(filter(element_at(array({','.join(map(longs, blocks))}), {first}), b -> b <= {key}))"
    return F.expr(f"if({first} = 0, 0, ({first} - 1) * {block} + {within})")


def assign_shards(docs: DataFrame, shards: int, key: Column, size: Column, rows_per_range: int = 250_000) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to every row.

    Shards hold nearly equal sums of ``size``, which is at least 1 for every row.  Rows with equal keys lie next
    to each other, in one shard unless a boundary falls among them.  Repeated rows are placed one by one; an
    empty table gives an empty result; columns that are already named ``shard`` or ``slot`` are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    # Row numbers depend on how the input was read, so they are stored with the rows before anything uses them.
    rows = materialize(docs.select(*own, key.alias("_key"), size.alias("_size"), F.monotonically_increasing_id().alias("_row")), "sized")
    count, whole = rows.agg(F.count("*"), F.coalesce(F.sum("_size"), F.lit(1))).first()
    ranges = min(MOST_RANGES, max(4 * shards, -(-count // rows_per_range)))
    most = max(1, 2 * count // ranges)
    ranged = rows.withColumn("_range", range_of("_key", splitters(rows, ranges, whole)))
    full = ranged.groupBy("_range").agg(F.count("*").alias("n")).where(F.col("n") > most)
    parts = {r["_range"]: -(-r["n"] // most) for r in full.collect()}  # one entry per overfull range
    pieces = F.coalesce(F.create_map(*[F.lit(x) for p in parts.items() for x in p])[F.col("_range")], F.lit(1)) if parts else F.lit(1)
    ranged = ranged.withColumn("_part", F.pmod(F.xxhash64("_row"), pieces).cast("int"))

    earlier = W.orderBy("_range", "_part").rowsBetween(W.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", "_part").agg(F.sum("_size").alias("size"), F.count("*").alias("n"))
    offsets = totals.select("_range", "_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_size_before"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_rows_before"))
    inside = W.partitionBy("_range", "_part").orderBy("_key", "_row")
    placed = ranged.join(offsets, ["_range", "_part"]).select(
        *own,
        (F.col("_size_before") + F.sum("_size").over(inside.rowsBetween(W.unboundedPreceding, 0)) - F.col("_size") / 2).alias("_middle"),
        (F.col("_rows_before") + F.row_number().over(inside) - 1).alias("_place"))
    placed = materialize(placed.select(*own, "_place", F.least(F.lit(shards - 1), F.floor(F.col("_middle") * shards / whole)).cast("int").alias("shard")), "placed")
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))
    return placed.join(F.broadcast(starts), "shard").select(*own, "shard", (F.col("_place") - F.col("_start")).alias("slot"))


def document_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The shard and slot of every document; equal texts lie together, and a document's size is its UTF-8 bytes plus 8."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.xxhash64(text).alias("text_hash"))
    placed = assign_shards(sized, shards, F.col("text_hash"), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
