"""Casting lots: runs of work orders of one metal and tone whose weight is limited."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatflow.session import ship_package
from karatflow.sources.store import materialize

ALLOY = ["metal", "tone"]


def lot_offsets(runs: list[tuple], most: int) -> list[tuple]:
    """What to add to the lot numbers of each run (metal, tone, part, lots, first lot's and last lot's weight).

    Runs of one metal and tone follow each other by part.  A run's first lot joins the lot before it where both fit.
    """
    out, alloy, lots, weight = [], None, 0, 0
    for *own, part, count, first, last in sorted(runs):
        if own != alloy:
            alloy, lots, weight = own, 0, 0
        joined = lots > 0 and weight + first <= most
        out.append((*own, part, lots - joined))
        weight = weight + first if joined and count == 1 else last
        lots += count - joined
    return out


def casting_lots(orders: DataFrame, max_grams: int = 200) -> DataFrame:
    """Number the ``lot`` of each order (``metal``, ``tone``, ``production_date``, ``grams``, ``batch_id``, ``wo_srl``).

    Orders of a metal and tone are taken by production date, unknown dates last.  A lot weighs at most ``max_grams``
    unless it is a single order, and two lots in a row never fit into one.  Orders are dealt to tasks by range, so a
    common metal is many tasks; each fills its own lots, and only the lots at their limits are then joined.
    """
    spark, most = orders.sparkSession, max_grams * 10_000
    ship_package(spark)
    schema = orders.schema.simpleString()[len("struct<") : -1]

    def fill(batches):
        part, alloy, lot, weight = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            found = []
            for *own, grams in zip(*(batch.column(c).to_pylist() for c in (*ALLOY, "grams"))):
                grams = int(grams * 10_000)
                if own != alloy:
                    alloy, lot, weight = own, 1, grams
                elif weight + grams <= most:
                    weight += grams
                else:
                    lot, weight = lot + 1, grams
                found.append(lot)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(batch), pa.int32()), pa.array(found, pa.int64())],
                                             names=[*batch.schema.names, "part", "own_lot"])

    order = [*ALLOY, F.asc_nulls_last("production_date"), "batch_id", "wo_srl"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filled = materialize(orders.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(fill, f"{schema}, part int, own_lot bigint"), "filled_lots")
    weights = filled.groupBy(*ALLOY, "part", "own_lot").agg((F.sum("grams") * 10_000).cast("bigint").alias("w"))
    runs = weights.groupBy(*ALLOY, "part").agg(F.max("own_lot"), F.min_by("w", "own_lot"), F.max_by("w", "own_lot"))
    # At most one row for each task and each metal and tone.
    offsets = spark.createDataFrame(lot_offsets([tuple(r) for r in runs.collect()], most), "metal string, tone string, part int, before bigint")
    return filled.join(F.broadcast(offsets), [*ALLOY, "part"]).withColumn("lot", F.col("own_lot") + F.col("before")).drop("part", "own_lot", "before")
