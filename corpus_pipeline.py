"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: weak documents go, one document of each group of near-duplicates
stays, repeated passages and secrets are cut out, and what is left is packed.  Stages are written as Parquet
in the session's shared checkpoint folder, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from karatflow.llm import near_duplicates, packing, passages, quality_rules, secret_scan
from karatflow.llm.jobs import table, tokenizer_file
from karatflow.session import ship_package
from karatflow.sources import store


_left: list[str] = []


def stage(step: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first removes what the stage before it had stored on the way to its result.

    That result is written by then, as ``docs`` is read from it.
    """

    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        ship_package(spark)
        store.remove_intermediates(spark, _left)
        before = store.intermediates()
        result = step(docs)
        _left[:] = [path for path in store.intermediates() if path not in before]
        return result

    return run_stage


def pack(docs: DataFrame) -> DataFrame:
    return packing.packed_pieces(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", stage(quality_rules.keep_good)),
    ("near-duplicates", stage(near_duplicates.keep_one_of_each)),
    ("repeated passages", stage(passages.remove_repeated_passages)),
    ("secrets", stage(secret_scan.mask_secrets)),
    ("packing", stage(pack)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces.

    Null and empty texts fail the quality rules, and an empty table gives no pieces.  Columns that documents have
    beyond their text are kept up to the last stage.  Only the last result is left in the checkpoint folder.
    """
    docs, stored = table(spark, folder, "documents"), []
    for name, apply in STAGES:
        docs = store.materialize(apply(spark, docs, folder), name.replace(" ", "-"))
        store.remove_intermediates(spark, stored)
        stored = store.intermediates()[-1:]
    store.remove_intermediates(spark, _left)
    return docs
