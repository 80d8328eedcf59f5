"""Work-order roll-up: order lines to one row per work order.

An order book (``batch_id``) is a set of lines at positions ``(file_no, row_no)``.
Files loaded twice repeat positions with identical rows; they count once.  The
last four positions of a book are its footer.  A work order is the lines of a
book sharing ``wo_srl`` (all null-``wo_srl`` lines form one more work order);
it keeps its first line by position and the totals of its certified diamond
lines.

Plan shape: whole lines move only with their work orders.  Which books repeat
positions and where each book's footer starts are found from positions alone and
stored as small tables, which Spark sends to the lines.  The footer
is a top-4 per book computed with a ranking window whose limit Spark applies
before the shuffle, so only four positions per book and task move.  The work-order
aggregate groups by ``(batch_id, wo_srl)`` with partial aggregation, so a huge
work order or the null-key order of a big book never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from karatflow.profile import DEFAULT, Profile
from karatflow.sources.store import materialize

POSITION = ("batch_id", "file_no", "row_no")
ORDER_KEY = ("batch_id", "wo_srl")
WEIGHT = "decimal(18,4)"
# Wide enough to read any typed weight exactly before the sum is rounded.
READ_WEIGHT = "decimal(30,10)"
MOST_READ = 10 ** 14  # the first number that WEIGHT cannot hold


def distinct_positions(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per position; repeated rows at a position are copies and count once.

    Copies are equal in every column, so a hash aggregate keyed on the needed
    columns removes them; a copy received later keeps the earliest ``received_at``.
    """
    cols = list(columns or lines.columns)
    for p in POSITION:
        if p not in cols:
            cols.insert(0, p)
    if "received_at" in cols:
        keys = [c for c in cols if c != "received_at"]
        return lines.groupBy(*keys).agg(F.min("received_at").alias("received_at")).select(*cols)
    return lines.select(*cols).distinct()


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The same rows as :func:`distinct_positions`, for many columns: only lines of books with copies are moved."""
    copied = materialize(lines.groupBy(*POSITION).count().where("count > 1").select("batch_id").distinct(), "books_with_copies")
    again = distinct_positions(lines.join(copied, "batch_id", "left_semi"), columns)
    return lines.join(copied, "batch_id", "left_anti").select(*again.columns).union(again)


def footer_positions(lines: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """The last ``footer_rows`` positions of each book, rank 1 being the last."""
    last_first = Window.partitionBy("batch_id").orderBy(F.col("file_no").desc(), F.col("row_no").desc())
    return (lines.select(*POSITION).withColumn("rank", F.dense_rank().over(last_first))
            .filter(F.col("rank") <= profile.footer_rows).distinct())


def trim_footer(lines: DataFrame, profile: Profile = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """Distinct positions of each book without its footer, keeping ``columns``."""
    place = F.struct("file_no", "row_no")
    footers = materialize(footer_positions(lines, profile).groupBy("batch_id").agg(F.min(place).alias("_footer")), "footers")
    kept = distinct_lines(lines, columns).join(footers, "batch_id", "left")
    return kept.filter(F.coalesce(place < F.col("_footer"), F.lit(True))).drop("_footer")


def read_weight(text: Column) -> Column:
    """A typed weight or count as a decimal; unreadable text (NA, '-', '0.12.5', '') is null.

    So are numbers that a total's type cannot hold.
    """
    from karatflow.functions.karat import strip_space

    read = strip_space(text).try_cast(READ_WEIGHT)
    return F.when(F.abs(read) < F.lit(MOST_READ), read)


def _round4(total: Column) -> Column:
    return F.bround(total, 4).try_cast(WEIGHT)


def is_stone_line(item_id_stone: Column, profile: Profile = DEFAULT) -> Column:
    return F.coalesce(item_id_stone == profile.certified_stone, F.lit(False))


def stone_totals(trimmed: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Certified diamond weight and pieces per work order, from footer-trimmed lines."""
    stones = trimmed.filter(is_stone_line(F.col("item_id_stone"), profile) & F.col("wo_srl").isNotNull())
    return stones.groupBy(*ORDER_KEY).agg(
        F.count("*").alias("stone_lines"),
        _round4(F.coalesce(F.sum(read_weight(F.col("qty_1"))), F.lit(0))).alias("dia_wt"),
        _round4(F.coalesce(F.sum(read_weight(F.col("pds_cw_qty"))), F.lit(0))).alias("diamond_pieces"),
    )


def _first_line(columns: list[str]) -> Column:
    row = F.struct(*[F.col(c) for c in columns])
    return F.min_by(row, F.struct("file_no", "row_no")).alias("_first")


def work_order_lines(trimmed: DataFrame, first_columns: list[str], profile: Profile = DEFAULT) -> DataFrame:
    """One row per work order: its first line's ``first_columns``, line count and stone totals.

    Stone totals are summed in the same aggregate as the first line, so the
    roll-up needs a single shuffle on the work-order key.
    """
    stone = is_stone_line(F.col("item_id_stone"), profile)
    cols = ["file_no", "row_no"] + [c for c in first_columns if c not in ("file_no", "row_no")]
    agg = trimmed.groupBy(*ORDER_KEY).agg(
        _first_line(cols),
        F.count("*").alias("lines"),
        F.sum(F.when(stone, read_weight(F.col("qty_1")))).alias("_wt"),
        F.sum(F.when(stone, read_weight(F.col("pds_cw_qty")))).alias("_pcs"),
    )
    zero_if_null_key = F.col("wo_srl").isNull()
    return agg.select(
        *ORDER_KEY,
        *[F.col("_first." + c).alias(c) for c in cols],
        "lines",
        F.when(zero_if_null_key, F.lit(0).cast(WEIGHT))
        .otherwise(_round4(F.coalesce(F.col("_wt"), F.lit(0)))).alias("dia_wt"),
        F.when(zero_if_null_key, F.lit(0).cast(WEIGHT))
        .otherwise(_round4(F.coalesce(F.col("_pcs"), F.lit(0)))).alias("diamond_pieces"),
    )


def first_line_per_order(trimmed: DataFrame) -> DataFrame:
    """The first whole line of each work order, with the order's line count."""
    first = trimmed.groupBy(*ORDER_KEY).agg(
        _first_line(["file_no", "row_no", "item_id", "ext_item_id"]), F.count("*").alias("lines"))
    return first.select(*ORDER_KEY, "_first.*", "lines")


ROLLUP_COLUMNS = ["item_id", "ext_item_id", "article_code", "sub_product_code"]


def roll_up_work_orders(lines: DataFrame, first_columns: list[str] | None = None,
                        profile: Profile = DEFAULT) -> DataFrame:
    """Work orders of order lines: footer trimmed, totals attached, no null item code.

    ``first_columns`` are the first line's columns carried to the work order;
    by default the item, style, article and sub-product codes.
    """
    cols = list(first_columns or ROLLUP_COLUMNS)
    if "item_id" not in cols:
        cols.append("item_id")
    needed = ["wo_srl", "item_id_stone", "qty_1", "pds_cw_qty"] + [c for c in cols if c not in POSITION]
    orders = work_order_lines(trim_footer(lines, profile, list(dict.fromkeys(needed))), cols, profile)
    return orders.filter(F.col("item_id").isNotNull()).drop("lines")


def drop_missing_items(trimmed: DataFrame) -> DataFrame:
    """Work orders whose first line has no item code, and whether a later line had one."""
    agg = trimmed.groupBy(*ORDER_KEY).agg(
        _first_line(["file_no", "row_no", "item_id"]),
        F.max(F.col("item_id").isNotNull()).alias("any_code"),
    )
    return (agg.filter(F.col("_first.item_id").isNull())
            .select(*ORDER_KEY, F.col("_first.file_no").alias("file_no"),
                    F.col("_first.row_no").alias("row_no"), F.col("any_code").alias("later_code")))
