"""Roll-up jobs against their SQL statements, and hand-built edge cases."""

from decimal import Decimal

from pyspark.sql import Row

from sqlcheck import assert_same
from karatflow.operators import rollup as ops
from karatflow.plans import rollup
from karatflow.sources.tables import SCHEMAS


def test_roll_up_work_orders(spark, folder, duck):
    assert_same(rollup.roll_up_work_orders(spark, folder), duck, rollup.ROLL_UP_WORK_ORDERS_SQL)


def test_trim_footer(spark, folder, duck):
    assert_same(rollup.trim_footer(spark, folder), duck, rollup.TRIM_FOOTER_SQL)


def test_stone_totals(spark, folder, duck):
    assert_same(rollup.stone_totals(spark, folder), duck, rollup.STONE_TOTALS_SQL)


def test_first_line_per_order(spark, folder, duck):
    assert_same(rollup.first_line_per_order(spark, folder), duck, rollup.FIRST_LINE_PER_ORDER_SQL)


def test_attach_stone_totals(spark, folder, duck):
    assert_same(rollup.attach_stone_totals(spark, folder), duck, rollup.ATTACH_STONE_TOTALS_SQL)


def test_drop_missing_items(spark, folder, duck):
    assert_same(rollup.drop_missing_items(spark, folder), duck, rollup.DROP_MISSING_ITEMS_SQL)


def test_order_book_summary(spark, folder, duck):
    assert_same(rollup.order_book_summary(spark, folder), duck, rollup.ORDER_BOOK_SUMMARY_SQL)


def test_repeated_positions(spark, folder, duck):
    assert_same(rollup.repeated_positions(spark, folder), duck, rollup.REPEATED_POSITIONS_SQL)


def test_upsert_work_orders(spark, folder, duck):
    assert_same(rollup.upsert_work_orders(spark, folder), duck, rollup.UPSERT_WORK_ORDERS_SQL)


def _line(row_no, wo, item="80000000001A600RBC", stone=None, wt=None, pcs=None, file_no=1, batch=1):
    base = {c: None for c in SCHEMAS["order_lines"].fieldNames()}
    base.update(batch_id=batch, file_no=file_no, row_no=row_no, wo_srl=wo, item_id=item,
                item_id_stone=stone, qty_1=wt, pds_cw_qty=pcs)
    return Row(**base)


def test_hand_built_rollup(spark):
    rows = [
        _line(1, "1"), _line(2, "1", stone="DRD-IGI", wt="0.10", pcs="2"),
        _line(3, "1", stone="DRD-IGI", wt=" 0.15 ", pcs="3"), _line(4, "1", stone="CZ", wt="9", pcs="9"),
        _line(4, "1", stone="CZ", wt="9", pcs="9"),  # a copy of position 4 counts once
        _line(5, "1", stone="DRD-IGI", wt="NA", pcs="-"),
        _line(6, "2", item=None), _line(7, "2"),  # first line without a code drops the order
        _line(8, None, stone="DRD-IGI", wt="1", pcs="1"),  # null key: totals are 0
        _line(9, "x"), _line(10, "x"), _line(11, "x"), _line(12, "x"),  # footer
    ]
    df = spark.createDataFrame(rows, SCHEMAS["order_lines"])
    out = {r["wo_srl"]: r for r in ops.roll_up_work_orders(df).collect()}
    assert set(out) == {"1", None}
    assert out["1"]["dia_wt"] == Decimal("0.2500") and out["1"]["diamond_pieces"] == Decimal("5.0000")
    assert out[None]["dia_wt"] == Decimal("0.0000")
    missing = ops.drop_missing_items(ops.trim_footer(df)).collect()
    assert [(r["wo_srl"], r["later_code"]) for r in missing] == [("2", True)]


def test_every_weight_that_a_total_can_hold_is_summed(spark):
    # Made-up weights: large ones, one that no total can hold, and text.
    weights = {"1": ["5000000000", "0.25"], "2": ["1000000000"], "3": ["99999999999999.9999"], "4": ["100000000000000", "2"], "5": ["1e3x"]}
    rows = [_line(n * 10 + i, wo, stone="DRD-IGI", wt=wt, pcs=wt) for n, (wo, own) in enumerate(weights.items()) for i, wt in enumerate(own)]
    df = spark.createDataFrame(rows + [_line(n, "x") for n in range(90, 94)], SCHEMAS["order_lines"])
    want = {"1": "5000000000.2500", "2": "1000000000.0000", "3": "99999999999999.9999", "4": "2.0000", "5": "0.0000"}
    for found in (ops.roll_up_work_orders(df), ops.stone_totals(ops.trim_footer(df))):
        assert {r.wo_srl: (str(r.dia_wt), str(r.diamond_pieces)) for r in found.collect()} == {k: (v, v) for k, v in want.items()}


def test_upsert_replaces_only_touched_books(spark, folder):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from karatflow.sources import store

    path = os.path.join(tempfile.mkdtemp(prefix="kf-upsert-"), "work_orders")
    everything = rollup.upsert_work_orders(spark, folder, since="1970-01-01 00:00:00", store=path)
    total = everything.count()
    rows = rollup.upsert_work_orders(spark, folder, store=path)
    touched = rows.select("batch_id").distinct().count()
    stored = store.read_groups(spark, path)
    assert stored.count() == total
    again = rollup.upsert_work_orders(spark, folder, store=path)
    assert store.read_groups(spark, path).count() == total and again.count() == rows.count()
    assert touched > 0
    assert store.read_groups(spark, path).filter(F.col("dia_wt").isNull()).count() == 0


def test_late_file_changes(spark, folder, duck):
    changes = rollup.late_file_changes(spark, folder)
    assert_same(changes, duck, rollup.LATE_FILE_CHANGES_SQL)
    assert changes.count() > 0


def test_copies_count_once_and_keep_their_first_arrival(spark):
    # Made-up lines: book 1 was loaded twice, book 2 once.
    rows = [(1, 1, n, f"2025-01-0{d} 00:00:00", f"A{n}") for n in (1, 2) for d in (2, 1)] + [(2, 1, 1, "2025-01-03 00:00:00", None)]
    lines = spark.createDataFrame(rows, "batch_id long, file_no int, row_no long, received_at string, item_id string")
    want = [(1, 1, 1, "2025-01-01 00:00:00", "A1"), (1, 1, 2, "2025-01-01 00:00:00", "A2"), rows[-1]]
    assert sorted(map(tuple, ops.distinct_lines(lines).collect())) == want
    assert sorted(map(tuple, ops.distinct_positions(lines).collect())) == want
