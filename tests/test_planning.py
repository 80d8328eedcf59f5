"""Corrections, casting lots, forecasts and style families against SQL statements or the laws of their results."""

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from karatflow.operators.casting import casting_lots
from karatflow.plans import corrections, orders, planning
from karatflow.sources import store, tables
from made_books import write_tables
from sqlcheck import assert_same


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_apply_style_repairs(spark, folder, duck, tmp_path):
    found = corrections.apply_style_repairs(spark, folder, str(tmp_path / "books"))
    assert_same(found, duck, corrections.APPLY_STYLE_REPAIRS_SQL)
    assert found.count() > 0 and found.where("error = 'Design number is wrong'").count() == 0
    stored = store.read_groups(spark, str(tmp_path / "books"))
    assert stored.count() == orders.explode_sets(spark, folder).count() and stored.where("new_code = ext_item_id").count() == found.count()
    several = {r.ext_item_id for r in corrections.ambiguous_style_codes(spark, folder).collect()}
    assert not several & {r.old_code for r in found.collect()}


def test_recheck_after_master_update(spark, folder, duck):
    assert_same(corrections.recheck_after_master_update(spark, folder), duck, corrections.RECHECK_AFTER_MASTER_UPDATE_SQL)


def check_lots(rows, most):
    lots = defaultdict(lambda: defaultdict(list))
    for r in rows:
        lots[r.metal, r.tone][r.lot].append(r)
    late = lambda r: (r.production_date is None, r.production_date)
    for own in lots.values():
        assert sorted(own) == list(range(1, len(own) + 1))
        weight = {n: sum(r.grams for r in lot) for n, lot in own.items()}
        assert all(weight[n] <= most or len(lot) == 1 for n, lot in own.items())
        assert all(weight[n] + weight[n + 1] > most for n in range(1, len(own)))
        assert all(max(map(late, own[n])) <= min(map(late, own[n + 1])) for n in range(1, len(own)))


def test_casting_lots(spark, folder):
    rows = planning.plan_casting_lots(spark, folder).collect()
    check_lots(rows, 200)
    assert len(rows) + planning.uncastable_orders(spark, folder).count() == orders.flag_sets(spark, folder).count()


def test_lots_of_made_up_weights_over_many_tasks(spark):
    weights = [0, 1, 30, 99, 100, 101, 250]
    table = spark.sql(f"""
        select 1L batch_id, string(id) wo_srl, 'GA18' metal, if(id % 9 = 0, 'P', 'Y') tone, if(id % 7 = 0, null, date_add(date'2026-01-01', int(id % 40))) production_date,
               cast(array({','.join(map(str, weights))})[int(pmod(hash(id), {len(weights)}))] as decimal(18,4)) grams from range(500)""")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        rows = casting_lots(table, 100).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(rows) == 500
    check_lots(rows, Decimal(100))


def test_forecasts_are_near_what_came(spark, folder):
    rows = planning.forecast_orders(spark, folder).collect()
    assert len(rows) == 3 * len({r.metal for r in rows}) and all(r.forecast >= 0 for r in rows)
    total = sum(r.actual for r in rows)
    assert total > 0 and sum(abs(r.forecast - r.actual) for r in rows) < total
    early = planning.forecast_orders(spark, folder, from_month="2000-01-01")
    assert early.count() == 0


def test_style_families(spark, small):
    read = lambda name: tables.read_table(spark, small, name).collect()
    code = lambda text: (text or "").strip().lower() or None
    base = {r.style_id: r.style_code for r in read("base_styles")}
    pairs = [(r.sku_no, r.style_code) for r in read("style_master")] + [(r.retail_design_code, r.maker_design_code) for r in read("design_xref")]
    pairs += [(r.style_code, base.get(r.reference_id)) for r in read("party_styles")] + [(None, c) for c in base.values()]
    family = {}
    for a, b in ((code(a), code(b)) for a, b in pairs):
        own = sorted({*(family.get(a, {a})), *(family.get(b, {b}))} - {None}) if a and b else None
        for c in own or ():
            family[c] = own
        for c in (a, b):
            family.setdefault(c, [c])
    counts = Counter()
    for r in orders.enrich.explode_sets(orders.work_orders(spark, small)).collect():
        counts[code(r.ext_item_id) or (code(r.item_id) if r.merged_set == 0 else None)] += 1
    want = {(c, own[0], counts[c], sum(counts[x] for x in own)) for c, own in family.items() if c}
    got = [tuple(r) for r in planning.demand_by_style_family(spark, small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_empty_tables(spark):
    folder = write_tables(spark)
    for job in (corrections.apply_style_repairs, corrections.recheck_after_master_update, planning.plan_casting_lots, planning.forecast_orders,
                planning.demand_by_style_family):
        assert job(spark, folder).count() == 0
