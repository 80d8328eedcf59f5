"""Planning reports against SQL statements; the distinct-style estimate against the exact count."""

import pytest

from sqlcheck import assert_same
from karatflow.plans import reports

CASES = [
    ("delivery_schedule", reports.delivery_schedule, reports.DELIVERY_SCHEDULE_SQL),
    ("top_styles_by_month", reports.top_styles_by_month, reports.TOP_STYLES_BY_MONTH_SQL),
    ("material_requirements", reports.material_requirements, reports.MATERIAL_REQUIREMENTS_SQL),
    ("metal_grade_summary", reports.metal_grade_summary, reports.METAL_GRADE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, job, sql):
    assert_same(job(spark, folder), duck, sql)


def test_approx_distinct_styles_within_five_percent(spark, folder, duck):
    est = {(r.month, r.metal): (r.styles_est, r.work_orders) for r in reports.approx_distinct_styles(spark, folder).collect()}
    exact = duck.execute(reports.APPROX_DISTINCT_STYLES_EXACT_SQL).fetchall()
    assert len(est) == len(exact)
    for month, metal, styles, orders in exact:
        got, n = est[(month, metal)]
        assert n == orders
        assert abs(got - styles) <= 0.05 * styles
