import pytest

from procurelake.plans import reports
from tests.conftest import assert_same, data_dir, duck_rows

CASES = [
    (reports.source_report_job, reports.SOURCE_REPORT_SQL),
    (reports.country_report_job, reports.COUNTRY_REPORT_SQL),
    (reports.published_total_job, reports.PUBLISHED_TOTAL_SQL),
    (reports.source_freshness_job, reports.SOURCE_FRESHNESS_SQL),
    (reports.crawl_latency_job, reports.CRAWL_LATENCY_SQL),
    (reports.coverage_report_job, reports.COVERAGE_REPORT_SQL),
    (reports.duplicate_notices_job, reports.DUPLICATE_NOTICES_SQL),
    (reports.missing_notices_job, reports.MISSING_NOTICES_SQL),
    (reports.sources_by_region_job, reports.SOURCES_BY_REGION_SQL),
    (reports.deadline_outlook_job, reports.DEADLINE_OUTLOOK_SQL),
    (reports.changed_notices_job, reports.CHANGED_NOTICES_SQL),
    (reports.changed_sources_job, reports.CHANGED_SOURCES_SQL),
    (reports.fill_type_defaults_job, reports.FILL_TYPE_DEFAULTS_SQL),
    (reports.source_volume_trend_job, reports.SOURCE_VOLUME_TREND_SQL),
    (reports.award_value_outliers_job, reports.AWARD_VALUE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck_rows(root, sql))


def test_budget_quantiles_rank_law(spark):
    root = data_dir("sf0.01")
    got = reports.budget_quantiles_job(spark, root).collect()
    values = {}
    for (s, v) in duck_rows(root, "SELECT script_name, est_amount FROM tender WHERE est_amount > 0"):
        values.setdefault(s, []).append(v)
    assert len(got) == len(values)
    for row in got:
        vals = values[row.script_name]
        assert row.n == len(vals)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert v in vals
            n = len(vals)
            assert sum(x <= v for x in vals) / n >= q - 0.01
            assert sum(x < v for x in vals) / n <= q + 0.01


def test_load_cross_check_ids_follow_content(spark):
    root = data_dir("odd")
    rows = reports.load_cross_check_job(spark, root).collect()
    by_id = {}
    for r in rows:
        key = tuple(r[f] for f in reports.CROSS_CHECK_FIELDS)
        assert by_id.setdefault(r.id, key) == key
    assert len(rows) == duck_rows(root, "SELECT count(*) FROM cross_check_rows")[0][0]
