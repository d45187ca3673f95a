import pytest

from procurelake.plans import health
from tests.conftest import data_dir, duck_rows


def test_health_for_a_day_with_logs(spark, tmp_path):
    root = data_dir("sf0.1")
    rows = health.run_health(spark.read.parquet(f"{root}/app_sources.parquet"),
                             spark.read.parquet(f"{root}/run_log_lines.parquet"),
                             spark.read.parquet(f"{root}/notice_inbox.parquet"), day="2024-03-03").collect()
    active = duck_rows(root, "SELECT count(*) FROM app_sources WHERE status IN (1,2,4,13,15,16,17) "
                             "AND internal_code IS NOT NULL")[0][0]
    assert len(rows) == active
    for r in rows:
        assert r.total == r.spn + r.rei + r.ca + r.pp + r.prj + r.other
        assert r.json_files == sorted(r.json_files)
