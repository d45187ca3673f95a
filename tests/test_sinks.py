"""Sinks that must be idempotent: reruns leave the tables as they were."""

from procurelake.plans import health, reports
from tests.conftest import data_dir


def test_cross_check_append_is_idempotent(spark, tmp_path):
    root = data_dir("odd")
    rows = reports.load_cross_check_job(spark, root)
    target = str(tmp_path / "cross_check")
    reports.append_cross_check(rows, target)
    first = spark.read.parquet(target).count()
    reports.append_cross_check(rows, target)
    assert spark.read.parquet(target).count() == first == rows.count()


def test_run_summary_replaces_its_day(spark, tmp_path):
    root = data_dir("sf0.1")
    target = str(tmp_path / "summary")
    day1 = health.run_health_job(spark, root)
    health.replace_run_summary(day1, target)
    health.replace_run_summary(day1, target)
    other = health.run_health(spark.read.parquet(root + "/app_sources.parquet"),
                              spark.read.parquet(root + "/run_log_lines.parquet"),
                              spark.read.parquet(root + "/notice_inbox.parquet"), day="2024-02-03")
    health.replace_run_summary(other, target)
    table = spark.read.parquet(target)
    assert table.count() == day1.count() + other.count()
    assert table.filter("cross_check_status = 'to_be_checked'").count() == table.count()
