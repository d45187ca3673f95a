"""One rule set over store tables and over notice documents."""

import json

import pytest
from procurelake.plans import audit, exports
from tests.conftest import assert_same, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_child_rows_match_sql(spark, folder):
    root = data_dir(folder)
    assert_same(audit.audit_child_rows_job(spark, root), duck_rows(root, audit.AUDIT_CHILD_ROWS_SQL))


def test_failing_rows_are_kept_once(spark, tmp_path):
    root, folder = data_dir("odd"), str(tmp_path / "failures")
    failures = audit.failing_rows(audit.read_children(spark, root))
    audit.write_failing_rows(failures, folder)
    audit.write_failing_rows(failures, folder)
    kept = spark.read.parquet(folder)
    summary = {}
    for row in audit.audit_child_rows_job(spark, root).collect():
        summary[row.rule] = summary.get(row.rule, 0) + row.n_failed
    assert {r.rule: r["count"] for r in kept.groupBy("rule").count().collect()} == {k: n for k, n in summary.items() if n}


def test_exported_documents_fail_where_the_store_does(spark):
    """Whole-record exports hold the store's child rows, so the rules find the same failures in both."""
    root = data_dir("sf0.01")
    documents = exports.full_export_job(spark, root)
    rules = [r for r in audit.CHILD_RULES if r.path in ("customer_details", "cpvs", "attachments", "lot_details")]
    found = audit.check_documents(documents, rules).distinct().groupBy("rule").count()
    children = {p: t.join(documents.select("posting_id"), "posting_id", "left_semi") for p, t in audit.read_children(spark, root).items()}
    stored = audit.failing_rows(children, rules).groupBy("rule").count()
    want = {r.rule: r["count"] for r in stored.collect()}
    assert {r.rule: r["count"] for r in found.collect()} == want and len(want) > 3
