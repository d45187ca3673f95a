"""Market queries against SQL over all pairs and a plain union of numbers."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from procurelake.plans import market
from tests.conftest import assert_same, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(market.cpv_market_job, market.CPV_MARKET_SQL), (market.supplier_call_matches_job, market.SUPPLIER_CALL_MATCHES_SQL)],
                         ids=["cpv_market", "supplier_call_matches"])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck_rows(root, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_procurements_equal_a_plain_union(spark, folder):
    root = data_dir(folder)
    rows = spark.read.parquet(f"{root}/tender.parquet").collect()
    parent = {r.posting_id: r.posting_id for r in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for r in rows:
        for number in (r.notice_no, r.related_tender_id):
            if r.script_name is not None and number and number.strip(" "):
                key = (r.script_name.split("_")[:2], number.strip(" "))
                a, b = top(r.posting_id), top(seen.setdefault(str(key), r.posting_id))
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for r in rows:
        groups[top(r.posting_id)].append(r)
    want = {}
    for first, group in groups.items():
        dated = [r for r in group if r.notice_type in (4, 5, 6, 8, 16) and r.notice_deadline]
        last = max(dated, key=lambda r: (r.update_date or dt.datetime.min, r.posting_id)).notice_deadline if dated else None
        status = ("awarded" if any(r.notice_type == 7 for r in group) else "cancelled" if any(r.tender_is_canceled for r in group)
                  else "unknown" if last is None else "open" if last >= dt.datetime(2024, 7, 1) else "closed")
        want[first] = (sorted(r.posting_id for r in group), min((r.publish_date for r in group if r.publish_date), default=None), last, status)
    found = market.procurement_status_job(spark, root).collect()
    assert {r.procurement_id: (r.posting_ids, r.first_publish, r.deadline, r.status) for r in found} == want
    assert any(len(v[0]) > 2 for v in want.values())
    total = duck_rows(root, market.CPV_MARKET_SQL.split("first AS")[0].rstrip(", \n") + " SELECT sum(share) FROM shares JOIN tender USING (posting_id)")[0][0]
    assert sum(r.awarded or 0 for r in found) == pytest.approx(total)


def test_suppliers_get_calls_like_notices_of_many_groups(spark, tmp_path):
    # Made-up notices with up to six CPV groups, in few countries or none.
    rng = random.Random(5)
    notices = [{"posting_id": i, "performance_country": rng.choice(["FR", "DE", "PL", "IT", None]), "notice_type": 7 if i % 3 else 4, "is_published": True,
                "completed_steps": None, "notice_deadline": dt.datetime(2024, 7, rng.randint(1, 28))} for i in range(600)]
    codes = [{"posting_id": i, "pos": k, "cpv_code": f"{rng.randint(100, 129)}00000"} for i in range(600) for k in range(rng.choice([1, 1, 2, 6]))]
    awards = [{"posting_id": r["posting_id"], "lot_id": None, "winner_group_name": None, "grossawardvaluelc": 1.0,
               "bidder_name": f"Maker {int(rng.random() ** 3 * 80)}"} for r in notices if r["notice_type"] == 7]
    text = [("lot_id", pa.string()), ("winner_group_name", pa.string()), ("completed_steps", pa.string())]
    for name, rows in {"tender": notices, "notice_cpv_mapping": codes, "award_details": awards}.items():
        table = pa.Table.from_pylist(rows)
        for column, kind in text:
            if column in table.column_names:
                table = table.set_column(table.column_names.index(column), column, table[column].cast(kind))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert_same(market.supplier_call_matches_job(spark, str(tmp_path)), duck_rows(str(tmp_path), market.SUPPLIER_CALL_MATCHES_SQL))


def test_suppliers_of_one_group_are_compared_in_many_tasks(spark):
    wins = spark.range(200).select(F.col("id").cast("string").alias("supplier"), F.lit("450").alias("group"), F.array().cast("array<string>").alias("earlier"))
    calls = spark.range(50).select(F.col("id").alias("class"), F.lit("450").alias("group"), F.array().cast("array<string>").alias("earlier"))
    tasks = market._alike(wins, calls, ["group"]).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200 * 50 and len(tasks) > 3
