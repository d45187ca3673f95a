import datetime as dt

import pytest

from procurelake.plans import listings
from procurelake.sources.crosswalks import load_crosswalks
from tests.conftest import assert_same, data_dir, duck_rows

CASES = [
    (listings.derive_links_job, listings.DERIVE_LINKS_SQL),
    (listings.extract_cpv_codes_job, listings.EXTRACT_CPV_CODES_SQL),
    (listings.cap_per_source_job, listings.CAP_PER_SOURCE_SQL),
    (listings.drop_seen_notices_job, listings.DROP_SEEN_NOTICES_SQL),
    (listings.map_categories_job, listings.MAP_CATEGORIES_SQL),
    (listings.parse_quantities_job, listings.PARSE_QUANTITIES_SQL),
    (listings.classify_notices_job, listings.CLASSIFY_NOTICES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck_rows(root, sql))


def _rows(spark, rows):
    cols = ["script_name", "crawled_at", "position", "notice_no", "title_text", "publish_text", "deadline_text",
            "amount_text", "quantity_text", "status_text", "cpv_text", "criteria_text", "lot_text",
            "contact_text"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ("script_name string, crawled_at timestamp_ntz, position bigint, notice_no string, title_text string, "
              "publish_text string, deadline_text string, amount_text string, quantity_text string, "
              "status_text string, cpv_text string, criteria_text string, lot_text string, contact_text string")
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def crosswalk_table(spark):
    return load_crosswalks(spark.read.parquet(data_dir("sf0.01") + "/crosswalks.parquet"))


def _source_with(spark, file_name, value):
    table = spark.read.parquet(data_dir("sf0.01") + "/crosswalks.parquet")
    row = table.filter(f"file_name = '{file_name}' AND trim(value) = '{value}'").orderBy("line_no").first()
    return row.key.strip()


def test_dates_by_declared_format(spark, crosswalk_table):
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    day_first = _source_with(spark, "date_formats.csv", "d/M/y")
    month_first = _source_with(spark, "date_formats.csv", "M/d/y")
    french = _source_with(spark, "date_formats.csv", "local:fr")
    df = _rows(spark, [
        {"script_name": day_first, "crawled_at": t0, "position": 1, "publish_text": "5/3/2024",
         "deadline_text": "31/02/2024"},
        {"script_name": day_first, "crawled_at": t0, "position": 2, "publish_text": "Published: 05/03/2024 07:30 PM",
         "deadline_text": "12 days"},
        {"script_name": month_first, "crawled_at": t0, "position": 3, "publish_text": "3/5/2024 12:15 AM",
         "deadline_text": "N/A"},
        {"script_name": french, "crawled_at": t0, "position": 4, "publish_text": "1er mars 2024",
         "deadline_text": None},
    ])
    got = {r.position: r for r in listings.impute_dates(listings.parse_dates(df, crosswalk_table)).collect()}
    assert got[1].publish_date == dt.datetime(2024, 3, 5) and got[1].deadline_reason == "invalid_date"
    assert got[2].publish_date == dt.datetime(2024, 3, 5, 19, 30)
    assert got[2].notice_deadline == dt.datetime(2024, 3, 17, 19, 30) and got[2].is_deadline_assumed
    assert got[3].publish_date == dt.datetime(2024, 3, 5, 0, 15) and got[3].deadline_reason == "no_date"
    assert got[4].publish_date == dt.datetime(2024, 3, 1) and got[4].deadline_reason == "missing"


def test_amounts_units_and_budgets(spark, crosswalk_table):
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    comma = _source_with(spark, "amount_locales.csv", "comma")
    dot = _source_with(spark, "amount_locales.csv", "dot")
    df = _rows(spark, [
        {"script_name": comma, "crawled_at": t0, "position": 1, "amount_text": "1.234,56 EUR"},
        {"script_name": dot, "crawled_at": t0, "position": 2, "amount_text": "2.5 lakhs"},
        {"script_name": dot, "crawled_at": t0, "position": 3, "amount_text": "INR 1.5 Crores (excl. VAT)"},
        {"script_name": dot, "crawled_at": t0, "position": 4, "amount_text": "450万元"},
        {"script_name": dot, "crawled_at": t0, "position": 5, "amount_text": "Not disclosed"},
        {"script_name": dot, "crawled_at": t0, "position": 6, "amount_text": "R$ 10"},
    ])
    scaled = listings.scale_amounts(listings.parse_amounts(df, crosswalk_table), crosswalk_table)
    got = {r.position: r for r in listings.assign_budgets(scaled, crosswalk_table).collect()}
    assert got[1].est_amount == pytest.approx(1234.56)
    assert got[2].est_amount == pytest.approx(250000)
    assert got[3].est_amount == pytest.approx(15000000) and got[3].is_net and got[3].currency == "INR"
    assert got[3].netbudgetlc == pytest.approx(15000000) and got[3].grossbudgetlc is None
    assert got[4].est_amount == pytest.approx(4500000)
    assert got[5].amount is None and got[5].amount_reason == "no_number"
    assert got[6].currency == "BRL"


def test_text_extractors(spark):
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    # Made-up contact, criteria and lot texts for the test.
    df = _rows(spark, [{
        "script_name": "xx_a_spn", "crawled_at": t0, "position": 1,
        "cpv_text": "03000000-1; 123456789, 45000000",
        "criteria_text": "Price: 60; Quality: 40; note",
        "lot_text": "Intro. Lot 1: sterile gauze. LOT 2 : bandages.",
        "contact_text": "Contact: Ana Ruiz, Email: Ana@Example.org, Tel: +34 91 555-0101, PIN 560001"}])
    assert [r.cpv_code for r in listings.extract_cpv_codes(df).orderBy("code_no").collect()] == ["03000000", "45000000"]
    crit = listings.extract_criteria(df).orderBy("crit_no").collect()
    assert [(r.title, r.weight, r.is_price) for r in crit] == [("Price", 60, True), ("Quality", 40, False)]
    lots = listings.split_lots(df).orderBy("lot_number").collect()
    assert [(r.lot_number, r.lot_title) for r in lots] == [(1, "sterile gauze"), (2, "bandages")]
    c = listings.extract_contacts(df).first()
    assert (c.person, c.email, c.phone, c.postal_code) == ("Ana Ruiz", "ana@example.org", "+34 91 555-0101", "560001")
