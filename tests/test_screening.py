import datetime as dt
from procurelake.operators import screening


def test_title_screens(spark):
    df = spark.createDataFrame([("T-1", "abc"), ("T-2", "Road works"), ("T-3", None)],
                               "notice_no string, notice_title string")
    assert [r.notice_no for r in screening.screen_titles(df).collect()] == ["T-2"]
    got = {r.notice_no: r.notice_title for r in screening.screen_titles(df, policy="number").collect()}
    assert got == {"T-1": "T-1", "T-2": "Road works", "T-3": "T-3"}


def test_recent_rows_keep_null_dates(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 2, 1)), (2, dt.datetime(2024, 3, 2)), (3, None)],
                               "id int, publish_date timestamp_ntz")
    assert sorted(r.id for r in screening.filter_recent(df, "publish_date", "2024-03-01").collect()) == [2, 3]


def test_child_screens(spark):
    lots = spark.createDataFrame([(1, "L1", "a"), (1, "L2", " "), (2, "L1", "b")], "posting_id long, lot_id string, lot_title string")
    awards = spark.createDataFrame([(1, "L1", "Acme"), (2, "L9", "")], "posting_id long, lot_id string, bidder_name string")
    assert [r.lot_id for r in screening.awarded_lots(lots, awards).collect()] == ["L1"]
    assert screening.titled_lots(lots).count() == 2
    assert screening.named_awards(awards).count() == 1
