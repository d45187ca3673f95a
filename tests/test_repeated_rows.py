"""Repeated listing rows: each job keeps exactly the rows that its rule keeps, counted with repeats."""

from collections import Counter

from procurelake.plans import listings
from procurelake.streaming import dedupe
from tests.conftest import assert_same, data_dir, duck_rows


def test_unseen_rows_are_marked_once_and_none_multiply(spark):
    root = data_dir("odd")
    listing, tender = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("listing_rows", "tender"))
    marked = listings.mark_unseen(listing, tender)
    assert marked.count() == listing.count()
    columns = ["script_name", "crawled_at", "position", "notice_no"]
    got = Counter(map(tuple, marked.filter("unseen").select(*columns).collect()))
    assert got == Counter(map(tuple, listings.drop_seen_notices(listing, tender).select(*columns).collect()))


def test_equal_sightings_are_deduplicated_alike(spark):
    root = data_dir("odd")
    assert_same(dedupe.dedupe_stream_job(spark, root), duck_rows(root, dedupe.DEDUPE_STREAM_SQL))
