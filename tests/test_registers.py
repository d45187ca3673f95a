"""Ids from a kept register, inbox files with used names, and listings whose kept and rejected rows are all rows."""

from collections import Counter
from procurelake.plans import listings
from procurelake.sources.crosswalks import load_crosswalks_job
from tests.conftest import data_dir


def test_kept_and_rejected_listings_are_all_rows(spark):
    root = data_dir("odd")
    listing, tender = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("listing_rows", "tender"))
    five = listing.filter("notice_no is null and length(title_text) > 20 and publish_text is null").limit(1)
    for _ in range(2):
        listing = listing.unionByName(five)
    kept, rejects = listings.ingest_listings(listing, tender, load_crosswalks_job(spark, root), cap=3)
    rows = Counter(tuple(r) for part in (kept, rejects) for r in part.select(*listings.ROW_KEY).collect())
    assert rows == Counter(tuple(r) for r in listing.select(*listings.ROW_KEY).collect())
    assert rejects.filter("reject_reason = 'over_cap'").count() > 0
