import pytest

from procurelake.plans import notices
from procurelake.sources import crosswalks
from tests.conftest import assert_same, data_dir, duck_rows

CASES = [
    (notices.recode_notice_types_job, notices.RECODE_NOTICE_TYPES_SQL),
    (notices.build_tender_ids_job, notices.BUILD_TENDER_IDS_SQL),
    (notices.first_buyer_job, notices.FIRST_BUYER_SQL),
    (notices.notice_cpv_lists_job, notices.NOTICE_CPV_LISTS_SQL),
    (notices.number_lots_job, notices.NUMBER_LOTS_SQL),
    (notices.apportion_awards_job, notices.APPORTION_AWARDS_SQL),
    (notices.cancelled_lots_job, notices.CANCELLED_LOTS_SQL),
    (notices.all_cpvs_job, notices.ALL_CPVS_SQL),
    (notices.add_default_lots_job, notices.ADD_DEFAULT_LOTS_SQL),
    (notices.lot_award_rollup_job, notices.LOT_AWARD_ROLLUP_SQL),
    (notices.link_awards_to_calls_job, notices.LINK_AWARDS_TO_CALLS_SQL),
    (notices.describe_attachments_job, notices.DESCRIBE_ATTACHMENTS_SQL),
    (notices.clean_text_job, notices.CLEAN_TEXT_SQL),
    (crosswalks.load_crosswalks_job, crosswalks.LOAD_CROSSWALKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck_rows(root, sql))


def test_default_lots_written_once(spark, tmp_path):
    root = data_dir("odd")
    t, l, c = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("tender", "lot_details", "notice_cpv_mapping"))
    out = str(tmp_path / "snap")
    notices.write_default_lots(t, l, c, out)
    t2, l2 = spark.read.parquet(f"{out}/tender.parquet"), spark.read.parquet(f"{out}/lot_details.parquet")
    assert t2.count() == t.count()
    missing = t.join(l.select("posting_id"), "posting_id", "left_anti").count()
    assert l2.count() == l.count() + missing
    assert notices.add_default_lots(t2, l2, c).count() == 0
