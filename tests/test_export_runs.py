"""Exports over several windows: every change goes out once, whatever fails and however often a run is repeated."""

import datetime as dt
import json

import pytest

from procurelake.plans import  export_runs, exports
from tests.conftest import assert_same, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catch_up_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_same(exports.export_catch_up(spark, root), duck_rows(root, exports.EXPORT_CATCH_UP_SQL))


@pytest.mark.parametrize("written", [0, 1, 2])
def test_a_failed_run_is_made_up_for(spark, tmp_path, monkeypatch, written):
    """The run fails before it writes its files, its log rows or its manifest row."""
    root, out, log = data_dir("sf0.001"), str(tmp_path / "xml"), str(tmp_path / "log")
    start = dt.datetime(2024, 3, 1)
    ends = [start + dt.timedelta(days=20 * k) for k in (1, 2, 3)]
    exports.catch_up(spark, root, out, log, start, ends[:1])
    before = sorted(map(tuple, export_runs.exported_notices(spark, log).collect()))

    writer = type(spark.range(1).write)
    done, real = [], writer.mode

    def stop(self, mode):
        if len(done) == written:
            raise OSError("the disk is gone")
        done.append(mode)
        return real(self, mode)

    monkeypatch.setattr(writer, "mode", stop)
    with pytest.raises(OSError):
        exports.catch_up(spark, root, out, log, start, ends)
    monkeypatch.undo()
    assert sorted(map(tuple, export_runs.exported_notices(spark, log).collect())) == before
    assert export_runs.next_start(spark, log) == ends[0]

    for _ in range(2):
        exports.catch_up(spark, root, out, log, start, ends)
    expected = exports.xml_candidates(spark.read.parquet(f"{root}/tender.parquet"), start, ends[-1]).select("posting_id").collect()
    sent = export_runs.exported_notices(spark, log).collect()
    assert sorted(r.posting_ids for r in sent) == sorted(r.posting_id for r in expected)
    values = [r.value for r in export_runs.exported_files(spark, out, log).collect()]
    assert sum(v.count("<notice>") for v in values) == len(sent)
