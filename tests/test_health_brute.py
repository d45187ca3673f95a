"""Daily health rows against a plain-Python reading of the logs and inbox files."""

import datetime as dt
import json

import pytest

from procurelake.plans import health
from tests.conftest import data_dir, duck_rows

BUCKETS = {4: "spn", 9: "spn", 5: "rei", 6: "rei", 8: "rei", 7: "ca", 2: "pp", 3: "pp", 10: "prj"}


def _status(text):
    if "No new record" in text:
        return "No new record"
    if "Message:" in text or "No such file" in text:
        return "Error"
    if "Exception in next_page" in text:
        return "Next page exception"
    if "Finished processing" in text:
        return "Done"
    return "Not Completed"


def _items(content):
    try:
        doc = json.loads(content)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


def _bucket(el):
    t = el.get("notice_type") if isinstance(el, dict) else None
    return BUCKETS.get(t, "other") if isinstance(t, int) and not isinstance(t, bool) else "other"


@pytest.mark.parametrize("folder,day", [("sf0.1", "2024-02-03"), ("sf0.1", "2024-03-03"), ("odd", "2024-05-20"), ("odd", "2024-01-18")])
def test_run_health(spark, folder, day):
    root = data_dir(folder)
    d = dt.date.fromisoformat(day)
    lines = {}
    for f, n, line in duck_rows(root, "SELECT file_name, line_no, line FROM run_log_lines"):
        lines.setdefault(f, []).append((n, line))
    inbox = duck_rows(root, "SELECT file_name, content FROM notice_inbox")
    want = set()
    for did, code in duck_rows(root, "SELECT appsource_dataid, internal_code FROM app_sources "
                                     "WHERE status IN (1,2,4,13,15,16,17) AND internal_code IS NOT NULL"):
        log = lines.get(f"{code}-{d.strftime('%d-%m-%Y')}.log")
        if log is None:
            status, start, end = "Not Executed", "NA", "NA"
        else:
            ordered = [l for _, l in sorted(log)]
            status = _status("\n".join(ordered))
            starts = [l for l in ordered if "INFO: Scraping from or greater than:" in l]
            ends = [l for l in ordered if "Finished processing." in l]
            start = starts[-1].split(",")[0] if starts else "NA"
            end = ends[-1].split(",")[0] if ends else "NA"
        files = sorted(f for f, _ in inbox if f.startswith(f"{code}_{day}_"))
        counts = {b: 0 for b in ("spn", "rei", "ca", "pp", "prj", "other")}
        total = 0
        for f, content in inbox:
            if f in files:
                for el in _items(content) or []:
                    total += 1
                    counts[_bucket(el)] += 1
        want.add((did, code, d, status, start, end, total, counts["spn"], counts["rei"], counts["ca"],
                  counts["pp"], counts["prj"], counts["other"], tuple(files)))
    got = health.run_health(spark.read.parquet(root + "/app_sources.parquet"),
                            spark.read.parquet(root + "/run_log_lines.parquet"),
                            spark.read.parquet(root + "/notice_inbox.parquet"), day=day).collect()
    assert {tuple(r[:-1]) + (tuple(r[-1]),) for r in got} == want
