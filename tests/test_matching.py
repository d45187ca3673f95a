import re
from collections import Counter, defaultdict

from procurelake.plans import matching
from tests.conftest import data_dir, duck_rows


def _words(t):
    if t is None:
        return set()
    return {w for w in re.split(r"[^\w]+|[\d_]+", t.lower()) if len(w) > 1 and w.isalpha()}


def test_cross_source_duplicates_against_brute_force(spark):
    root = data_dir("sf0.1")
    rows = duck_rows(root, "SELECT posting_id, script_name, CAST(notice_deadline AS DATE), performance_country, "
                           "notice_title FROM tender WHERE notice_deadline IS NOT NULL AND performance_country IS NOT NULL "
                           "AND script_name IS NOT NULL")
    blocks = defaultdict(list)
    for pid, src, day, country, title in rows:
        blocks[(day, country)].append((pid, src, _words(title)))
    want = {}
    for members in blocks.values():
        for i, (p1, s1, w1) in enumerate(members):
            for p2, s2, w2 in members[i + 1:]:
                if s1 != s2 and w1 and w2:
                    sim = len(w1 & w2) / len(w1 | w2)
                    want[(min(p1, p2), max(p1, p2))] = sim
    got = {(r.posting_id_a, r.posting_id_b): r.similarity
           for r in matching.cross_source_duplicates_job(spark, root).collect()}
    must = {k for k, v in want.items() if v >= 0.9}
    assert must <= set(got)
    for k, v in got.items():
        assert abs(want[k] - v) < 1e-9 and v >= 0.7


def test_cpv_from_title_quality(spark):
    root = data_dir("sf0.1")
    got = matching.cpv_from_title_job(spark, root)
    labels = dict(duck_rows(root, """
        SELECT posting_id, substr(code, 1, 2) FROM (
          SELECT posting_id, arg_min(trim(cpv_code), pos) AS code FROM notice_cpv_mapping
          WHERE cpv_code IS NOT NULL GROUP BY 1) WHERE regexp_matches(code, '^[0-9]{8}')"""))
    rows = got.collect()
    train = Counter(v for k, v in labels.items() if k % 5 != 0)
    test = [r for r in rows if r.posting_id % 5 == 0 and r.posting_id in labels]
    assert test
    acc = sum(r.division == labels[r.posting_id] for r in test) / len(test)
    base = sum(labels[r.posting_id] == train.most_common(1)[0][0] for r in test) / len(test)
    assert acc >= 0.5 and acc >= base + 0.2
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.is_labelled == (r.posting_id in labels) for r in rows)
