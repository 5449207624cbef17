"""Dump record jobs against the plain-Python model, at sf0.01 and on the odd tables."""

import json
from collections import Counter

import pytest

from offerlake.plans import dump_records as D
from tests import dump_model as M
from tests.compare import canon, diff, spark_rows

WHERE = ["sf001", "odd"]


def offer_tuple(o):
    return tuple(
        canon(
            {k: {"from": v[0], "to": v[1], "currency": v[2]} for k, v in o[c].items()}
            if c == "salary" and o[c] is not None
            else o[c]
        )
        for c in ["title", "company", "location", "category", "position", "date_add", "salary",
                  "experience", "employment", "operating_mode", "tech_stack", "link", "source"]
    )


def as_parsed(value):
    """JSON value with every number as a float, so 19201 and 19201.0 compare equal."""
    return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)


@pytest.mark.parametrize("where", WHERE)
def test_scan_json_dumps(spark, request, where):
    tables = request.getfixturevalue(where)
    got = Counter((r.path, r.pos, as_parsed(json.loads(r.record)))
                  for r in D.scan_json_dumps(spark, tables).collect())
    want = Counter((p, pos, as_parsed(rec)) for p, _, pos, rec, _, _ in M.records(tables))
    assert got == want


@pytest.mark.parametrize("where", WHERE)
def test_reject_bad_records(spark, request, where):
    tables = request.getfixturevalue(where)
    got = spark_rows(D.reject_bad_records(spark, tables))
    want = [(p, pos, M.reason(rec)) for p, _, pos, rec, _, _ in M.records(tables)]
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_normalize_timestamp(spark, request, where):
    tables = request.getfixturevalue(where)
    got = spark_rows(D.normalize_timestamp(spark, tables))
    want = [(p, pos, M.parse_ts(rec.get("published_at") if isinstance(rec, dict) else None))
            for p, _, pos, rec, _, _ in M.records(tables)]
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_normalize_offers(spark, request, where):
    tables = request.getfixturevalue(where)
    got = spark_rows(D.normalize_offers(spark, tables))
    want = [(p, pos) + offer_tuple(M.normalize(rec))
            for p, _, pos, rec, why, _ in M.records(tables) if M.reason(rec) is None]
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_check_required_fields(spark, request, where):
    tables = request.getfixturevalue(where)
    got = spark_rows(D.check_required_fields(spark, tables))
    want = []
    for p, _, pos, rec, _, _ in M.records(tables):
        if M.reason(rec) is None:
            o = M.normalize(rec)
            missing = tuple(c for c in M.REQUIRED if o[c] is None)
            want.append((p, pos, not missing, missing))
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_load_summary(spark, request, where):
    tables = request.getfixturevalue(where)
    got = spark_rows(D.load_summary(spark, tables))
    want = []
    for path, _, body in M.load_files(tables):
        if not path.endswith(".json"):
            continue
        arr = M.parse_records(body)
        recs = 0 if arr is None else len(arr)
        acc = sum(1 for p, _, _, _, why, _ in M.records(tables) if p == path and why is None)
        want.append((path, arr is not None, recs, acc, recs - acc, acc > 0))
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_reject_reason_counts(spark, request, where):
    tables = request.getfixturevalue(where)
    got = spark_rows(D.reject_reason_counts(spark, tables))
    rej = Counter()
    files = {}
    for path, modified_at, body in M.load_files(tables):
        if path.endswith(".json") and M.parse_records(body) is None:
            key = (modified_at.strftime("%Y-%m"), "unreadable_file")
            rej[key] += 1
            files.setdefault(key, set()).add(path)
    for p, m, _, _, why, _ in M.records(tables):
        if why is not None:
            key = (m.strftime("%Y-%m"), why)
            rej[key] += 1
            files.setdefault(key, set()).add(p)
    want = [k + (n, len(files[k])) for k, n in rej.items()]
    assert Counter(got) == Counter(want), diff(got, want)


def test_offer_lifetime(spark, sf001):
    spans = {}
    for p, modified_at, _, _, why, o in M.records(sf001):
        if why is not None:
            continue
        k = (o["title"], o["company"], o["location"], o["category"])
        spans.setdefault(k, []).append(modified_at)
    want = [k + (min(v), max(v), len({d.date() for d in v}), (max(v).date() - min(v).date()).days)
            for k, v in spans.items()]
    got = spark_rows(D.offer_lifetime(spark, sf001))
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_reject_bad_records_against_sql(spark, request, where):
    from tests.compare import duck_rows

    tables = request.getfixturevalue(where)
    got, want = spark_rows(D.reject_bad_records(spark, tables)), duck_rows(tables, D.REJECT_BAD_RECORDS_SQL)
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_load_summary_against_sql(spark, request, where):
    from tests.compare import duck_rows

    tables = request.getfixturevalue(where)
    got, want = spark_rows(D.load_summary(spark, tables)), duck_rows(tables, D.LOAD_SUMMARY_SQL)
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_normalize_timestamp_against_sql(spark, request, where):
    from tests.compare import duck_rows

    tables = request.getfixturevalue(where)
    got, want = spark_rows(D.normalize_timestamp(spark, tables)), duck_rows(tables, D.NORMALIZE_TIMESTAMP_SQL)
    assert Counter(got) == Counter(want), diff(got, want)


@pytest.mark.parametrize("where", WHERE)
def test_check_required_fields_against_sql(spark, request, where):
    from tests.compare import duck_rows

    tables = request.getfixturevalue(where)
    got, want = spark_rows(D.check_required_fields(spark, tables)), duck_rows(tables, D.CHECK_REQUIRED_FIELDS_SQL)
    assert Counter(got) == Counter(want), diff(got, want)
