"""Identity groups against a union-find over all direct links (brute force)."""

import duckdb
import pytest

from offerlake.plans import offer_reports as R


def brute_force(tables):
    rows = duckdb.connect().sql(
        f"SELECT id, link, title, company, category, location FROM '{tables}/offer_store.parquet'"
    ).fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for i, link, t, c, cat, loc in rows:
        keys = []
        if link is not None and not link.endswith("/"):
            keys.append(("L", link))
        if loc is not None:
            keys.append(("K", t, c, cat, loc))
        for k in keys:
            if k in first:
                union(first[k], i)
            else:
                first[k] = i
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    out = {}
    for root, ids in members.items():
        for i in ids:
            out[i] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_identity_groups(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {r.id: (r.group_id, r.group_size) for r in R.offer_identity_groups(spark, tables).collect()}
    assert got == brute_force(tables)
