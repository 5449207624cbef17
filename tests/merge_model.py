"""Sequential model of the newest-wins merge: rows applied one by one in arrival order."""

from __future__ import annotations

import duckdb

from tests import dump_model as M

COLS = ["title", "company", "location", "category", "position", "date_add", "salary",
        "experience", "employment", "operating_mode", "tech_stack", "link", "source"]


def stored_rows(tables_dir):
    con = duckdb.connect()
    cur = con.sql(f"SELECT * FROM '{tables_dir}/offer_store.parquet' ORDER BY id")
    names = cur.columns
    out = []
    for row in cur.fetchall():
        d = dict(zip(names, row))
        d["salary"] = None if d["salary"] is None else {
            k: (None if v["from"] is None else float(v["from"]), None if v["to"] is None else float(v["to"]), v["currency"])
            for k, v in d["salary"].items()}
        out.append(d)
    return out


def batch_rows(tables_dir, strict=False):
    recs = list(M.records(tables_dir))
    bad_files = {p for p, _, _, _, why, _ in recs if why is not None}
    if strict:
        for path, _, body in M.load_files(tables_dir):
            if path.endswith(".json") and M.parse_records(body) is None:
                bad_files.add(path)
    rows = [(p, pos, o) for p, _, pos, _, why, o in recs
            if why is None and not (strict and p in bad_files)]
    rows.sort(key=lambda r: (r[0], r[1]))
    return rows


def merge(stored, batch, key=("title", "company", "location", "category"), never=lambda r: r["location"] is None):
    """Returns list of (id or None for new, payload dict)."""
    table = {}
    solo = []
    order = []
    for src, ident, row in [(0, s["id"], s) for s in stored] + [(1, None, b) for b in batch]:
        if never(row):
            solo.append((ident, row))
            continue
        k = tuple(row[c] for c in key)
        if k not in table:
            table[k] = [ident, row]
            order.append(k)
        else:
            cur = table[k][1]
            if row["date_add"] is not None and (cur["date_add"] is None or row["date_add"] > cur["date_add"]):
                table[k][1] = row
    return [(i, r) for i, r in (table[k] for k in order)] + solo


def outcomes(stored, batch_with_pos):
    seen = {}
    out = []
    for s in stored:
        if s["location"] is None:
            continue
        k = (s["title"], s["company"], s["location"], s["category"])
        n, mx = seen.get(k, (0, None))
        d = s["date_add"]
        seen[k] = (n + 1, d if mx is None or (d is not None and d > mx) else mx)
    for path, pos, b in batch_with_pos:
        k = (b["title"], b["company"], b["location"], b["category"])
        if b["location"] is None:
            out.append((path, pos) + k + ("inserted",))
            continue
        n, mx = seen.get(k, (0, None))
        d = b["date_add"]
        if n == 0:
            o = "inserted"
        elif d is not None and (mx is None or d > mx):
            o = "updated"
        else:
            o = "ignored"
        out.append((path, pos) + k + (o,))
        seen[k] = (n + 1, d if mx is None or (d is not None and d > mx) else mx)
    return out
