"""A plain-Python model of the dump record rules, used to test the Spark jobs.

It reads the dump table with DuckDB, parses each body with ``json.loads`` and
applies the rules record by record, the slow way.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import duckdb

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))$")
PREFIX = "https://hireloop.example/job-offer/"


def load_files(tables_dir):
    con = duckdb.connect()
    return con.sql(f"SELECT path, modified_at, body FROM '{tables_dir}/dump_files.parquet'").fetchall()


def parse_records(body):
    try:
        arr = json.loads(body)
    except Exception:
        return None
    return arr if isinstance(arr, list) else None


def reason(rec):
    if not isinstance(rec, dict) or "title" not in rec or "company_name" not in rec:
        return "missing_key"
    for k in ("city", "marker_icon", "published_at", "experience_level", "workplace_type", "id"):
        if k in rec and rec[k] is None:
            return "null_field"
    types = rec.get("employment_types")
    if isinstance(types, list) and any(isinstance(e, dict) and "type" in e and e["type"] is None for e in types):
        return "null_contract_type"
    skills = rec.get("skills")
    if isinstance(skills, list):
        for s in skills:
            if isinstance(s, dict) and ("name" not in s or "level" not in s or s["name"] is None):
                return "bad_skill"
    return None


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    frac = (m.group(3) or "")[1:7]
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None
    if frac:
        local = local.replace(microsecond=int(frac.ljust(6, "0")))
    if m.group(4) != "Z":
        sign = -1 if m.group(5) == "-" else 1
        local -= sign * dt.timedelta(hours=int(m.group(6)), minutes=int(m.group(7)))
    return local


def to_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def to_dec(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return round(float(v), 2)
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return round(float(decimal.Decimal(v)), 2)
    return None


def to_level(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def normalize(rec):
    types = rec.get("employment_types") if isinstance(rec.get("employment_types"), list) else []
    salary = {}
    for e in types:
        key = to_text(e.get("type")) if isinstance(e, dict) and e.get("type") is not None else ""
        s = e.get("salary") if isinstance(e, dict) else None
        s = s if isinstance(s, dict) else {}
        salary[key] = (to_dec(s.get("from")), to_dec(s.get("to")), to_text(s.get("currency")))
    skills = rec.get("skills") if isinstance(rec.get("skills"), list) else []
    tech = {}
    for s in skills:
        tech[to_text(s["name"])] = to_level(s.get("level"))
    employment = ", ".join(
        (to_text(e.get("type")) if isinstance(e, dict) and e.get("type") is not None else "") for e in types
    ).lower()

    def low(k):
        return (to_text(rec.get(k)) or "").lower() if k in rec else ""

    return {
        "title": to_text(rec.get("title")),
        "company": to_text(rec.get("company_name")),
        "location": low("city"),
        "category": low("marker_icon"),
        "position": None,
        "date_add": parse_ts(rec.get("published_at")),
        "salary": salary,
        "experience": low("experience_level"),
        "employment": employment,
        "operating_mode": low("workplace_type"),
        "tech_stack": tech,
        "link": PREFIX + (to_text(rec.get("id")) or ""),
        "source": "hireloop.example",
    }


REQUIRED = ["title", "company", "category", "experience", "employment", "operating_mode", "source"]


def records(tables_dir):
    """Yield (path, modified_at, pos, rec, reason, offer) for every record of readable .json files."""
    for path, modified_at, body in load_files(tables_dir):
        if not path.endswith(".json"):
            continue
        arr = parse_records(body)
        if arr is None:
            continue
        for pos, rec in enumerate(arr):
            why = reason(rec)
            offer = normalize(rec) if why is None else None
            if offer is not None and any(offer[c] is None for c in REQUIRED):
                why = "required_null"
            yield path, modified_at, pos, rec, why, offer
