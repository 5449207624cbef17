"""Property: the Spark merge equals applying rows one by one in arrival order (random batches)."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.operators import merge
from offerlake.schema import OFFER, PAYLOAD_COLUMNS

DAYS = [None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 3)]

row = st.tuples(
    st.sampled_from(["Dev", "QA"]),
    st.sampled_from(["warszawa", "", None]),
    st.sampled_from(DAYS),
    st.integers(0, 3),
)


def offer(i, title, location, date, tag):
    return (i, title, "ACME", location, "python", None, date, None, "mid", "b2b", "remote", None,
            f"link-{tag}", "hireloop.example")


def sequential(stored, batch):
    table, solo, order = {}, [], []
    for r in stored + batch:
        if r[3] is None:
            solo.append(r)
            continue
        k = (r[1], r[2], r[3], r[4])
        if k not in table:
            table[k] = r
            order.append(k)
        elif r[6] is not None and (table[k][6] is None or r[6] > table[k][6]):
            table[k] = r
    return [table[k][1:] for k in order] + [r[1:] for r in solo]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.lists(row, max_size=4), incoming=st.lists(row, min_size=1, max_size=8))
def test_merge_matches_sequential_model(spark, stored, incoming):
    stored_rows = [offer(i + 1, *r) for i, r in enumerate(stored)]
    batch_rows = [offer(0, *r) for r in incoming]
    schema = T.StructType(OFFER.fields + [T.StructField("seq", T.IntegerType())])
    batch = spark.createDataFrame([r + (i,) for i, r in enumerate(batch_rows)], schema).select(
        *PAYLOAD_COLUMNS, F.struct(F.lit("f.json").alias("path"), F.col("seq").alias("pos")).alias("arrival")
    )
    out = merge.upsert_batch(spark.createDataFrame(stored_rows, OFFER), batch).collect()
    got = Counter(tuple(r)[1:] for r in out)
    assert got == Counter(sequential(stored_rows, batch_rows))
    ids = [r.id for r in out]
    assert len(ids) == len(set(ids))


def sequential_outcomes(stored, batch):
    seen = {}
    for r in stored:
        if r[3] is None:
            continue
        k = (r[1], r[2], r[3], r[4])
        n, mx = seen.get(k, (0, None))
        seen[k] = (n + 1, r[6] if mx is None or (r[6] is not None and r[6] > mx) else mx)
    out = []
    for path, pos, r in sorted(batch, key=lambda x: (x[0], x[1])):
        k = (r[1], r[2], r[3], r[4])
        if r[3] is None:
            out.append((path, pos, "inserted"))
            continue
        n, mx = seen.get(k, (0, None))
        d = r[6]
        outcome = "inserted" if n == 0 else ("updated" if d is not None and (mx is None or d > mx) else "ignored")
        out.append((path, pos, outcome))
        seen[k] = (n + 1, d if mx is None or (d is not None and d > mx) else mx)
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.lists(row, max_size=3),
       incoming=st.lists(st.tuples(row, st.sampled_from(["a.json", "b.json", "c.json"])), min_size=1, max_size=9))
def test_outcomes_match_sequential_model(spark, stored, incoming):
    stored_rows = [offer(i + 1, *r) for i, r in enumerate(stored)]
    batch = [(path, i, offer(0, *r)) for i, (r, path) in enumerate(incoming)]
    schema = T.StructType(OFFER.fields + [T.StructField("path", T.StringType()), T.StructField("pos", T.IntegerType())])
    df = spark.createDataFrame([r + (p, i) for p, i, r in batch], schema).select(
        *PAYLOAD_COLUMNS, F.struct("path", "pos").alias("arrival")
    )
    got = Counter((r.path, r.pos, r.outcome) for r in merge.upsert_outcomes(spark.createDataFrame(stored_rows, OFFER), df).collect())
    assert got == Counter(sequential_outcomes(stored_rows, batch))
