"""Property checks on random small tables with nulls and NaNs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.operators import quality as dq
from stratum.operators.dedupe import first_per_key
from stratum.operators.versions import upsert

amounts = st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 600, allow_nan=False))
counts = st.one_of(st.none(), st.integers(-2, 8))
rows = st.lists(st.tuples(amounts, counts), min_size=0, max_size=40)


def _python_tag(amount, qty):
    """Three-valued tag of the two rules below, evaluated in plain Python (None = unknown)."""
    def gt(a, b):
        if a is None:
            return None
        return True if (isinstance(a, float) and math.isnan(a)) else a > b

    def le(a, b):
        if a is None:
            return None
        return False if (isinstance(a, float) and math.isnan(a)) else a <= b

    bad = [le(amount, 0), gt(amount, 500), le(qty, 0)]
    if any(b is True for b in bad):
        return False
    if any(b is None for b in bad):
        return None
    return True


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_profile_matches_python_and_tags_partition_rows(spark, data):
    df = spark.createDataFrame(data, "amount double, qty int")
    rules = [dq.check("nonpositive", F.col("amount") <= 0), dq.check("too_big", F.col("amount") > 500),
             dq.check("qty", F.col("qty") <= 0)]
    out = dq.outcome(dq.profile(df, rules), 0.05).first()
    tags = [_python_tag(a, q) for a, q in data]
    assert out.total_rows == len(data)
    assert out.passed_rows == tags.count(True)
    assert out.failed_rows == tags.count(False)
    assert out.unknown_rows == tags.count(None)
    assert out.passed_rows + out.failed_rows + out.unknown_rows == out.total_rows
    assert out.gate_passed == (len(data) == 0 or tags.count(False) / len(data) <= 0.05)
    assert dq.keep_passed(df, rules).count() + dq.quarantine(df, rules).count() == len(data)


keys = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
events = st.lists(st.tuples(keys, st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 9))),
                  min_size=1, max_size=60)


spends = st.lists(st.tuples(st.sampled_from(["UK", "UK", "UK", "FR", None]), st.integers(0, 30),
                            st.one_of(st.none(), st.sampled_from([1.0, 2.5, 2.5, 7.0, 10.0]))),
                  min_size=1, max_size=40)


changes = st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3", "c4"]), st.sampled_from(["x", "y"])),
                   min_size=0, max_size=6, unique_by=lambda r: r[0])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes)
def test_upsert_twice_equals_upsert_once(spark, source_rows):
    target = spark.createDataFrame([("c1", "a"), ("c2", "b")], "id string, name string")
    source = spark.createDataFrame(source_rows, "id string, name string")
    once = upsert(target, source, ["id"])
    twice = upsert(once, source, ["id"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    expected = {"c1": "a", "c2": "b", **dict(source_rows)}
    assert dict(map(tuple, once.collect())) == expected


keyed = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", None]), st.integers(0, 50), st.text("xyz", max_size=3)),
                 min_size=0, max_size=40, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keyed)
def test_first_per_key_keeps_the_smallest_row_of_each_key(spark, data):
    df = spark.createDataFrame(data, "k string, o int, payload string")
    got = {r.k: (r.o, r.payload) for r in first_per_key(df, ["k"], ["o"]).collect()}
    want = {}
    for k, o, p in data:
        if k not in want or o < want[k][0]:
            want[k] = (o, p)
    assert got == want
