"""The profile of the raw sources compared with exact DuckDB measures of every column."""

import math
import os

import duckdb
import pytest

from stratum.plans.source_profile import SOURCES, profile, source_profile

NUMBERS = ("INTEGER", "BIGINT", "DOUBLE")


def _exact(data_dir, table):
    """Exact measures per column; numbers are kept whole to place the median."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    source = f"read_parquet('{os.path.join(data_dir, table)}.parquet')"
    for name, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM {source}").fetchall():
        c = f'"{name}"'
        rows, known, distinct = con.execute(f"SELECT count(*), count({c}), count(DISTINCT {c}) FROM {source}").fetchone()
        numbers = texts = times = None
        if kind in NUMBERS:
            numbers = [v for v, in con.execute(f"SELECT {c}::DOUBLE FROM {source} WHERE {c} IS NOT NULL").fetchall()]
        if kind == "VARCHAR":
            texts = con.execute(f"SELECT count(*) FILTER (WHERE {c} = ''), min(length({c})), max(length({c})) FROM {source}").fetchone()
        if kind.startswith("TIMESTAMP"):
            times = con.execute(f"SELECT min({c})::TIMESTAMP, max({c})::TIMESTAMP FROM {source}").fetchone()
        yield name, rows, rows - known, distinct, numbers, texts, times


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_exact_measures(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = source_profile(spark, data_dir).collect()
    got = {(r.table_name, r.column_name): r for r in rows}
    want = {(table, name): rest for table in SOURCES for name, *rest in _exact(data_dir, table)}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, (count, nulls, distinct, numbers, texts, times) in want.items():
        r = got[key]
        assert (r.row_count, r.null_count) == (count, nulls), key
        assert abs(r.distinct_count - distinct) <= 0.05 * distinct, (key, r.distinct_count, distinct)
        assert (r.empty_count, r.shortest, r.longest) == (texts or (None, None, None)), key
        assert (r.earliest, r.latest) == (times or (None, None)), key
        if numbers is None:
            assert (r.nan_count, r.smallest, r.median, r.largest) == (None,) * 4, key
            continue
        real = [v for v in numbers if not math.isnan(v)]
        assert (r.nan_count, r.smallest, r.largest) == (len(numbers) - len(real), min(real), max(real)), key
        assert sum(v <= r.median for v in real) >= 0.49 * len(real), key
        assert sum(v >= r.median for v in real) >= 0.49 * len(real), key


def test_columns_without_values(spark):
    rows = spark.createDataFrame([(None, float("nan"), ""), (None, None, "é")], "`a.b` int, x double, t string")
    a, x, t = profile(rows, "made").collect()
    assert (a.column_name, a.row_count, a.null_count, a.distinct_count, a.nan_count, a.smallest) == ("a.b", 2, 2, 0, 0, None)
    assert (x.null_count, x.distinct_count, x.nan_count, x.median) == (1, 1, 1, None)
    assert (t.distinct_count, t.empty_count, t.shortest, t.longest) == (2, 1, 0, 1)
    nothing = profile(rows.limit(0), "made").collect()
    assert [(r.row_count, r.distinct_count) for r in nothing] == [(0, 0)] * 3
