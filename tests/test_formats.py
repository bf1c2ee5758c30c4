import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratum.operators import quality as dq
from stratum.plans import formats
from stratum.sources.readers import read_csv


def test_formats_hold_for_the_whole_text(spark):
    # Made-up values, good and bad.
    cases = {formats.TRACK_ID: (["a1B" * 7 + "x"], ["a" * 21, "a" * 22 + "\n", "", "-" * 22]),
             formats.INVOICE_NO: (["12", "C12", "A1"], ["CA1", "C", " 12", "12\n", "c12"]),
             formats.NAME: (["Sales"], ["sales", "Sales ", "S", "SALES", "Two Words"]),
             formats.NAMES: (["Peru", "New Land"], ["New  Land", "New land", "Peru\n", "PERU", ""])}
    for pattern, (good, bad) in cases.items():
        rows = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string")
        found = rows.where(dq.matches("t", pattern).bad)
        assert sorted(r.t for r in found.collect()) == sorted(bad)


def test_audit_counts_bad_rows_of_every_source(spark, sf01):
    got = {r.check_name: r for r in formats.source_format_audit(spark, sf01).collect()}
    assert set(got) == {"track_id_format", "invoice_no_format", "department_format", "order_country_format"}
    values = pq.read_table(os.path.join(sf01, "staff.parquet")).column("department").to_pylist()
    bad = sum(v is not None and not re.fullmatch("[A-Z][a-z]+", v) for v in values)
    assert bad > 0 and got["department_format"].bad_row_count == bad
    assert got["department_format"].bad_row_pct == round(100 * bad / len(values), 4)


def test_csv_keeps_nulls_empty_text_quotes_and_line_breaks(spark, tmp_path):
    # A made-up export of two files; the first column has no name.
    (tmp_path / "a.csv").write_text(',title,at\n1,,2026-03-01 10:00:00\n2,"",\n3," a ""b"", c\nd\\",\n', "utf-8")
    (tmp_path / "b.csv").write_text(",title,at\n4, é ,\n", "utf-8")
    schema = spark.createDataFrame([], "id long, title string, at timestamp").schema
    rows = read_csv(spark, str(tmp_path), schema).select("id", "title", F.unix_seconds("at")).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, None, 1772359200), (2, "", None), (3, ' a "b", c\nd\\', None), (4, " é ", None)]
