"""Physical plans: pruned scans, pushed filters, map-side aggregation, bounded broadcasts."""

import contextlib
import io
import re

from stratum.operators import quality as dq
from stratum.plans import taxi, weather


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(plan: str, name: str) -> int:
    """Number of operators called ``name`` in the detail section of a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.MULTILINE))


def test_profile_is_one_pruned_scan_with_partial_aggregation(spark, sf001):
    plan = formatted(dq.profile(taxi.raw_trips(spark, sf001), taxi.trip_rules()))
    assert nodes(plan, "Scan parquet") == 1
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "total_amount" in schema and "vendor_id" not in schema and "rate_code" not in schema
    assert nodes(plan, "HashAggregate") == 2


def test_gold_reads_only_needed_columns(spark, sf001):
    plan = formatted(taxi.hourly_revenue_of(taxi.silver(spark, sf001)))
    assert "ReadSchema: struct<total_amount:double,hour_of_day:int>" in plan
    # Straight from the raw trips, a report also reads what the rules look at, and no more.
    schema = next(x for x in formatted(taxi.hourly_revenue_of(taxi.silver_rows(spark, sf001)[1])).splitlines() if x.startswith("ReadSchema"))
    assert not any(c in schema for c in ("trip_id", "vendor_id", "rate_code", "mta_tax", "tip_amount"))


def test_windy_filter_reaches_the_scan(spark, sf001):
    plan = formatted(weather.windy_of(weather.silver(spark, sf001)))
    assert "GreaterThan(wind_speed,5" in plan.replace(" ", "")


def test_no_row_at_a_time_python_in_batch_jobs(spark, sf001):
    _, silver = taxi.silver_rows(spark, sf001)
    for df in (taxi.hourly_revenue_of(silver), dq.quarantine(taxi.raw_trips(spark, sf001), taxi.trip_rules())):
        plan = formatted(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
