import pytest
from pyspark.sql import functions as F

from stratum.operators import quality as dq
from stratum.plans.jobs import Job, gated_layer, profile_and_audit

SCHEMA = "id int, amount double, qty int, key string"


def _rows(spark, bad: int, total: int = 100):
    rows = [(i, -1.0 if i < bad else 10.0, 1, f"k{i}") for i in range(total)]
    return spark.createDataFrame(rows, SCHEMA)


def _audit(spark, df, rules, threshold=0.05, key_checks=()):
    prof = dq.profile(df, rules, key_checks=key_checks)
    return {r.check_name: r for r in dq.audit_rows(prof, rules, threshold, key_checks=key_checks).collect()}


def test_share_at_threshold_warns_and_passes(spark):
    rules = [dq.check("neg", F.col("amount") <= 0)]
    df = _rows(spark, 5)
    audit = _audit(spark, df, rules)
    assert (audit["neg"].bad_row_count, audit["neg"].bad_row_pct, audit["neg"].status) == (5, 5.0, "WARN")
    assert dq.outcome(dq.profile(df, rules), 0.05).first().gate_passed is True


def test_share_above_threshold_fails(spark):
    rules = [dq.check("neg", F.col("amount") <= 0)]
    df = _rows(spark, 6)
    assert _audit(spark, df, rules)["neg"].status == "FAIL"
    out = dq.outcome(dq.profile(df, rules), 0.05).first()
    assert (out.failed_rows, out.gate_passed) == (6, False)


def test_rules_each_warn_but_gate_trips(spark):
    rows = [(i, -1.0 if i < 3 else 10.0, 0 if 3 <= i < 6 else 1, "k") for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    rules = [dq.check("neg", F.col("amount") <= 0), dq.check("qty", F.col("qty") <= 0)]
    audit = _audit(spark, df, rules)
    assert audit["neg"].status == audit["qty"].status == "WARN"
    assert dq.outcome(dq.profile(df, rules), 0.05).first().gate_passed is False


def test_row_breaking_two_rules_counts_once_in_gate(spark):
    df = spark.createDataFrame([(1, -1.0, 0, "a"), (2, 1.0, 1, "b")], SCHEMA)
    rules = [dq.check("neg", F.col("amount") <= 0), dq.check("qty", F.col("qty") <= 0)]
    audit = _audit(spark, df, rules, threshold=1.0)
    assert audit["neg"].bad_row_count == audit["qty"].bad_row_count == 1
    out = dq.outcome(dq.profile(df, rules), 1.0).first()
    assert (out.total_rows, out.passed_rows, out.failed_rows, out.unknown_rows) == (2, 1, 1, 0)


def test_null_is_unknown_not_bad(spark):
    # A null quantity under a range-only rule: not counted as bad, not passed either.
    df = spark.createDataFrame([(1, 1.0, None, "a"), (2, 1.0, 5, "b")], SCHEMA)
    rules = [dq.within("qty", 1, 10, "qty_range")]
    assert _audit(spark, df, rules)["qty_range"].bad_row_count == 0
    out = dq.outcome(dq.profile(df, rules), 0.05).first()
    assert (out.passed_rows, out.failed_rows, out.unknown_rows) == (1, 0, 1)
    assert dq.keep_passed(df, rules).count() == 1
    q = dq.quarantine(df, rules).collect()
    assert [(r.id, r.dq_status, list(r.failed_checks)) for r in q] == [(1, "unknown", [])]


def test_nan_is_above_every_number(spark):
    df = spark.createDataFrame([(1, float("nan"), 1, "a")], SCHEMA)
    assert dq.keep_passed(df, [dq.within("amount", 0, 100)]).count() == 0
    assert dq.keep_passed(df, [dq.check("neg", F.col("amount") <= 0)]).count() == 1


def test_empty_input_is_ok_and_passes(spark):
    df = spark.createDataFrame([], SCHEMA)
    rules = [dq.check("neg", F.col("amount") <= 0)]
    audit = _audit(spark, df, rules)
    assert (audit["neg"].bad_row_count, audit["neg"].bad_row_pct, audit["neg"].status) == (0, 0.0, "OK")
    out = dq.outcome(dq.profile(df, rules), 0.05).first()
    assert (out.total_rows, out.failed_pct, out.gate_passed) == (0, 0.0, True)


def test_blank_means_null_or_empty_only(spark):
    df = spark.createDataFrame([(1, 1.0, 1, None), (2, 1.0, 1, ""), (3, 1.0, 1, " ")], SCHEMA)
    assert _audit(spark, df, [dq.not_blank("key")])["key_missing"].bad_row_count == 2


def test_repeated_keys_count_keys_not_rows(spark):
    rows = [(1, 1.0, 1, "x"), (2, 1.0, 1, "x"), (3, 1.0, 1, "x"), (4, 1.0, 1, None), (5, 1.0, 1, None),
            (6, 1.0, 1, "y")]
    df = spark.createDataFrame(rows, SCHEMA)
    rules = [dq.check("neg", F.col("amount") <= 0)]
    audit = _audit(spark, df, rules, key_checks=[dq.KeyCheck("unique_key", "key")])
    assert audit["unique_key"].bad_row_count == 1
    assert dq.outcome(dq.profile(df, rules), 0.0).first().gate_passed is True


def test_failed_gate_stores_audit_and_leaves_silver(spark):
    job = Job(spark, "gate_test")
    good = _rows(spark, 0)
    first = gated_layer(job, good, [dq.check("neg", F.col("amount") <= 0)], 0.05, lambda d: d)
    assert first.count() == 100
    failing = Job(spark, "gate_test", root=job.root)
    with pytest.raises(dq.QualityGateError):
        gated_layer(failing, _rows(spark, 6), [dq.check("neg", F.col("amount") <= 0)], 0.05, lambda d: d)
    log = spark.read.parquet(failing.path("dq_audit")).where(F.col("run_id") == failing.run_id)
    assert log.select("bad_row_count").first()[0] == 6
    assert job.current("silver").where(F.col("amount") <= 0).count() == 0


def test_stored_audit_has_one_instant(spark):
    job = Job(spark, "audit_stamp")
    run = profile_and_audit(job, _rows(spark, 2), [dq.check("neg", F.col("amount") <= 0),
                                                    dq.check("qty", F.col("qty") <= 0)], 0.05)
    stamps = {r.checked_at for r in run.audit.collect()}
    assert len(stamps) == 1 and run.outcome["failed_rows"] == 2
    assert [r.check_name for r in run.audit.collect()] == ["neg", "qty"]


def test_grouped_audit_of_empty_input_is_empty(spark, sf001):
    from stratum.plans import taxi
    job = Job(spark, "empty_daily")
    empty = taxi.raw_trips(spark, sf001).limit(0)
    assert taxi.daily_audit_of(job, empty).count() == 0
