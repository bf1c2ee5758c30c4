"""Declarative data-quality rules, single-pass profiling, audit, gate and quarantine.

A rule is a name and a predicate that is TRUE for a bad row. A comparison with
a null is NULL ("unknown"), never bad. Each row gets a three-valued tag:

* failed  -- some rule is true;
* unknown -- no rule is true but some rule is null;
* passed  -- every rule is false.

All rules of a table are counted in one aggregate over the table (one scan,
partial aggregation per task, one small row per group at the end), instead of
one count action per rule. The audit and the gate decision are derived from
that stored profile, so the audit is stored before the gate decides and the
input is not scanned again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED, FAILED, UNKNOWN = "passed", "failed", "unknown"
STATUS_OK, STATUS_WARN, STATUS_FAIL = "OK", "WARN", "FAIL"


class QualityGateError(ValueError):
    """Raised when the share of failed rows is above the gate's threshold."""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for a bad row."""

    name: str
    bad: Column = field(compare=False)


def check(name: str, bad: Column) -> Rule:
    """A business rule: any boolean column, true when the row is bad."""
    return Rule(name, bad)


def not_null(column, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_null", _col(column).isNull())


def not_blank(column, name: str | None = None) -> Rule:
    """Bad when null or exactly the empty string (spaces are not blank)."""
    c = _col(column)
    return Rule(name or f"{column}_missing", c.isNull() | (c == F.lit("")))


def within(column, low=None, high=None, name: str | None = None) -> Rule:
    """Bad when outside the inclusive bounds; NaN is above every number."""
    c = _col(column)
    parts = []
    if low is not None:
        parts.append(c < F.lit(low))
    if high is not None:
        parts.append(c > F.lit(high))
    if not parts:
        raise ValueError("within() needs a lower or an upper bound")
    return Rule(name or f"{column}_range", reduce(lambda a, b: a | b, parts))


def matches(column, pattern: str, name: str | None = None) -> Rule:
    """Bad when the text does not match the (unanchored) regular expression."""
    return Rule(name or f"{column}_format", ~_col(column).rlike(pattern))


def known_key(flag_column: str, column, name: str) -> Rule:
    """Bad when the key is null or absent from a lookup.

    ``flag_column`` is the marker added by ``stratum.operators.joins.flag_known_keys``.
    """
    return Rule(name, _col(column).isNull() | F.col(flag_column).isNull())


def tag(rules: Sequence[Rule]) -> Column:
    """Three-valued pass flag: TRUE passed, FALSE failed, NULL unknown."""
    any_bad = reduce(lambda acc, r: acc | r.bad, rules, F.lit(False))
    return ~any_bad


def tag_status(rules: Sequence[Rule]) -> Column:
    t = tag(rules)
    return (F.when(t, F.lit(PASSED))
             .when(~t, F.lit(FAILED))
             .otherwise(F.lit(UNKNOWN)))


def failed_checks(rules: Sequence[Rule]) -> Column:
    """Names of the rules true for the row, in rule order."""
    names = F.array(*[F.when(r.bad, F.lit(r.name)) for r in rules])
    return F.filter(names, lambda x: x.isNotNull())


@dataclass(frozen=True)
class KeyCheck:
    """Audit-only uniqueness check: counts distinct non-null keys held by 2+ rows."""

    name: str
    column: str


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null keys that occur on more than one row, with their counts."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column)
              .agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") > 1))


def profile(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = (),
            key_checks: Sequence[KeyCheck] = ()) -> DataFrame:
    """One aggregate row (per group of ``by``) with every count the audit needs.

    Columns: the ``by`` keys, ``total_rows``, ``bad_0 .. bad_n`` per rule,
    ``passed_rows``, ``failed_rows``, ``unknown_rows`` and ``dup_0 ..`` per key
    check (key checks need a whole-table grouping and are only allowed without
    ``by``).
    """
    t = tag(rules)
    measures = [F.count(F.lit(1)).alias("total_rows")]
    measures += [F.count_if(r.bad).alias(f"bad_{i}") for i, r in enumerate(rules)]
    measures += [
        F.count_if(t).alias("passed_rows"),
        F.count_if(~t).alias("failed_rows"),
        F.count_if(t.isNull()).alias("unknown_rows"),
    ]
    grouped = df.groupBy(*by).agg(*measures) if by else df.agg(*measures)
    if key_checks:
        if by:
            raise ValueError("key checks run over the whole table, not per group")
        for i, kc in enumerate(key_checks):
            dup = repeated_keys(df, kc.column).agg(F.count(F.lit(1)))
            grouped = grouped.withColumn(f"dup_{i}", dup.scalar())
    return grouped


def pct_of(count, total) -> Column:
    """``count / total * 100`` as a double; 0 for an empty input."""
    return (F.when(_col(total) > 0, _col(count) / _col(total) * F.lit(100.0))
             .otherwise(F.lit(0.0)))


def status(count, total, threshold: float) -> Column:
    """FAIL above ``threshold * 100`` percent, else WARN if any row is bad, else OK."""
    pct = pct_of(count, total)
    return (F.when(pct > F.lit(threshold * 100.0), F.lit(STATUS_FAIL))
             .when(_col(count) > 0, F.lit(STATUS_WARN))
             .otherwise(F.lit(STATUS_OK)))


def audit_rows(profile_df: DataFrame, rules: Sequence[Rule], threshold: float,
               by: Sequence[str] = (), key_checks: Sequence[KeyCheck] = (),
               with_total: bool = False) -> DataFrame:
    """Reshape a profile into one audit row per rule (and per group of ``by``)."""
    entries = [F.struct(F.lit(i).alias("rule_order"), F.lit(r.name).alias("check_name"),
                        F.col(f"bad_{i}").alias("bad_row_count"))
               for i, r in enumerate(rules)]
    entries += [F.struct(F.lit(len(rules) + i).alias("rule_order"), F.lit(kc.name).alias("check_name"),
                         F.col(f"dup_{i}").alias("bad_row_count"))
                for i, kc in enumerate(key_checks)]
    exploded = profile_df.select(*by, "total_rows", F.inline(F.array(*entries)))
    cols = [*by, "check_name"]
    if with_total:
        cols.append("total_rows")
    return (exploded.select(
        *cols,
        F.col("bad_row_count").cast("bigint").alias("bad_row_count"),
        F.round(pct_of("bad_row_count", "total_rows"), 4).alias("bad_row_pct"),
        status("bad_row_count", "total_rows", threshold).alias("status"),
        "rule_order",
    ))


def outcome(profile_df: DataFrame, threshold: float, by: Sequence[str] = ()) -> DataFrame:
    """Pass / fail / unknown counts and the gate decision per profile row.

    The gate passes when ``failed_rows / total_rows <= threshold``; a share
    exactly at the threshold passes, and an empty input passes.
    """
    share = F.when(F.col("total_rows") > 0, F.col("failed_rows") / F.col("total_rows")).otherwise(F.lit(0.0))
    return profile_df.select(
        *by,
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("passed_rows").cast("bigint").alias("passed_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        F.col("unknown_rows").cast("bigint").alias("unknown_rows"),
        (share * F.lit(100.0)).alias("failed_pct"),
        (share <= F.lit(threshold)).alias("gate_passed"),
    )


def keep_passed(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows whose tag is TRUE; failed and unknown rows are dropped."""
    return df.where(tag(rules))


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows whose tag is not TRUE, with ``dq_status`` and ``failed_checks``."""
    t = tag(rules)
    return (df.where(~F.coalesce(t, F.lit(False)))
              .withColumns({
                  "dq_status": F.when(~t, F.lit(FAILED)).otherwise(F.lit(UNKNOWN)),
                  "failed_checks": failed_checks(rules),
              }))


def raise_if_failed(outcome_row, threshold: float, table: str = "table") -> None:
    """Stop the run when the gate did not pass."""
    if not outcome_row["gate_passed"]:
        raise QualityGateError(
            f"{table}: {outcome_row['failed_rows']} of {outcome_row['total_rows']} rows failed "
            f"({outcome_row['failed_pct']:.4f} %), above the {threshold * 100:.2f} % threshold")
