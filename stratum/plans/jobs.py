"""Plumbing shared by the layered jobs: roots, run ids, stored layers, checked layers."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.operators import quality as dq
from stratum.session import job_root, new_run_id, path_join, run_instant
from stratum.sources import sinks

AUDIT_COLUMNS = ["check_name", "bad_row_count", "bad_row_pct", "status", "checked_at"]


@dataclass
class Job:
    """One run of one job: its own root, a run id and one run instant.

    ``source`` is the input location; each input gets its own root.
    """

    spark: SparkSession
    name: str
    root: str = ""
    run_id: str = field(default_factory=new_run_id)
    now: _dt.datetime = field(default_factory=run_instant)
    source: str | None = None

    def __post_init__(self) -> None:
        if not self.root:
            self.root = job_root(self.spark, self.name, self.source)

    def path(self, *parts: str) -> str:
        return path_join(self.root, *parts)

    def stamp(self):
        """The run instant as a literal timestamp column."""
        return F.lit(self.now).cast("timestamp")

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Store a new version of one table of this job and return its rows."""
        return sinks.store_version(df, self.path(table))

    def current(self, table: str) -> DataFrame:
        """The current rows of one table of this job."""
        return sinks.current_version(self.spark, self.path(table))

    def store_sorted(self, df: DataFrame, table: str, order) -> DataFrame:
        """Store a table written in ``order`` and return it in that order."""
        return self.store(df.orderBy(*order), table).orderBy(*order)

    def append_run(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append this run's rows to a log table and return exactly those rows."""
        tagged = df.withColumn("run_id", F.lit(self.run_id))
        sinks.append_partitions(tagged, self.path(table), ["run_id", *partition_by],
                                cluster_by=list(partition_by))
        if not sinks.table_exists(self.spark, self.path(table, f"run_id={self.run_id}")):
            return self.spark.createDataFrame([], tagged.schema)
        written = [f for f in tagged.schema.fields if f.name not in ("run_id", *partition_by)]
        parts = [tagged.schema[c] for c in ("run_id", *partition_by)]
        return self.read_run(table, StructType(written + parts))

    def read_run(self, table: str, schema: StructType | None = None) -> DataFrame:
        """This run's rows of a log table; only its own partition folder is listed.

        With ``schema`` the partition columns keep their written types instead
        of types guessed from folder names.
        """
        reader = self.spark.read.option("basePath", self.path(table))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table, f"run_id={self.run_id}"))

    def counts(self, entries: Sequence[tuple[str, str]], run_logs: Sequence[str] = ()) -> DataFrame:
        """``(layer, table_name, row_count)`` of stored tables of this job.

        Tables named in ``run_logs`` are append-only logs; only this run's rows count.
        """
        parts = []
        for layer, table in entries:
            stored = self.read_run(table) if table in run_logs else self.current(table)
            parts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count"))
        return reduce(DataFrame.unionByName, parts)


@dataclass
class CheckedRun:
    """Result of profiling one table: stored audit and the gate outcome row."""

    audit: DataFrame
    outcome: dict


def profile_and_audit(job: Job, df: DataFrame, rules: Sequence[dq.Rule], threshold: float,
                      key_checks: Sequence[dq.KeyCheck] = (), audit_table: str = "dq_audit") -> CheckedRun:
    """Profile ``df`` in one pass, store the audit of this run, return it with the outcome.

    The one-row profile is stored first, so the audit and the gate decision
    both read that row instead of scanning the input again. In the profile log
    ``rule_set`` names the audit and ``bad_rows`` has the count of each rule.
    """
    counts = [x for i, rule in enumerate(rules) for x in (F.lit(rule.name), F.col(f"bad_{i}"))]
    prof = job.append_run(dq.profile(df, rules, key_checks=key_checks)
                          .withColumns({"rule_set": F.lit(audit_table), "bad_rows": F.create_map(*counts)}), "dq_profile")
    audit = (dq.audit_rows(prof, rules, threshold, key_checks=key_checks)
               .withColumn("checked_at", job.stamp()))
    stored = job.append_run(audit, audit_table)
    outcome_row = dq.outcome(prof, threshold).first().asDict()
    return CheckedRun(stored.orderBy("rule_order").select(*AUDIT_COLUMNS), outcome_row)


def gated_rows(job: Job, bronze: DataFrame, rules: Sequence[dq.Rule], threshold: float,
               derive: Callable[[DataFrame], DataFrame], table: str = "silver",
               key_checks: Sequence[dq.KeyCheck] = ()) -> DataFrame:
    """Audit and gate ``bronze``; the passing rows after ``derive``, not stored.

    A report that aggregates them reads only the columns it needs. The audit is
    stored before the gate decides; a failed gate raises ``QualityGateError``.
    """
    run = profile_and_audit(job, bronze, rules, threshold, key_checks)
    dq.raise_if_failed(run.outcome, threshold, f"{job.name} {table}")
    return derive(dq.keep_passed(bronze, rules))


def gated_layer(job: Job, bronze: DataFrame, rules: Sequence[dq.Rule], threshold: float,
                derive: Callable[[DataFrame], DataFrame], table: str = "silver",
                key_checks: Sequence[dq.KeyCheck] = ()) -> DataFrame:
    """Store the rows of ``gated_rows``; a failed gate leaves the current table as it is."""
    return job.store(gated_rows(job, bronze, rules, threshold, derive, table, key_checks), table)
