"""Customer table versions: upsert of one version, state as of a version, history.

The state as of a version is a grouped ``max(struct(version, ...))`` per
customer (combined per task before the shuffle); the history's per-customer
window holds one row per version of that customer, so it is bounded by the
number of versions, not by the number of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.versions import as_of_version, upsert, version_history, versioned_rows
from stratum.plans.jobs import Job
from stratum.sources.readers import read_table

JOB = "customers"
STATE_COLUMNS = ["customer_id", "name", "tier", "country_code"]


def base(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_customers")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_updates")


def upsert_version(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Merge the changes of one version into the customer table; stored as a new table.

    A customer with two different change rows in that version stops the job
    before anything is written.
    """
    job = Job(spark, JOB, source=data_dir)
    source = (changes(spark, data_dir).where(F.col("version") == F.lit(version))
              .select(*STATE_COLUMNS, "updated_at"))
    merged = upsert(base(spark, data_dir), source, ["customer_id"],
                    source_only=["updated_at"], target_only=["signup_at"])
    merged = merged.select(*STATE_COLUMNS, "signup_at", "updated_at")
    return job.store(merged, f"merged/version={version}/run={job.run_id}")


def as_of(spark: SparkSession, data_dir: str, version: int = 10) -> DataFrame:
    """The customer table as it stood at ``version`` of the change history."""
    rows = versioned_rows(base(spark, data_dir), changes(spark, data_dir), STATE_COLUMNS)
    return as_of_version(rows, ["customer_id"], version).select(*STATE_COLUMNS, "version")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: customers inserted, customers updated, last change time."""
    rows = versioned_rows(base(spark, data_dir).withColumn("updated_at", F.lit(None).cast("timestamp")),
                          changes(spark, data_dir), [*STATE_COLUMNS, "updated_at"])
    return version_history(rows, ["customer_id"], "updated_at")


def periods_of(states: DataFrame) -> DataFrame:
    """One row per period in which a customer's name, tier and country stayed the same.

    ``states`` has a ``valid_from`` for every version. A version that changes
    none of the three continues the period before it.
    """
    in_order = Window.partitionBy("customer_id").orderBy("version")
    unchanged = F.lag("version").over(in_order).isNotNull()
    for column in STATE_COLUMNS[1:]:
        unchanged = unchanged & F.lag(column).over(in_order).eqNullSafe(F.col(column))
    return (states.withColumn("unchanged", unchanged).where(~F.col("unchanged"))
            .withColumns({"valid_to": F.lead("valid_from").over(in_order),
                          "is_current": F.lead("version").over(in_order).isNull()})
            .select(*STATE_COLUMNS[:1], "version", *STATE_COLUMNS[1:], "valid_from", "valid_to", "is_current"))


def periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state a customer ever had, with the period in which it held."""
    columns = [*STATE_COLUMNS, "valid_from"]
    return periods_of(versioned_rows(base(spark, data_dir).withColumnRenamed("signup_at", "valid_from"),
                                     changes(spark, data_dir).withColumnRenamed("updated_at", "valid_from"), columns))
