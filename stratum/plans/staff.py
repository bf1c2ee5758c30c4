"""Staff: employees paid strictly above the mean salary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.topk import above_mean
from stratum.plans.jobs import Job
from stratum.sources.readers import read_table

JOB = "staff"


def above_mean_of(staff: DataFrame) -> DataFrame:
    return above_mean(staff, "salary").withColumn("name_upper", F.upper("name"))


def above_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff paid above the mean salary, name upper-cased, highest salary first."""
    job = Job(spark, JOB, source=data_dir)
    staff = read_table(spark, data_dir, "staff")
    return job.store_sorted(above_mean_of(staff), "above_mean", [F.col("salary").desc(), F.col("id").asc()])
