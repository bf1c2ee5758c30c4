"""Format audit of the raw text columns that later serve as keys and groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import quality as dq
from stratum.plans.jobs import AUDIT_COLUMNS, Job
from stratum.plans.orders import decode_lines, landed_lines
from stratum.sources.readers import read_table

THRESHOLD = 0.05
# Whole-text forms: \z, unlike $, also refuses a final line break.
TRACK_ID = r"\A[0-9A-Za-z]{22}\z"
INVOICE_NO = r"\A[CA]?[0-9]+\z"
NAME = r"\A[A-Z][a-z]+\z"
NAMES = r"\A[A-Z][a-z]+( [A-Z][a-z]+)*\z"


def source_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per text format, each over all rows of its source; appended to the audit log."""
    job = Job(spark, "formats", source=data_dir)
    checks = [
        (read_table(spark, data_dir, "music_tracks"), dq.matches("track_id", TRACK_ID)),
        (read_table(spark, data_dir, "retail_invoices"), dq.matches("InvoiceNo", INVOICE_NO, "invoice_no_format")),
        (read_table(spark, data_dir, "staff"), dq.matches("department", NAME)),
        (decode_lines(landed_lines(spark, data_dir), job.stamp()), dq.matches("country", NAMES, "order_country_format")),
    ]
    audits = [dq.audit_rows(dq.profile(rows, [rule]), [rule], THRESHOLD) for rows, rule in checks]
    audit = reduce(DataFrame.unionByName, audits).withColumn("checked_at", job.stamp())
    return job.append_run(audit, "dq_audit").select(*AUDIT_COLUMNS)
