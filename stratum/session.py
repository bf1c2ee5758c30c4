"""Session defaults and the shared storage root every job writes under."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs rely on: UTC wall clock, adaptive execution with
# partition coalescing and skew-join splitting, and Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Session setting naming the folder under which jobs keep their tables. When
# unset, a ``stratum`` folder inside the cluster's checkpoint directory is used.
WAREHOUSE_CONF = "stratum.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "stratum",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local runs.

    On a cluster the folder must be a shared location named by
    ``spark.checkpoint.dir``; a machine-local folder would not survive the loss
    of the executor that wrote it, so none is invented there.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and stored layers")
    local = tempfile.mkdtemp(prefix="stratum-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which every job keeps its own root."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    root = f"{base}/stratum"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def source_key(source: str) -> str:
    """Folder name for one input location: its last path part plus a short hash."""
    location = source.rstrip("/")
    if "://" not in location:
        location = os.path.abspath(location)
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", location.rsplit("/", 1)[-1])[:40] or "input"
    return f"{tail}-{hashlib.sha1(location.encode('utf-8')).hexdigest()[:10]}"


def job_root(spark: SparkSession, job: str, source: str | None = None) -> str:
    """The root of one job, shared with no other job.

    With ``source`` (the input location) each input gets its own root, so the
    same job run over two inputs never mixes their tables.
    """
    root = f"{warehouse_root(spark)}/{job}"
    return root if source is None else f"{root}/{source_key(source)}"


def new_run_id() -> str:
    """Identifier of one run: sortable by start time, unique across runs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_instant() -> _dt.datetime:
    """One wall-clock instant for a whole run (ingestion and audit stamps)."""
    return _dt.datetime.now(_dt.timezone.utc)


def path_join(*parts: str) -> str:
    """Join storage path parts; works for local paths and URIs alike."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def data_path(data_dir: str, table: str) -> str:
    """Location of one stored input table (one Parquet file or folder)."""
    candidate = path_join(data_dir, f"{table}.parquet")
    if "://" in candidate or os.path.exists(candidate):
        return candidate
    return path_join(data_dir, table)
