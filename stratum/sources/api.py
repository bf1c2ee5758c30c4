"""REST ingestion as a distributed job.

Instead of a driver loop that calls an HTTP endpoint once per key, the keys are
a table and each executor fetches the payloads of its own partition. The
``fetch`` callable is supplied by the caller, which also owns endpoints and
credentials; it receives one key and returns the response body as text (or
``None`` on a timeout).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "key string, fetched_at timestamp, payload string"


def ingest_api(keys: DataFrame, key_column: str, fetch: Callable[[str], str | None],
               partitions: int | None = None) -> DataFrame:
    """Fetch one JSON document per key; returns ``(key, fetched_at, payload)``."""
    frame = keys.select(F.col(key_column).cast("string").alias("key"))
    if partitions:
        frame = frame.repartition(partitions)

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stamps, bodies = [], []
            for key in batch["key"]:
                stamps.append(pd.Timestamp.now(tz="UTC"))
                bodies.append(fetch(key))
            yield pd.DataFrame({"key": batch["key"], "fetched_at": stamps, "payload": bodies})

    return frame.mapInPandas(fetch_batches, PAYLOAD_SCHEMA)
