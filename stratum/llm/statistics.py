"""Document statistics that classifiers of text quality use."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.workers import tidy

NAMES = ("length", "words", "upper", "digits", "spaces", "punctuation", "symbols", "word_length",
         "distinct_words", "top_word", "repeated_lines")

_UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = 1, 2, 3, 4, 5
_CLASSES = bytes(
    _UPPER if 65 <= b <= 90 else _DIGIT if 48 <= b <= 57 else _SPACE if b in b" \t\n\r\f\v"
    else _PUNCTUATION if b in b".,;:?'\"()-" else 0 if b >= 128 or 97 <= b <= 122 else _SYMBOL
    for b in range(256))


def _logit(part: float, whole: float) -> float:
    """Log odds of a share, smoothed by half a count."""
    return float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5)))


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one whole text, on scales close to normal."""
    text = text or ""
    classes = text.encode("utf-8", "replace").translate(_CLASSES)
    n = len(classes)
    words = Counter(text.split())
    total = words.total()
    lines = Counter(text.split("\n"))
    repeated = sum(len(line) * (k - 1) for line, k in lines.items())
    return [float(np.log1p(n)), float(np.log1p(total)),
            *(_logit(classes.count(c), n) for c in (_UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL)),
            float(np.log1p(n / max(total, 1))), _logit(len(words), total), _logit(max(words.values(), default=0), total),
            _logit(repeated, n)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and its statistics for every document (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", "x"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(tidy(run), "doc_id long, x array<double>"))
