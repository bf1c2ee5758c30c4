"""Document fingerprints that keep a fixed share of all shingle hashes.

A sketch holds every hash of a five-word shingle that lies below a fixed
fraction of the hash range. Its size follows the document's, so the overlap of
two sketches estimates how much of the shorter document the longer one holds,
however unequal they are. The sketch of a union is the union of the sketches. Only a text
without any hash below the fraction, which is short, keeps its smallest one.

Everything runs as built-in column functions. A null text counts as empty and,
like any text under five words, is one shingle of the words it has. Equal
texts have equal sketches. Other columns of the input pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 2  # large enough for texts of a few words


def with_sketch(df: DataFrame, text: str, name: str, fraction: float = FRACTION) -> DataFrame:
    """Add the sketch of column ``text`` as a sorted array of hashes called ``name``."""
    words, kept = f"__{name}_words", f"__{name}_hashes"
    bound = int(fraction * 2**64) - 2**63  # hashes are signed

    def shingle(i: Column) -> Column:
        return F.xxhash64(*(F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)))

    # Three steps, so that the words are split and hashed once a document.
    split = F.split(F.trim(F.coalesce(F.col(text), F.lit(""))), r"\s+")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    return (df.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
            .withColumn(kept, F.transform(starts, shingle))
            .withColumn(name, F.array_sort(F.array_distinct(F.filter(kept, lambda h: h < bound))))
            .withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(F.array_min(kept))))
            .drop(words, kept))


def containment(a: str, b: str) -> Column:
    """Estimated share (0 to 1) of the smaller document that the other contains."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def text_form(sketch: str) -> Column:
    """A sketch as text: 16 hexadecimal digits a hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
