"""Document fingerprints that keep a fixed share of all shingle hashes.

A sketch holds every hash of a five-word shingle that lies below a fixed fraction of the hash
range. Its size follows the document's, so the share of a short text that a very long one
contains can be estimated, and the sketch of joined texts is made from their sketches. If no
hash is low enough, the lowest one is kept, which merging respects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, FRACTION = 5, 1 / 8


def _retained(hashes: Column, fraction: float) -> Column:
    low = F.filter(hashes, lambda h: h < int(2**64 * fraction) - 2**63)
    lowest = F.when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(hashes)
    return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(lowest)


def with_sketch(df: DataFrame, text: str, name: str, width: int = WIDTH, fraction: float = FRACTION) -> DataFrame:
    """``df`` with the sketch of the column ``text`` as a new column ``name``: ascending hashes.

    Words lie between white space. A text of fewer than ``width`` words has one shingle, a null
    text or one without words has none, and equal texts have equal sketches.
    """
    words = f"{name}: words"
    spaced = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")
    df = df.withColumn(words, F.filter(spaced, lambda word: word != ""))
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    hashes = F.transform(starts, lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(width))))
    df = df.withColumn(name, F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<long>"))).drop(words)
    return df.withColumn(name, _retained(F.col(name), fraction))


def merged(one: Column, other: Column, fraction: float = FRACTION) -> Column:
    """The sketch of both documents together."""
    return _retained(F.array_sort(F.array_union(one, other)), fraction)


def containment(one: Column, other: Column) -> Column:
    """How much of the smaller document the other one contains, from 0 to 1; two without words are alike."""
    smaller = F.least(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other)) / smaller
    return F.when(smaller > 0, shared).otherwise((F.size(one) == F.size(other)).cast("double"))


def as_text(sketch: Column) -> Column:
    """The sketch as one string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
