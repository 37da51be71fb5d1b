"""Packing of documents' token ids into sequences of one length, as a cutting-stock problem.

Documents are cut into full sequences and a rest. The rests' histogram of lengths is the
demand; a pattern says how many rests of each length share a sequence. A linear program picks
the patterns, and column generation feeds it: a knapsack over the program's prices finds the
pattern that helps most. Only the histogram and the patterns, bounded by the sequence length,
reach the driver. Lengths count in units of a few ids there, rounded up, which keeps the program
small and costs about 0.3 percent of padding.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewaudit.llm.storage import stored
from skewaudit.llm.tokens import shared_encoder

PIECES = "doc_id long, doc_tokens long, start long, length int, size int, part int, nth long, ids binary"

Pattern = tuple[tuple[int, int], ...]  # (length, times), in descending order of length


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, unit: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, seen, part = shared_encoder(tokenizer, end_id), Counter(), TaskContext.get().partitionId()
    names = [column.split()[0] for column in PIECES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        rows, held = [], 0
        texts = (text.as_py() for text in batch.column(1))
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
            for k in range(0, len(ids), 4 * capacity):
                piece = ids[k : k + 4 * capacity]
                length = len(piece) // 4
                size = -(-length // unit)
                kind = size, length == capacity
                rows.append((doc_id, len(ids) // 4, k // 4, length, size, part, seen[kind], piece))
                seen[kind] += 1
                held += len(piece)
            if held > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits ``capacity``: an unbounded knapsack, by dynamic programming.

    ``lengths`` ascend. Returns its value and how often it has each length.
    """
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fit = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fit[room]:
            worth = value[room - lengths[: fit[room]]] + prices[: fit[room]]
            k = int(worth.argmax())
            if worth[k] > value[room]:
                value[room], chosen[room] = worth[k], k
    times, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            times[chosen[room]] += 1
            room -= lengths[chosen[room]]
    return float(value[capacity]), times


def fractional_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float) -> list[tuple[np.ndarray, float]]:
    """Patterns that cover the demand exactly with nearly the fewest sequences, in fractions.

    A revised simplex over patterns made on demand. It ends when the optimum is proven to be
    less than ``gap`` (a share) below the solution.
    """
    first = capacity // lengths
    # Slightly uneven demand keeps the simplex from stalling on ties.
    demand = demand * (1 + 1e-3 * np.random.default_rng(0).random(len(demand)))
    columns = [np.eye(1, len(lengths), k)[0] * n for k, n in enumerate(first)]
    inverse, amount = np.diag(1.0 / first), demand / first
    for _ in range(50 * len(lengths)):
        prices = inverse.sum(axis=0)
        value, times = best_pattern(lengths, prices, capacity)
        if value <= 1 + gap:  # the optimum is at least the solution divided by this value
            break
        change = inverse @ times
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        amount -= step * change
        amount[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[out] = times
    return list(zip(columns, np.maximum(amount, 0)))


def plan_patterns(histogram: dict[int, int], capacity: int, gap: float = 0.002) -> list[tuple[Pattern, int]]:
    """Patterns with the number of sequences of each, which together use every rest exactly once.

    The linear program's solution is rounded down. What that leaves, less than one sequence per
    pattern, is filled from the longest rest down; each such step uses up one length at least.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    left = np.array([histogram[n] for n in lengths.tolist()])
    found: list[tuple[Pattern, int]] = []

    def take(times: np.ndarray, count: int) -> None:
        if count:
            found.append((tuple((int(lengths[k]), int(times[k])) for k in np.flatnonzero(times)[::-1]), count))
            left[:] -= times.astype(left.dtype) * count

    for times, amount in fractional_patterns(lengths, left.astype(float), capacity, gap):
        used = times > 0
        take(times, min(int(amount + 1e-6), int((left[used] // times[used]).min())))
    while left.any():
        times, room = np.zeros(len(lengths), dtype=left.dtype), capacity
        while (fitting := np.flatnonzero((left > times) & (lengths <= room))).size:
            k = fitting[-1]
            n = min(left[k] - times[k], room // lengths[k])
            times[k] += n
            room -= n * lengths[k]
        used = times > 0
        take(times, int((left[used] // times[used]).min()))
    return found


def _slots(patterns: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each pattern and size: which ranks of the size it takes, the first sequence and the place there."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, count in patterns:
        place = 0
        for size, times in pattern:
            rows.append((size, taken[size], taken[size] + count * times, times, sequence, place))
            taken[size] += count * times
            place += times
        sequence += count
    return rows


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, unit: int = 4, end_id: int = 0) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: doc_id, doc_tokens, start, length, sequence_id,
    offset (in the sequence) and ids (little-endian unsigned 32-bit integers). Sequence numbers
    are unique, not gapless. ``capacity`` is a multiple of ``unit``. A null text counts as empty
    and has only the end id; repeated rows are all packed, also those with the same or no
    doc_id; an empty table gives no rows.
    """
    cut = partial(_pieces, tokenizer=tokenizer, capacity=capacity, unit=unit, end_id=end_id)
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES), "pieces")
    rests = pieces.where(F.col("length") < capacity)

    counts = rests.groupBy("size", "part").agg(F.count("*").alias("n"))
    histogram = {row["size"]: row["n"] for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    patterns = plan_patterns(histogram, capacity // unit)
    slots = docs.sparkSession.createDataFrame(
        _slots(patterns), "slot_size int, first long, beyond long, times long, first_sequence long, first_place long"
    )

    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = (
        rests.select("size", "part", "nth", "length")
        .join(earlier, ["size", "part"])
        .withColumn("rank", F.col("earlier") + F.col("nth"))
    )
    # The slots are bounded by the capacity: a few for each of at most capacity / unit sizes and as many patterns.
    fits = (F.col("size") == F.col("slot_size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("beyond"))
    within = F.col("rank") - F.col("first")
    ahead = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranked.join(F.broadcast(slots), fits)
        .select(
            "size", "part", "nth", "length",
            (F.col("first_sequence") + F.floor(within / F.col("times"))).alias("sequence_id"),
            (F.col("first_place") + within % F.col("times")).alias("place"),
        )
        .select("size", "part", "nth", "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
    )
    columns = ["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"]
    numbered = F.lit(sum(n for _, n in patterns)) + F.shiftleft(F.col("part").cast("long"), 33) + F.col("nth")
    full = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": numbered, "offset": F.lit(0).cast("long")})
    return full.select(columns).unionByName(rests.join(placed, ["size", "part", "nth"]).select(columns))
