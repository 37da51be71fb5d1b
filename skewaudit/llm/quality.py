"""Text quality by histogram gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewaudit.llm.storage import stored
from skewaudit.llm.words import chunks, shingle_sets, word_hashes

KINDS = ["lower", "upper", "digit", "space", "line_end", "stop", "quote", "bar", "symbol", "accented"]
STATISTICS = [
    "log_chars", "log_words", "log_lines", *KINDS,
    "word_length", "distinct_words", "distinct_pairs", "distinct_fives", "distinct_lines", "line_length", "upper_per_lower", "entropy",
]


@cache
def _kinds() -> np.ndarray:
    table = np.full(0x10000, KINDS.index("accented"))
    for code in range(128):
        c = chr(code)
        table[code] = KINDS.index(
            "lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit() else "line_end" if c == "\n"
            else "space" if c.isspace() else "stop" if c in ".,;:!?" else "quote" if c in "'\"()-" else "bar" if c in "|_=<>/\\" else "symbol"
        )
    return table


def statistics(texts: list[str]) -> np.ndarray:
    """A row of STATISTICS for each text; shares of an empty text are 0."""
    sizes = np.array([len(text) for text in texts])
    codes = np.minimum(np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32), 0xFFFF)
    owner = np.repeat(np.arange(len(texts)), sizes)
    kinds = np.bincount(owner * len(KINDS) + _kinds()[codes], minlength=len(texts) * len(KINDS)).reshape(-1, len(KINDS))
    shares = kinds / np.maximum(sizes, 1)[:, None]
    letters = np.bincount(owner * 128 + (codes & 127), minlength=len(texts) * 128).reshape(-1, 128) / np.maximum(sizes, 1)[:, None]
    entropy = -(letters * np.log(letters, where=letters > 0, out=np.zeros_like(letters))).sum(axis=1)
    _, bounds = word_hashes(texts)
    words = np.diff(bounds)
    distinct = [np.diff(shingle_sets(texts, width)[1]) / np.maximum(words - width + 1, 1) for width in (1, 2, 5)]
    lines = [[line for line in text.split("\n") if line] for text in texts]
    n_lines = np.array([len(x) for x in lines])
    return np.column_stack(
        [
            np.log1p(sizes), np.log1p(words), np.log1p(n_lines), shares,
            (sizes - kinds[:, KINDS.index("space")]) / np.maximum(words, 1), *distinct,
            np.array([len(set(x)) for x in lines]) / np.maximum(n_lines, 1), sizes / np.maximum(n_lines, 1),
            kinds[:, KINDS.index("upper")] / (kinds[:, KINDS.index("lower")] + 1), entropy,
        ]
    ).astype(np.float32)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in chunks(text.as_py() for text in batch.column(1)):
            values = statistics(texts)
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(STATISTICS), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), rows], ["doc_id", "statistics"])
            at += len(texts)


def document_statistics(docs: DataFrame) -> DataFrame:
    """STATISTICS of each text of ``docs`` (doc_id, text) as an array; a null text counts as empty."""
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, "doc_id long, statistics array<float>"), "statistics")


@dataclass
class BoostedTrees:
    """Trees of one depth as flat arrays: node ``k`` of a row has the children ``2k + 1`` and ``2k + 2``."""

    start: float
    columns: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 150, depth: int = 5, rate: float = 0.1, bins: int = 64, least: float = 5.0) -> BoostedTrees:
        """Logistic boosting. Each split is chosen from sums of gradients in ``bins`` quantile bins per column."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
        n_columns, inner = x.shape[1], 2**depth - 1
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        start = float(np.log(mean / (1 - mean)))
        margin = np.full(len(y), start)
        columns, limits, values = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            gradient, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), dtype=int)
            for level in range(depth):
                first, n = 2**level - 1, 2**level
                place = ((node - first)[:, None] * n_columns + np.arange(n_columns)) * bins + binned
                g, h = (np.bincount(place.ravel(), np.repeat(w, n_columns), n * n_columns * bins).reshape(n, n_columns, bins).cumsum(axis=2) for w in (gradient, curve))
                all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain[(h < least) | (all_h - h < least)] = 0
                best = gain.reshape(n, -1).argmax(axis=1)
                useful = gain.reshape(n, -1)[np.arange(n), best] > 1e-6
                column, cut = best // bins, best % bins
                columns[tree, first : first + n] = column
                limits[tree, first : first + n] = [cuts[c][k] if ok else np.inf for c, k, ok in zip(column, cut, useful)]
                own = node - first
                node = 2 * node + 1 + (useful[own] & (binned[np.arange(len(y)), column[own]] > cut[own]))
            leaf = node - inner
            values[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
            margin += values[tree, leaf]
        return cls(start, columns, limits, values)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1, for all rows at once."""
        margin, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.columns.shape[1]
        for columns, limits, values in zip(self.columns, self.limits, self.values):
            node = np.zeros(len(x), dtype=int)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, columns[node]] > limits[node])
            margin += values[node - inner]
        return 1 / (1 + np.exp(-margin))


def train(measured: DataFrame, labels: DataFrame, most_rows: int = 40_000) -> BoostedTrees:
    """A classifier from statistics and ``labels`` (doc_id, quality: 0 or 1) of the same documents.

    If more than ``most_rows`` documents are labelled, a random share of about that many, chosen
    by doc_id, is used. Labels other than 0 and 1 don't count. Without labels the score is 0.5.
    """
    labels = labels.select("doc_id", "quality").where("quality in (0, 1)")
    share = most_rows / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = measured.join(chosen, "doc_id").orderBy("doc_id").select("statistics", "quality").toPandas()
    if rows.empty:
        return BoostedTrees(0.0, *(np.zeros((0, n)) for n in (1, 1, 2)))
    return BoostedTrees.fit(np.stack(rows["statistics"]), rows["quality"].to_numpy(float))


def _score(batches: Iterator[pa.RecordBatch], model: BoostedTrees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.predict(x))], ["doc_id", "score"])


def score(measured: DataFrame, model: BoostedTrees) -> DataFrame:
    """One row per row of ``measured``: doc_id and score, the probability that the quality is 1."""
    return measured.select("doc_id", "statistics").mapInArrow(partial(_score, model=model), "doc_id long, score double")
