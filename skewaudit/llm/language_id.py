"""Language identification by character language models with interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewaudit.llm.storage import stored
from skewaudit.llm.words import chunks

#: Letters become one of 63 symbols, all else becomes symbol 0, and a run of it counts once. So
#: there are at most 64 ** ORDER different character sequences, whatever the size of the corpus.
BITS, ORDER = 6, 4
UNKNOWN = "und"
#: A text fits up to this many times the distance from the median to the upper quartile. Texts in two languages or
#: full of tables stay below it, random letters above. A language of fewer than FEWEST texts has the limit of all.
LIMIT, FEWEST = 20, 40


@cache
def _symbols() -> np.ndarray:
    """The symbol of each character: a to z have their own, and so do neighbouring letters of any script. There are no letters beyond."""
    table = np.zeros(0x34000, dtype=np.uint32)
    for code in range(len(table) - 1):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def letter_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of ORDER symbols that end at each letter or gap of the texts, and the index of each one's text."""
    pad = " " * (ORDER - 1)
    codes = np.frombuffer("".join(pad + text for text in texts).encode("utf-32-le"), dtype=np.uint32)
    sizes = np.array([len(text) + len(pad) for text in texts])
    symbols = _symbols()[np.minimum(codes, len(_symbols()) - 1)]
    padding = np.zeros(len(codes), dtype=bool)
    for k in range(len(pad)):
        padding[np.cumsum(sizes) - sizes + k] = True
    keep = padding | (symbols > 0)
    keep[1:] |= symbols[:-1] > 0
    symbols, padding, owner = symbols[keep], padding[keep], np.repeat(np.arange(len(texts)), sizes)[keep]
    grams = symbols.copy()
    for k in range(1, ORDER):
        grams[k:] |= symbols[:-k] << np.uint32(BITS * k)
    return grams[~padding], owner[~padding]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the sequences by language, summed over the whole partition."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        languages, at = batch.column(0).to_pylist(), 0
        for texts in chunks(text.as_py() for text in batch.column(1)):
            grams, owner = letter_sequences(texts)
            here = np.array(languages[at : at + len(texts)])[owner]
            at += len(texts)
            for language in set(here.tolist()):
                found, n = np.unique(grams[here == language], return_counts=True)
                old, old_n = counts.get(language, (found[:0], n[:0]))
                merged, place = np.unique(np.concatenate([old, found]), return_inverse=True)
                counts[language] = merged, np.bincount(place, np.concatenate([old_n, n])).astype(np.int64)
    for language, (grams, n) in counts.items():
        yield pa.RecordBatch.from_pydict({"language": [language] * len(grams), "gram": grams.astype(np.int64), "n": n})


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def certainty(n: np.ndarray) -> np.ndarray:
    """How much a text of ``n`` symbols says about its mean: chance evens out with length, an odd style or topic doesn't."""
    return np.sqrt(np.minimum(n, 1000))


@dataclass
class LanguageModels:
    """Models of all languages in shared sorted arrays.

    For each order there are the known sequences with the logarithm of their last symbol's
    probability, and their contexts with that of the weight that falls to the shorter sequence.
    """

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    chances: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)
    #: By language: usual cross-entropy of known texts, and the largest excess times its certainty that fits.
    usual: np.ndarray | None = None
    tolerance: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """From counts of whole sequences by language. Shorter sequences count once for each symbol seen before them."""
        languages = sorted(counts["language"].unique())
        model = cls(languages)
        grams, place = np.unique(counts["gram"].to_numpy().astype(np.uint32), return_inverse=True)
        table = np.zeros((len(grams), len(languages)))
        table[place, np.searchsorted(languages, counts["language"].to_numpy(str))] = counts["n"]
        levels = [(grams, table)]
        for order in range(ORDER - 1, 0, -1):
            grams, place = np.unique(levels[0][0] & np.uint32((1 << BITS * order) - 1), return_inverse=True)
            table = np.zeros((len(grams), len(languages)))
            np.add.at(table, place, levels[0][1] > 0)
            levels.insert(0, (grams, table))
        for grams, table in levels:
            once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
            discount = (once + 1) / (once + 2 * twice + 2)
            contexts, place = np.unique(grams >> np.uint32(BITS), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, place, table)
            np.add.at(kinds, place, table > 0)
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            shorter = np.exp(model.log_chances(grams))
            chance = np.maximum(table - discount, 0) / np.maximum(total, 1)[place] + weight[place] * shorter
            model.grams.append(grams)
            model.chances.append(np.log(chance).astype(np.float32))
            model.contexts.append(contexts)
            model.weights.append(np.log(weight).astype(np.float32))
        return model

    def log_chances(self, grams: np.ndarray, order: int | None = None) -> np.ndarray:
        """The logarithm of each sequence's last symbol's probability, by language."""
        order = len(self.grams) if order is None else order
        if order == 0:
            return np.full((len(grams), len(self.languages)), -BITS * np.log(2), dtype=np.float32)
        grams = grams & np.uint32((1 << BITS * order) - 1)
        at, known = _find(self.grams[order - 1], grams)
        found = self.chances[order - 1][at]
        if not known.all():
            new = grams[~known]
            at, seen = _find(self.contexts[order - 1], new >> np.uint32(BITS))
            found[~known] = self.log_chances(new, order - 1) + np.where(seen[:, None], self.weights[order - 1][at], 0)
        return found

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Language, score, cross-entropy per symbol, number of symbols and whether the text fits the language."""
        grams, owner = letter_sequences(texts)
        n = np.bincount(owner, minlength=len(texts))
        log = self.log_chances(grams)
        total = np.stack([np.bincount(owner, log[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
        entropy = -total / np.maximum(n, 1)[:, None]
        best = entropy.argmin(axis=1)
        rows = np.arange(len(texts))
        score = 1 / np.exp(total - total[rows, best][:, None]).sum(axis=1)
        out = pd.DataFrame({"lang_pred": np.array(self.languages, dtype=object)[best], "score": score, "entropy": entropy[rows, best], "n_symbols": n})
        out["fits"] = True if self.usual is None else (out["entropy"] - self.usual[best]) * certainty(n) <= self.tolerance[best]
        out.loc[n == 0, ["lang_pred", "score", "fits"]] = UNKNOWN, 0.0, False
        return out


PREDICTIONS = "doc_id long, lang_pred string, score double, entropy double, n_symbols long, fits boolean"


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in chunks(text.as_py() for text in batch.column(1)):
            found = model.predict(texts)
            found.insert(0, "doc_id", batch.column(0).slice(at, len(texts)).to_pandas(integer_object_nulls=True))
            at += len(texts)
            schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("n_symbols", pa.int64()), ("fits", pa.bool_())])
            yield pa.RecordBatch.from_pandas(found, schema, preserve_index=False)


def _labelled(examples: DataFrame) -> DataFrame:
    return examples.select(F.col("lang").alias("language"), "text").where("language is not null and text is not null")


def _first_half() -> Column:
    """True for about half of all texts; copies of a text are on the same side."""
    return F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1_000_000)) < 500_000


def _counts(examples: DataFrame) -> pd.DataFrame:
    counts = examples.mapInArrow(_count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    # At most 64 ** ORDER sequences for each language.
    return counts.toPandas()


def _recognise(batches: Iterator[pa.RecordBatch], model: LanguageModels) -> Iterator[pa.RecordBatch]:
    """Cross-entropy and certainty of the texts to which the model gives their own label."""
    for batch in batches:
        at = 0
        for texts in chunks(text.as_py() for text in batch.column("text")):
            found, rows = model.predict(texts), batch.slice(at, len(texts))
            at += len(texts)
            own = (found["n_symbols"] > 0) & (found["lang_pred"] == np.array(rows.column("language").to_pylist(), dtype=object))
            columns = [rows.column("language"), rows.column("text_hash"), pa.array(found["entropy"]), pa.array(certainty(found["n_symbols"].to_numpy()))]
            yield pa.RecordBatch.from_arrays(columns, ["language", "text_hash", "entropy", "certainty"]).filter(pa.array(own.to_numpy(bool)))


def _recognised(model: LanguageModels, examples: DataFrame) -> DataFrame:
    """Those of ``examples`` that ``model``, which has counted none of them, gives their own label. Copies count once."""
    schema = "language string, text_hash long, entropy double, certainty double"
    if not model.languages:
        return examples.sparkSession.createDataFrame([], schema)
    hashed = examples.select("language", F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(partial(_recognise, model=model), schema).dropDuplicates(["language", "text_hash"])


def _calibrate(model: LanguageModels, known: DataFrame) -> LanguageModels:
    """Set what fits from all ``known`` texts, as :func:`_recognised` gives them.

    The limit of a language is its median excess over the usual cross-entropy and LIMIT times the distance from there to
    the upper quartile, so rubbish among the examples doesn't move it unless it is a large part of them. Figures are
    rounded, which bounds the number of different ones that a quantile is found among.
    """
    known = stored(known, "known-languages")
    # A row per language, and one for all of them without a name.
    usual = {row["language"]: row["usual"] for row in known.rollup("language").agg(F.percentile(F.round("entropy", 4), 0.5).alias("usual")).collect()}
    if usual.get(None) is None:
        return model
    model.usual = np.array([usual.get(language, usual[None]) for language in model.languages])
    own = known.sparkSession.createDataFrame([(language, value) for language, value in usual.items() if language is not None], "language string, usual double")
    excess = F.round((F.col("entropy") - F.col("usual")) * F.col("certainty"), 3)
    spread = known.join(F.broadcast(own), "language").rollup("language").agg(F.count("*").alias("n"), F.percentile(excess, [0.5, 0.75]).alias("quartiles"))
    limits = {row["language"]: (row["n"], row["quartiles"][0] + LIMIT * (row["quartiles"][1] - row["quartiles"][0])) for row in spread.collect()}
    common = limits[None][1]
    model.tolerance = np.array([limit if n >= FEWEST else common for n, limit in (limits.get(language, (0, common)) for language in model.languages)])
    return model


def train(examples: DataFrame) -> LanguageModels:
    """Language models from ``examples`` (text, lang); rows without either don't count.

    All texts are counted for the models. All of them also set how far a text that fits may
    exceed its language's usual cross-entropy, where a short text may exceed it by more than a
    long one: a text that was counted always seems likely, so each half of the texts is judged by models of
    the other half. Without any letters to learn from, there is no language and every text is unknown.
    """
    examples, first = _labelled(examples), _first_half()
    one, other = examples.where(first), examples.where(~first)
    counts = [_counts(half) for half in (one, other)]
    by_one, by_other = map(LanguageModels.fit, counts)
    model = LanguageModels.fit(pd.concat(counts).groupby(["language", "gram"], as_index=False)["n"].sum())
    return _calibrate(model, _recognised(by_one, other).unionByName(_recognised(by_other, one)))


def identify(docs: DataFrame, model: LanguageModels) -> DataFrame:
    """The language of each text of ``docs`` (doc_id, text): that with the lowest cross-entropy per symbol.

    ``score`` is its probability if all languages are equally likely; ``fits`` is false for a text
    that no language explains well. A null text or one without letters is ``und``, with score 0,
    and doesn't fit. Every row gives one row, repeated ones and those without a doc_id too.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if not model.languages:
        return docs.selectExpr("doc_id", f"'{UNKNOWN}' lang_pred", "0D score", "0D entropy", "0L n_symbols", "false fits")
    return docs.mapInArrow(partial(_predict, model=model), PREDICTIONS)


def _keep(batches: Iterator[pa.RecordBatch], model: LanguageModels, unjudged: frozenset[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, place = 0, batch.schema.get_field_index("lang")
        for texts in chunks(text.as_py() for text in batch.column("text")):
            found, rows = model.predict(texts), batch.slice(at, len(texts))
            labels = np.array(rows.column(place).to_pylist(), dtype=object)
            own = np.array([label in unjudged for label in labels]) & (found["n_symbols"] > 0).to_numpy()
            languages = pa.array(np.where(own, labels, found["lang_pred"]), batch.schema.field(place).type)
            yield rows.set_column(place, batch.schema.field(place), languages).filter(pa.array(own | found["fits"].to_numpy(bool)))
            at += len(texts)


def keep_identified(docs: DataFrame, model: LanguageModels, unjudged: frozenset[str] = frozenset()) -> DataFrame:
    """The rows of ``docs`` whose text fits a language, with that language as ``lang``; other columns stay.

    Texts with letters stay as they are if their label is in ``unjudged``.
    """
    return docs.mapInArrow(partial(_keep, model=model, unjudged=unjudged), docs.schema) if model.languages else docs.where(F.col("lang").isin(*unjudged))


def keep_explained(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang and others) that the rest of the same table explains, with the language found as ``lang``.

    A text that was counted for a model always seems likely to it. So the texts are halved, and
    each half is judged by models that have counted all of the other half, and no text of its own. Labels of fewer than
    twice FEWEST rows are too rare to learn from, so their texts are not judged. Without any label
    there is nothing to judge by, and all rows stay.
    """
    # One row per language.
    rows = dict(docs.where("text is not null and lang is not null").groupBy("lang").count().collect())
    if not rows:
        return docs
    rare = frozenset(language for language, n in rows.items() if n < 2 * FEWEST)
    first = _first_half()
    one, other = docs.where(first), docs.where(~first)
    by_one, by_other = (LanguageModels.fit(_counts(_labelled(half))) for half in (one, other))
    _calibrate(by_one, _recognised(by_one, _labelled(other)))
    _calibrate(by_other, _recognised(by_other, _labelled(one)))
    return keep_identified(one, by_other, rare).unionByName(keep_identified(other, by_one, rare))
