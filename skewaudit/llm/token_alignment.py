"""How two tokenizers cut the same texts: where their tokens end together, and which tokens belong together in the whole corpus.

Every pair of tokens that end at the same byte is a link. Links are counted as in an external
sort. Tasks collect them with the places of their documents, sort them by pair and put them out
as compressed runs, one for each residue of the second token's id. A heap merges the runs of one
residue, a bounded number at a time, so pairs come in order: all of one second token's pairs
follow each other, which gives the highest count among them. The counts then go back to the runs,
which add them up for their own documents. No step holds more than a few runs of one residue.
"""

from __future__ import annotations

import gc
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewaudit.llm.storage import stored
from skewaudit.llm.token_counts import byte_characters
from skewaudit.llm.tokens import SPACE
from skewaudit.llm.words import chunks

#: Pieces of a text that starts with a space. Neither tokenizer has a token that reaches from one into the next.
SEGMENT = regex.compile(rf"[{SPACE}]*+[^{SPACE}]++(?:(?! )[{SPACE}][{SPACE}]*+[^{SPACE}]*+)*+|[{SPACE}]++")
REMEMBERED = 250_000
#: New segments that are encoded as one text.
TOGETHER = 500

RESIDUES, FAN_IN, RUN_LINKS = 16, 32, 2_000_000

ROWS = (
    "run long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "residue int, pairs binary, totals binary, members binary, places binary, times binary"
)
COUNTS = "residue int, pairs binary, totals binary"
SHARES = "run long, place int, n_best long, count_sum long"


class Aligner:
    """Aligns the tokens of ``space + text`` by a byte-level file of ``tokenizers`` (A) and a ``sentencepiece`` model (B), which adds the space.

    Strings of special tokens are ordinary text. Each distinct segment is aligned once while it is remembered.
    """

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        byte_of = {character: bytes([byte]) for byte, character in enumerate(byte_characters())}
        self.bytes_a = {i: b"".join(byte_of.get(c, b"?") for c in token) for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id("▁")
        self.widths_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.widths_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.widths_b = np.array(list(map(len, self.bytes_b)))
        #: How ids are written within a group and at the end of its side, first those of A, then those of B.
        self.first_b = 2 * len(self.widths_a)
        self.texts = [f"{i}{end}" for side, stop in ((self.widths_a, "|"), (self.widths_b, ";")) for i in range(len(side)) for end in (",", stop)]
        #: Segment: its groups, its links (pairs as 64-bit integers, B's id in the high half) and its tokens of A and of B; None if they lose bytes.
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def _learn(self, new: list[str]) -> None:
        """Align new segments. Those that end in no white space are encoded together, since tokens don't join them, and cut up again by their lengths."""
        joined = [segment for segment in new if segment[0] == " " and not segment[-1].isspace()]
        alone = [segment for segment in new if segment[0] != " " or segment[-1].isspace()]
        blocks = [joined[k : k + TOGETHER] for k in range(0, len(joined), TOGETHER)]
        texts = ["".join(block) for block in blocks]
        encoded_a = [encoding.ids for encoding in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        encoded_b = self.b.encode([text[1:] for text in texts], num_threads=1)
        segments, all_a, all_b = [], [], []
        for block, text, a, b in zip(blocks, texts, encoded_a, encoded_b):
            if b"".join(map(self.bytes_a.__getitem__, a)) == text.encode() == b"".join(map(self.bytes_b.__getitem__, b)):
                segments += block
                all_a += a
                all_b += b
            else:  # some segment loses bytes
                alone += block
        if segments:
            self._align_all(segments, np.array(all_a), np.array(all_b))
        encoded_a = self.a.encode_batch_fast(alone, add_special_tokens=False)
        encoded_b = self.b.encode([segment[1:] for segment in alone], num_threads=1)
        for segment, a, b in zip(alone, encoded_a, encoded_b):
            self.known[segment] = self._align(segment.encode(), a.ids, b if segment != " " else [self.space])

    def _align_all(self, segments: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Align many segments, given the tokens of all of them in a row."""
        ends_a, ends_b = np.cumsum(self.widths_a[a]), np.cumsum(self.widths_b[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        links = (b[last_b].astype("<i8") << 32 | a[last_a]).tobytes()

        # All tokens by group, A's before B's. The number of a token's text is twice its id, and 1 more at the end of its side of a group.
        place_a = np.arange(len(a)) + np.append(0, last_b + 1)[np.searchsorted(common, ends_a)]
        place_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(common, ends_b)]
        number = np.empty(len(a) + len(b), np.int64)
        number[place_a], number[place_b] = 2 * a, 2 * b + self.first_b
        number[place_a[last_a]] += 1
        number[place_b[last_b]] += 1
        texts = list(map(self.texts.__getitem__, number.tolist()))

        ends = np.cumsum([len(segment.encode()) for segment in segments])
        stops = (np.searchsorted(own, ends) + 1 for own in (common, ends_a, ends_b))
        link = at_a = at_b = 0
        for segment, stop, stop_a, stop_b in zip(segments, *(own.tolist() for own in stops)):
            self.known[segment] = "".join(texts[at_a + at_b : stop_a + stop_b])[:-1], links[8 * link : 8 * stop], stop_a - at_a, stop_b - at_b
            link, at_a, at_b = stop, stop_a, stop_b

    def _align(self, data: bytes, a: list[int], b: list[int]) -> tuple[str, bytes, int, int] | None:
        parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(parts_a) != data or b"".join(parts_b) != data:
            return None
        groups, links = [], []
        at_a = at_b = first_a = first_b = end_a = end_b = 0
        while at_a < len(a):
            # The side that is behind takes its next token.
            if end_a <= end_b:
                end_a += len(parts_a[at_a])
                at_a += 1
            while end_b < end_a:
                end_b += len(parts_b[at_b])
                at_b += 1
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[first_a:at_a]))}|{','.join(map(str, b[first_b:at_b]))}")
                links.append(b[at_b - 1] << 32 | a[at_a - 1])
                first_a, first_b = at_a, at_b
        return ";".join(groups), np.array(links, "<i8").tobytes(), len(a), len(b)

    def align(self, texts: list[str]) -> Iterator[tuple[str, bytes, int, int]]:
        """The groups, links and numbers of tokens of each text; all are empty for an empty text and for one that a tokenizer changes."""
        split = [SEGMENT.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn([segment for segment in set().union(*split) if segment not in self.known])
        for segments in split:
            found = [self.known[segment] for segment in segments]
            if not found or None in found:
                yield "", b"", 0, 0
            else:
                groups, links, n_a, n_b = zip(*found)
                yield ";".join(groups), b"".join(links), sum(n_a), sum(n_b)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(data: bytes, dtype: str = "<i8") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [column.split() for column in ROWS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in rows], types[kind]) for name, kind in fields], [name for name, _ in fields])


def _runs(run: int, links: list[bytes]) -> Iterator[dict]:
    """The links of a run's documents, sorted by pair: each pair once for each document, with the times that it has it."""
    pairs = np.frombuffer(b"".join(links), "<i8")
    places = np.repeat(np.arange(len(links), dtype="<i4"), [len(own) // 8 for own in links])
    order = np.argsort(pairs, kind="stable")
    pairs, places = pairs[order], places[order]
    new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (places[1:] != places[:-1]))[: len(pairs)])
    times = np.diff(np.append(new, len(pairs))).astype("<i4")
    pairs, places = pairs[new], places[new]
    for residue in range(RESIDUES):
        own = (pairs >> 32) % RESIDUES == residue
        distinct, first = np.unique(pairs[own], return_index=True)
        if len(distinct):
            members = np.diff(np.append(first, own.sum())).astype("<i4")
            yield {
                "run": run, "residue": residue, "pairs": _packed(distinct), "totals": _packed(np.add.reduceat(times[own].astype("<i8"), first)),
                "members": _packed(members), "places": _packed(places[own]), "times": _packed(times[own]),
            }


def _collect(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str, run_links: int) -> Iterator[pa.RecordBatch]:
    """A row for each document and one for each residue of each run."""
    gc.disable()  # nothing here refers to itself, and looking through all that is remembered takes long
    try:
        aligner, run, links, held = Aligner(path_a, path_b), TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            at = 0
            for texts in chunks(text.as_py() for text in batch.column(1)):
                rows = []
                for doc_id, (groups, own, n_a, n_b) in zip(batch.column(0).slice(at, len(texts)).to_pylist(), aligner.align(texts)):
                    digest = sha256(groups.encode()).hexdigest() if groups else ""
                    rows.append({"run": run, "place": len(links), "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": len(own) // 8, "groups_sha256": digest})
                    links.append(own)
                    held += len(own) // 8
                    if held >= run_links:
                        yield _batch(rows)
                        rows = []
                        yield from (_batch([row]) for row in _runs(run, links))
                        run, links, held = run + 1, [], 0
                yield _batch(rows)
                at += len(texts)
        yield from (_batch([row]) for row in _runs(run, links))
    finally:
        gc.enable()


def _entries(pairs: bytes, totals: bytes) -> Iterator[tuple[int, int]]:
    keys, counts = _unpacked(pairs), _unpacked(totals)
    for at in range(0, len(keys), 10_000):
        yield from zip(keys[at : at + 10_000].tolist(), counts[at : at + 10_000].tolist())


def merged_counts(runs: Iterable[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of some runs in ascending order, and their counts summed over the runs."""
    summed = ((pair, sum(map(itemgetter(1), entries))) for pair, entries in groupby(heapq.merge(*(_entries(*run) for run in runs)), itemgetter(0)))
    table = np.fromiter(summed, np.dtype([("pair", "<i8"), ("total", "<i8")]))
    return table["pair"], table["total"]


def _merge(runs: pd.DataFrame) -> pd.DataFrame:
    pairs, totals = merged_counts(zip(runs["pairs"], runs["totals"]))
    return pd.DataFrame({"residue": [runs["residue"].iloc[0]], "pairs": [_packed(pairs)], "totals": [_packed(totals)]})


def pair_counts(runs: DataFrame, fan_in: int) -> DataFrame:
    """One run for each residue with the counts of the whole corpus, from ``runs`` (residue, pairs, totals). Each round merges about ``fan_in`` of them."""
    while True:
        most = runs.groupBy("residue").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
        share = F.floor(F.rand(7) * -(-most // fan_in)) if most > fan_in else F.lit(0)
        runs = stored(runs.withColumn("share", share).groupBy("residue", "share").applyInPandas(_merge, COUNTS), "pair-counts")
        if most <= fan_in:
            return runs


def _give_back(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """What the corpus-wide counts of its links add up to for each document of some runs."""
    found = []
    if len(runs):
        pairs, totals = _unpacked(counts["pairs"].iloc[0]), _unpacked(counts["totals"].iloc[0])
        token = pairs >> 32
        starts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        highest = np.repeat(np.maximum.reduceat(totals, starts), np.diff(np.append(starts, len(pairs))))
        for row in runs.itertuples():
            at = np.repeat(np.searchsorted(pairs, _unpacked(row.pairs)), _unpacked(row.members, "<i4"))
            places, times = _unpacked(row.places, "<i4"), _unpacked(row.times, "<i4").astype("<i8")
            n_best, count_sum = np.zeros((2, places.max() + 1), "<i8")
            np.add.at(n_best, places, times * (totals[at] == highest[at]))
            np.add.at(count_sum, places, times * totals[at])
            held = np.flatnonzero(count_sum)
            found.append(pd.DataFrame({"run": row.run, "place": held.astype("int32"), "n_best": n_best[held], "count_sum": count_sum[held]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["run", "place", "n_best", "count_sum"]).astype({"run": "int64", "place": "int32", "n_best": "int64", "count_sum": "int64"})


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, run_links: int = RUN_LINKS, fan_in: int = FAN_IN) -> DataFrame:
    """How the tokens of each text of ``docs`` (doc_id, text) by two tokenizers line up; see :class:`Aligner`.

    Returns doc_id, n_a and n_b (tokens), n_groups (the shortest pieces of text that both end
    together), n_links, n_best (links whose pair is the most frequent one of its B token in the
    corpus, ties included), count_sum (of the corpus-wide counts of the links' pairs) and
    groups_sha256. A null or empty text, and one that a tokenizer doesn't give back byte for
    byte, has zeros and an empty hash. Repeated rows and rows without a doc_id count and give a
    row each; an empty table gives none.
    """
    collected = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_collect, path_a=path_a, path_b=path_b, run_links=run_links), ROWS), "aligned")
    runs = collected.where("residue is not null")
    counts = pair_counts(runs.select("residue", "pairs", "totals"), fan_in)

    # Runs of one residue go to many tasks, each of which gets that residue's counts.
    shares = -(-runs.agg(F.count_distinct("run")).first()[0] // fan_in) or 1
    dealt = runs.select("run", "residue", "pairs", "members", "places", "times", F.pmod(F.xxhash64("run"), F.lit(shares)).cast("int").alias("share"))
    copied = counts.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    parts = dealt.groupBy("residue", "share").cogroup(copied.groupBy("residue", "share")).applyInPandas(_give_back, SHARES)
    sums = parts.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return collected.where("residue is null").join(sums, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
