"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A sketch has a fixed number of coordinates. In each round every shingle of a document is hashed
to a coordinate and a value, and a coordinate keeps its smallest value of the first round that
reached it; the last rounds visit every coordinate in turn, so none stays empty. Two sketches
agree in a coordinate with a probability equal to the Jaccard similarity of the shingle sets.

Documents that agree in all coordinates of one band are candidates. Comparing all candidates
with each other would be quadratic in a group of copies, so each is compared with the most
typical document of its family first. Only documents that this leaves apart are compared with
all of the family, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewaudit.llm.components import connected_components
from skewaudit.llm.storage import stored
from skewaudit.llm.words import chunks, mix, shingle_sets

#: How probable it is at most that two sets share no band, though they are just similar enough.
MISSED = 2e-6
BLOCK_ROWS = 2000

SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
SETS = "node long, size long, shingles array<long>"


def bands_for(percent: int) -> tuple[int, int]:
    """Number and size of the bands that find sets of a similarity of ``percent`` in a hundred: 28 bands of 6 coordinates for 85.

    A band agrees with a probability of about a third then, so that far less similar sets rarely meet.
    """
    similarity = min(max(percent, 1), 99) / 100
    size = max(1, round(math.log(0.35) / math.log(similarity)))
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**size)), size


def similarity_sketches(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each set; the set ``k`` has the hashes from bound ``k`` to ``k + 1``.

    A coordinate's high bits are the round that filled it. Rows of empty sets have no meaning.
    """
    n, unset = len(bounds) - 1, np.uint64(2**64 - 1)
    sketch = np.full(n * size, unset)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    for round_ in range(2 * size):
        mixed = mix(hashes + np.uint64((round_ + 1) * 0xD1342543DE82EF95 % 2**64))
        place = (mixed >> np.uint64(32)) % np.uint64(size) if round_ < size else np.full(len(mixed), round_ - size)
        value = np.uint64(round_ << 32) | (mixed & np.uint64(0xFFFFFFFF))
        np.minimum.at(sketch, owner * size + place.astype(np.int64), value)
        open_ = (sketch.reshape(n, size) == unset).any(axis=1)[owner]
        hashes, owner = hashes[open_], owner[open_]
        if not len(hashes):
            break
    return sketch.reshape(n, size)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch], width: int, n_bands: int, band_size: int) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in SKETCHES.split(", ")]
    for batch in batches:
        at = 0
        for texts in chunks(text.as_py() for text in batch.column(1)):
            hashes, bounds = shingle_sets(texts, width)
            sketch = similarity_sketches(hashes, bounds, n_bands * band_size).reshape(-1, n_bands, band_size)
            keys = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), sketch.shape[:2])
            for k in range(band_size):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, :, k])
            totals = [np.concatenate([[np.uint64(0)], mix(hashes + np.uint64(s)).cumsum(dtype=np.uint64)]) for s in (1, 2)]
            n = np.diff(bounds)
            keys = np.where(n[:, None] > 0, keys, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, len(texts)),
                    pa.array(n.astype(np.int64)),
                    *(pa.array((t[bounds[1:]] - t[bounds[:-1]]).view(np.int64)) for t in totals),
                    _lists(np.ascontiguousarray(keys).ravel(), np.arange(len(texts) + 1) * n_bands),
                ],
                names,
            )
            at += len(texts)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in chunks(text.as_py() for text in batch.column(1)):
            hashes, bounds = shingle_sets(texts, width)
            ids = batch.column(0).slice(at, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds).astype(np.int64)), _lists(hashes, bounds)], ["node", "size", "shingles"])
            at += len(texts)


def _links_in_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links from the documents that are still apart to the others of one block, one per pair of parts."""
    ones, others = block[block["apart"]], block[~block["apart"]]
    found = set()
    if len(ones) and len(others):
        sizes, parts = others["size"].to_numpy(), others["part"].to_numpy()
        shingles = np.concatenate(others["shingles"].to_list())
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], np.repeat(np.arange(len(others)), sizes)[order]
        for part, size, own in zip(ones["part"], ones["size"], ones["shingles"]):
            first, last = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
            n = last - first
            at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            common = np.bincount(owner[at], minlength=len(others))
            near = (100 * common >= percent * (size + sizes - common)) & (parts != part)
            found.update((part, other) for other in np.unique(parts[near]).tolist())
    return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts: doc_id, n_shingles, component_id, kept.

    Two documents of ``docs`` (doc_id, text) are linked if their sets of ``width``-word shingles
    have a Jaccard similarity of at least ``percent`` in a hundred. ``component_id`` is the
    smallest doc_id that links lead to, and that document is ``kept``. Documents without words
    are linked with nothing. So are rows without a doc_id: their component is null and they are
    kept. Rows with the same doc_id belong to one component. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n_bands, band_size = bands_for(percent)
    sketches = stored(docs.mapInArrow(partial(_sketch, width=width, n_bands=n_bands, band_size=band_size), SKETCHES), "sketches")

    # Equal sets are one node, named by the smallest doc_id.
    same = ["n_shingles", "set_a", "set_b"]
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = usable.groupBy(same).agg(F.min("doc_id").alias("node"))
    keyed = usable.join(nodes.select("node").distinct(), F.col("doc_id") == F.col("node"), "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("key")
    )
    crowds = keyed.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    shared = stored(keyed.join(crowds, "key"), "bands")

    # In a family of copies, the text that the others were made from shares the most bands.
    shares = shared.groupBy("node").agg(F.sum("crowd").alias("shares"))
    hubs = shared.groupBy("key").agg(F.min("node").alias("hub"))
    near = shared.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    family = connected_components(near).select("node", F.col("component").alias("family"))
    family = stored(family.join(shares, "node"), "families")
    centres = family.groupBy("family").agg(F.max_by("node", F.struct("shares", -F.col("node"))).alias("centre"), F.count("*").alias("members"))

    members = docs.join(family, F.col("doc_id") == F.col("node"), "left_semi")
    sets = stored(members.mapInArrow(partial(_sets, width=width), SETS).dropDuplicates(["node"]).join(family.drop("shares"), "node"), "shingles")
    centre_sets = sets.join(centres, (sets["node"] == centres["centre"])).select(
        sets["family"], "centre", "members", F.col("size").alias("centre_size"), F.col("shingles").alias("centre_shingles")
    )
    common = F.size(F.array_intersect("shingles", "centre_shingles"))
    linked = 100 * common >= percent * (F.col("size") + F.col("centre_size") - common)
    parts = stored(sets.join(centre_sets, "family").select("node", "family", "centre", "members", linked.alias("linked")), "parts")

    to_centre = parts.where("linked").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    found = connected_components(to_centre.union(_remaining_links(parts, sets, percent)))
    grouped = nodes.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("found_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("found_id")).otherwise(F.col("doc_id"))
    return (
        sketches.join(grouped, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _remaining_links(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the documents that are not linked to their family's centre.

    They are compared with all of the family, in blocks of bounded size that many tasks share.
    In a family of two there is nothing left to compare.
    """
    families = (
        parts.where("members > 2")
        .groupBy("family")
        .agg(F.first("members").alias("members"), F.count_if(~F.col("linked")).alias("n_apart"))
        .where("n_apart > 0")
        .select(
            "family",
            F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("columns"),
            F.ceil(F.col("n_apart") / BLOCK_ROWS).cast("int").alias("lines"),
        )
    )
    part = F.when(F.col("linked"), F.col("centre")).otherwise(F.col("node")).alias("part")
    rows = parts.select("node", "linked", part).join(sets, "node").join(families, "family")

    def own(count: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["family", "part", "size", "shingles"]
    others = rows.select(*columns, F.lit(False).alias("apart"), own("columns", 1).alias("column"), every("lines").alias("line"))
    ones = rows.where("not linked").select(*columns, F.lit(True).alias("apart"), every("columns").alias("column"), own("lines", 2).alias("line"))
    blocks = ones.unionByName(others).groupBy("family", "column", "line")
    return blocks.applyInPandas(partial(_links_in_block, percent=percent), "a long, b long")
