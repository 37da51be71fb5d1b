"""Links between documents that share long lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents with the same line are linked within this many parts first, then within fewer, and at last as a whole.
PARTS = (4096, 64, 1)


def shared_lines(docs: DataFrame, min_chars: int = 80) -> DataFrame:
    """Links a, b between documents of ``docs`` (doc_id, text) that share a line of ``min_chars`` characters or more.

    All documents with a line are linked to each other over few steps, by one link for each of
    them: to the smallest doc_id in their part, whose document stands for the part from then on.
    So a line that a third of all documents has gives no pairs of all of them, and no task gets
    them all. Rows without a doc_id or text have no links, nor do documents with themselves.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.char_length(line) >= min_chars)
    hashes = F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))
    open_ = docs.where("doc_id is not null").select("doc_id", F.explode(hashes).alias("line"))
    links = None
    for parts in PARTS:
        part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
        first = F.min("doc_id").over(Window.partitionBy("line", "part"))
        placed = open_.withColumn("part", part).withColumn("first", first)
        found = placed.where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
        links = found if links is None else links.unionByName(found)
        open_ = placed.where("doc_id = first").select("doc_id", "line").distinct()
    return links
