"""Benchmark passages in training documents: found by a broadcast set of word windows, then cut out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewaudit.llm.storage import settled

#: A word is a run of digits, a to z and all characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: One character between words of a text whose capitals still stand.
GAP_CHARACTER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Windows of up to so many items are sent to every executor, about 100 bytes each.
MOST_BROADCAST = 2_000_000


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case, as an array; null has none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), GAP), lambda word: word != "")


def benchmark_windows(items: DataFrame, width: int) -> DataFrame:
    """The distinct windows of each item's text: item_id, size, window (hash), passage (words).

    An item of fewer than ``width`` words is one window; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = words.withColumn("size", F.least(F.size("words"), F.lit(width)))
    every = sized.select("item_id", "size", "words", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("at"))
    cut = every.select("item_id", "size", F.slice("words", F.col("at") + 1, F.col("size")).alias("passage"))
    # Places beyond the window's size are null, which the hash passes over.
    return cut.select("item_id", "size", F.xxhash64(*(F.get("passage", F.lit(k)) for k in range(width))).alias("window"), "passage").distinct()


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Which words of each document lie in a passage of an item.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Returns one row per document:
    doc_id, text_hash, n_words, spans (array of at and end: word positions in ascending order, not
    overlapping), item_ids (ascending, as strings). A document without words, or with a null
    text, has neither. Rows with the same or no doc_id each give a row of their own, and an
    empty benchmark hits nothing.
    """
    windows = benchmark_windows(items, width)
    known = windows.groupBy("size", "window", "passage").agg(F.collect_set("item_id").alias("items"))
    sizes = [row["size"] for row in windows.select("size").distinct().collect()]  # at most ``width`` numbers
    if windows.count() <= MOST_BROADCAST:
        known = F.broadcast(known)

    words = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).select(
        "doc_id", "row", F.xxhash64("text").alias("text_hash"), normalised_words(F.col("text")).alias("words")
    )
    places = words.withColumn("n_words", F.size("words")).withColumn("places", F.concat(*(_windows(F.col("words"), size) for size in [0, *sizes])))
    # There is always a place. An inner explode would have Spark check that first, at the cost of the whole expression.
    spread = places.select("doc_id", "row", "text_hash", "n_words", "words", F.explode_outer("places").alias("p"))
    spread = spread.select("doc_id", "row", "text_hash", "n_words", "words", "p.at", F.col("p.size").alias("length"), F.col("p.hash").alias("hash"))
    same = (F.col("hash") == F.col("window")) & (F.col("length") == F.col("size"))
    verified = F.slice("words", F.col("at") + 1, F.col("length")) == F.col("passage")
    hits = spread.join(known, same, "left").where((F.col("length") == 0) | verified)
    found = F.when(F.col("length") > 0, F.struct("at", (F.col("at") + F.col("length")).alias("end")))
    return (
        hits.groupBy("row", "doc_id", "text_hash", "n_words")
        .agg(F.collect_list(found).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
        .select("doc_id", "text_hash", F.col("n_words").cast("long"), _merged(F.array_sort("hits")).alias("spans"), "item_ids")
    )


def _windows(words: Column, size: int) -> Column:
    """Place, size and hash of each window of the words; of size 0 there is one, which stands for the document itself."""
    if size == 0:
        return F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("size"), F.lit(None).cast("long").alias("hash")))
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts, lambda at: F.struct(at.alias("at"), F.lit(size).alias("size"), F.xxhash64(*(F.get(words, at + k) for k in range(size))).alias("hash"))
    )


def _merged(spans: Column) -> Column:
    """Sorted spans without their overlaps: each keeps what lies behind all spans before it."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<at:int,end:int>>").alias("spans"))

    def add(state: Column, span: Column) -> Column:
        rest = F.struct(F.greatest(span["at"], state["end"]).alias("at"), span["end"].alias("end"))
        return F.when(span["end"] <= state["end"], state).otherwise(F.struct(span["end"].alias("end"), F.concat(state["spans"], F.array(rest)).alias("spans")))

    return F.aggregate(spans, start, add, lambda state: state["spans"])


def hit_words(spans: Column) -> Column:
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["at"])


def remove_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the documents that repeat a passage of an item; all columns stay."""
    # Written first, so that Spark knows how few they are and needn't shuffle all texts to join them.
    found = settled(lambda: find_passages(docs, items, width).where(F.size("spans") > 0).select("doc_id", "text_hash"), "contaminated")
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    hit = docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["hit_hash"])
    return docs.join(found, hit, "left_anti")


def cut_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """doc_id and text of every document, without the words that repeat a passage and the gaps behind them."""
    found = settled(lambda: find_passages(docs, items, width).where(F.size("spans") > 0).select("doc_id", "text_hash", "spans").distinct(), "passages")
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.col("spans").alias("cut: spans"))
    hit = docs["doc_id"].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs["text"]) == found["hit_hash"])
    word_start = f"(?<={GAP_CHARACTER})(?!{GAP_CHARACTER})"
    pieces = docs.join(found, hit, "left").select("doc_id", "text", F.col("cut: spans").alias("spans"), F.split("text", word_start).alias("pieces"))
    first = F.when(F.rlike("text", F.lit(f"^{GAP_CHARACTER}")), 1).otherwise(0)
    clean = F.filter("pieces", lambda piece, k: ~F.exists("spans", lambda span: (k - first >= span["at"]) & (k - first < span["end"])))
    return pieces.select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(clean, "")).alias("text"))
