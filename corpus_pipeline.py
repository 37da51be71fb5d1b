"""A corpus prepared for training, stage by stage: from all documents to packed sequences."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.llm import decontamination, language_id, near_duplicates, packing, secret_scan
from skewaudit.llm.storage import settled, stored
from skewaudit.llm.tokens import tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a language model of other documents explains, with that language as their ``lang``."""
    # Written at once, while texts go to Python in small batches.
    return settled(lambda: language_id.keep_explained(docs), "language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of those that repeat a doc_id and text."""

    def marked() -> DataFrame:
        rows = near_duplicates.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
        return rows.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").select("doc_id", "kept")

    # The few ids that need a decision are written first, so that Spark knows their number and needn't shuffle all texts to join them.
    found = settled(marked, "groups")
    repeated = stored(found.where("kept").select("doc_id"), "repeated")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(found, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    words = secret_scan.ordinary_words(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return secret_scan.mask_secrets(docs, words).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents in sequences of 1024 token ids."""
    return packing.pack(docs, tokenizer_path())


#: Rows of text that Spark hands to Python at once. With its usual 10,000, whole texts fill much memory on both sides.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with texts handed to Python in small batches. Its steps in Python write their results while that setting holds."""

    @wraps(stage)
    def held(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        usual = spark.conf.get(BATCH_SETTING)
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
        try:
            return stage(spark, docs, folder)
        finally:
            spark.conf.set(BATCH_SETTING, usual)

    return held


STAGES = [
    (name, in_small_batches(stage))
    for name, stage in [
        ("language", keep_known_languages),
        ("near duplicates", keep_one_of_each_group),
        ("benchmark passages", drop_benchmark_passages),
        ("secrets", mask_secrets),
        ("packing", pack_sequences),
    ]
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``.

    Each starts from what its predecessor has written, which is removed when the stage's own result is written.
    """

    def before(k: int) -> DataFrame:
        """The documents that the stage ``k`` starts from."""
        if k == 0:
            return spark.read.parquet(f"{folder}/documents.parquet")
        name, stage = STAGES[k - 1]
        return settled(lambda: stage(spark, before(k - 1), folder), name.replace(" ", "-"))

    _, last = STAGES[-1]
    return last(spark, before(len(STAGES) - 1), folder)
