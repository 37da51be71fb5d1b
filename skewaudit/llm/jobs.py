"""The operators applied to whole tables, each a function of the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewaudit.llm import decontamination, language_id, line_links, near_duplicates, packing, quality, secret_scan, sharding, token_alignment, token_counts, token_files
from skewaudit.llm.tokens import tokenizer_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and checksum of each document's token ids, as read back from the token files."""
    return token_files.read_digests(token_files.write_token_files(_documents(spark, folder), tokenizer_path()))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its ids' checksum."""
    packed = packing.pack(_documents(spark, folder), tokenizer_path())
    return packed.select(
        "doc_id", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to: 85 percent of shared three-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), width=3, percent=85)


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of the documents is held out from training."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "fits", "entropy")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document; a fifth of the documents is held out from training."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_remainder(5) != 0)
    measured = quality.document_statistics(_documents(spark, folder))
    found = quality.score(measured, quality.train(measured, labels))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten consecutive words of a benchmark item, and which items."""
    found = decontamination.find_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = decontamination.hit_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts that keep equal texts together, and documents that share long lines where they can."""
    docs = _documents(spark, folder)
    dealt = sharding.shard(docs, links=line_links.shared_lines(docs))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", F.col("slot").cast("long"), grown)


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many strings of each document may be secrets, how many are, and their checksums."""
    words = secret_scan.ordinary_words(spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = secret_scan.find_secrets(_documents(spark, folder), words)
    hashes = F.transform("secrets", lambda secret: F.sha2(secret, 256))
    return found.select("doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"), hashes.alias("secrets_sha256"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether that is more than a training sequence holds."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_path())


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in each document."""
    return token_alignment.align_tokenizers(_documents(spark, folder), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
