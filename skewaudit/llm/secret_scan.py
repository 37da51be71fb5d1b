"""Secrets in texts: candidate strings judged by a random forest that drops false positives."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewaudit.llm.storage import settled, stored

CANDIDATE = "[A-Za-z0-9+/_-]{20,}={0,2}"
#: Words that announce a secret, and words that announce a harmless identifier.
SECRET_WORDS = "token|secret|passw|passphrase|pass(?![a-z])|pwd|api|key|auth|bearer|credential|private"
HARMLESS_WORDS = "sha|md5|commit|checksum|digest|uuid|hash|version|revision|etag"
#: A secret's name with its sign, and the whole value behind it: what is between quotes, or all up to the next space.
NAMED_VALUE = (
    rf"(?i)((?:{SECRET_WORDS})(?:or[dt]|d)?s?[0-9]{{0,3}}(?:[_-][a-z0-9_-]{{0,200}}+)?[\"'`\]]{{0,2}}\s{{0,3}}(?:=>|:=|[:=])\s{{0,3}})"
    r"""("(?:[^"\\\n]++|\\.){1,1000}+"|'(?:[^'\\\n]++|\\.){1,1000}+'|`[^`\n]++`|\S++)"""
)
FEATURES = [
    "length", "digits", "capitals", "distinct", "switches", "vowels", "known_words", "path_marks", "near_secret", "near_harmless", "assigned", "quoted",
]
MARK = "[secret]"


def _bare(value: Column) -> Column:
    """A value without its quotes, or without the punctuation that ends a sentence or a list."""
    quoted = F.rlike(value, F.lit("(?s)^([\"'`]).+\\1$"))
    return F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).otherwise(F.ltrim(F.rtrim(value, F.lit("\"'`,;.)}]")), F.lit("\"'`")))


def candidates(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Strings of ``docs`` (doc_id, text) that may be secrets, with FEATURES about each.

    These are long strings without spaces or punctuation, and whole values of any kind that a
    secret's name is given to. One row per candidate: row, doc_id, text_hash, candidate and the
    features. A document without any, or with a null text, has one row with a null candidate. ``dictionary`` has a
    column ``word`` of ordinary words in lower case; nulls and repetitions in it don't matter.
    """
    content = F.coalesce("text", F.lit(""))
    text = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_hash"), F.split(content, r"\s+").alias("words"),
        F.arrays_zip(*(F.regexp_extract_all(content, F.lit(NAMED_VALUE), k).alias(name) for k, name in ((1, "name"), (2, "value")))).alias("named"),
    )
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: (F.length(F.get("words", at)) >= 20) & F.rlike(F.get("words", at), F.lit(CANDIDATE)))
    long = F.transform(places, lambda at: F.struct(
        F.get("words", at).alias("word"),
        F.lower(F.concat_ws(" ", *(F.get("words", at - k) for k in (3, 2, 1)))).alias("before"),
        F.lower(F.coalesce(F.get("words", at + 1), F.lit(""))).alias("after"),
        F.regexp_extract_all(F.get("words", at), F.lit(CANDIDATE), F.lit(0)).alias("candidates"),
    ))
    named = F.transform("named", lambda pair: F.struct(
        pair["value"].alias("word"), F.lower(pair["name"]).alias("before"), F.lit("").alias("after"), F.array(_bare(pair["value"])).alias("candidates")
    ))
    # Long strings that are a whole value are among the others already, with more of the words around them.
    named = F.filter(named, lambda value: ~F.rlike(value["candidates"][0], F.lit(f"^({CANDIDATE})?$")))
    found = text.select("doc_id", "row", "text_hash", F.explode_outer(F.concat(long, named)).alias("found"))
    found = found.select("doc_id", "row", "text_hash", "found.word", "found.before", "found.after", F.explode_outer("found.candidates").alias("candidate"))
    found = stored(found.withColumn("before", F.concat_ws(" ", "before", F.lower(F.expr("substring_index(word, candidate, 1)")))), "candidates")

    runs = found.where("candidate is not null").select("candidate").distinct()
    runs = runs.select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), 0)).alias("word"))
    known = runs.join(dictionary.select("word").distinct(), "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("known_letters"))
    return found.join(known, "candidate", "left").select("row", "doc_id", "text_hash", "candidate", *_features())


def _shape() -> dict[str, Column]:
    """The features that depend on the candidate's characters only."""
    length = F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / length

    return {
        "length": length.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / length,
        "switches": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "vowels": share("[aeiouAEIOU]"),
    }


def _features() -> list[Column]:
    def mentions(pattern: str) -> Column:
        return F.rlike(F.concat_ws(" ", "before", "after"), F.lit(pattern)).cast("double")

    values = _shape() | {
        "known_words": F.coalesce("known_letters", F.lit(0)) / F.length("candidate"),
        "path_marks": F.regexp_count("word", F.lit(r"[/\\.]")).cast("double"),
        "near_secret": mentions(SECRET_WORDS),
        "near_harmless": mentions(HARMLESS_WORDS),
        "assigned": F.rlike("before", F.lit("[:=]")).cast("double"),
        "quoted": F.rlike("word", F.lit("[\"'`]")).cast("double"),
    }
    return [values[name].alias(name) for name in FEATURES]


def plain_findings(found: DataFrame) -> DataFrame:
    """Labelled findings for a corpus that nobody has reviewed: the clear cases among its candidates.

    ``label`` is 1 for mixed characters that a secret's name is assigned to, and 0 for strings
    made of words, of few different characters, of letters only without a secret's name, or
    announced as harmless. The forest judges all that lies between.

    Each one also counts cut to 6 to 20 characters, since secrets come in all lengths. Ordinary
    words count there as if a secret's name was given to them, as in "the key: patience".
    """
    named = (F.col("near_secret") == 1) & (F.col("assigned") == 1)
    clear = F.when(named & (F.col("switches") > 0.15) & (F.col("known_words") < 0.2), 1.0)
    harmless = (F.col("known_words") > 0.5) | (F.col("distinct") < 0.1) | ((F.col("digits") == 0) & ~named) | ((F.col("near_harmless") == 1) & (F.col("near_secret") == 0))
    whole = found.where("candidate is not null").withColumn("label", clear.when(harmless, 0.0)).where("label is not null")
    cut = whole.withColumn("candidate", F.substring("candidate", F.lit(1), (F.pmod(F.xxhash64("candidate"), F.lit(15)) + 6).cast("int")))
    context = {name: F.when((F.col("label") == 0) & (F.col("known_words") > 0.5), 1.0).otherwise(F.col(name)) for name in ("near_secret", "assigned")}
    return whole.unionByName(cut.withColumns(_shape() | context))


def train(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel | None:
    """A forest from all ``findings``: FEATURES and ``label`` (1: a secret, 0: none).

    Without two kinds of labels there is nothing to learn, and the result is None.
    """
    if findings.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, labelCol="label").fit(vectors.transform(findings))
    return PipelineModel([vectors, forest])


def judge(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``found`` with ``chance``, the probability of a secret; null where there is no candidate.

    Without a model, a candidate that a secret's name is assigned to counts as one, unless it
    is made of ordinary words.
    """
    if model is None:
        return found.withColumn("chance", F.when(F.col("candidate").isNotNull(), F.col("near_secret") * F.col("assigned") * (F.col("known_words") <= 0.5).cast("double")))
    filled = found.fillna(0.0, FEATURES)
    judged = model.transform(filled).withColumn("chance", vector_to_array("probability")[1])
    return judged.select(*found.columns, F.when(F.col("candidate").isNotNull(), F.col("chance")).alias("chance"))


def find_secrets(docs: DataFrame, dictionary: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, text_hash, n_candidates and secrets (distinct strings, ascending).

    ``findings`` are labelled findings of this or another corpus; unset, the clear cases among
    the documents' own candidates are used. Repeated rows give one row each.
    """
    found = stored(candidates(docs, dictionary), "features")
    judged = judge(found, train(plain_findings(found) if findings is None else findings))
    secret = F.when(F.col("chance") >= 0.5, F.col("candidate"))
    return judged.groupBy("row", "doc_id", "text_hash").agg(F.count("candidate").alias("n_candidates"), F.array_sort(F.collect_set(secret)).alias("secrets")).drop("row")


def _mask(text: Column, secret: Column) -> Column:
    """``text`` without ``secret``; a short one may also be part of other words, which stay."""
    alone = F.concat(F.lit("(?<![A-Za-z0-9])"), F.regexp_replace(secret, r"(\p{Punct})", r"\\$1"), F.lit("(?![A-Za-z0-9])"))
    return F.when(F.length(secret) < 20, F.regexp_replace(text, alone, F.lit(MARK))).otherwise(F.replace(text, secret, F.lit(MARK)))


def mask_secrets(docs: DataFrame, dictionary: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """doc_id and text of every document of ``docs``, with MARK in place of each secret."""
    # Written first, so that Spark knows how few they are and needn't shuffle all texts to join them.
    found = settled(lambda: find_secrets(docs, dictionary, findings).where(F.size("secrets") > 0).select("doc_id", "text_hash", "secrets").distinct(), "secrets")
    # Names that no column of the documents is likely to have.
    found = found.select(F.col("doc_id").alias("secrets: doc_id"), F.col("text_hash").alias("secrets: text"), F.col("secrets").alias("secrets: found"))
    hit = docs["doc_id"].eqNullSafe(found["secrets: doc_id"]) & (F.xxhash64(docs["text"]) == found["secrets: text"])
    longest_first = F.array_sort("secrets: found", lambda one, other: F.length(other) - F.length(one))
    masked = F.aggregate(longest_first, F.col("text"), _mask)
    return docs.join(found, hit, "left").withColumn("text", F.coalesce(masked, "text")).select(*docs.columns)


def ordinary_words(texts: DataFrame) -> DataFrame:
    """A dictionary (word) of the letter runs of three or more in clean ``texts`` (text)."""
    return texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), 0)).alias("word")).distinct()
