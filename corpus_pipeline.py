"""From raw documents to training tokens: one job of several stages, each a table on disk.

Every stage takes the session, the documents that its predecessor kept, and the folder of the source
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membership_analytics.llm.language import UNDETERMINED, detect_languages, train_languages
from membership_analytics.llm.mixture import mix_sources
from membership_analytics.llm.passages import remove_repeated_passages
from membership_analytics.llm.pieces import encode_pieces
from membership_analytics.llm.queries import LANGUAGE_WEIGHTS, piece_model, with_domain
from membership_analytics.llm.simhash import simhash_groups
from membership_analytics.storage import shared_folder


#: The columns that stages work with.
DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def with_other_columns(stage: Callable) -> Callable:
    """Lets ``stage`` work on tables with more columns, whatever their names: they come back as they were."""

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*DOCUMENT, F.struct(*others).alias("other_columns"))
        return stage(spark, packed, sf_dir).select(*DOCUMENT, "other_columns.*").select(docs.columns)

    return apart


@with_other_columns
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and gives all others the language that their text is in.

    The languages are learned from the documents' own ``lang``, which is right for most of them. If none
    has one, there is no language to tell and ``lang`` stays null.
    """
    model = train_languages(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = detect_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


@with_other_columns
def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest number.

    Texts are told apart by number and text together, so different texts under one number, and texts
    without a number, are documents of their own; those without a number come last in their group.
    """
    key = F.xxhash64("doc_id", "text")
    groups = simhash_groups(docs.select(key.alias("doc_id"), "text"), shingle_words=4, max_bits=4).select(F.col("doc_id").alias("key"), "component_id")
    numbers = docs.select(key.alias("key"), "doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = numbers.join(groups.distinct(), "key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    return docs.withColumn("key", key).join(first, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


@with_other_columns
def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; drops documents of which nothing is left.

    A document that loses nothing keeps its text as it was.
    """
    found = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@with_other_columns
def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings languages and sources near their target weights, with one row per copy of a document.

    The largest language gets as many words as it has; languages and sources short of text are repeated.
    """
    found = mix_sources(with_domain(docs), ["domain", "lang", "source"], {"lang": LANGUAGE_WEIGHTS}, whole="lang")
    return found.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_pieces(docs, piece_model()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near_duplicates", no_near_duplicates),
    ("repeated_passages", no_repeated_passages),
    ("mixture", target_mixture),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the ``documents`` table and returns the last one's result.

    Each stage's table stays in the shared folder, in a folder of its own per run.
    """
    folder = shared_folder(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
