"""The operators applied to the tables of a folder, each with the settings of a production run.

Every function takes a session and the folder that holds ``documents``, ``embeddings``, ``pages`` and
``labels``, works on whole tables and returns one compact row per document, vector or page: long texts
and lists appear as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from membership_analytics.llm.collocations import phrase_collocations
from membership_analytics.llm.language import detect_languages, train_languages
from membership_analytics.llm.likelihood import text_likelihood
from membership_analytics.llm.mixture import mix_sources
from membership_analytics.llm.nearest import nearest_vectors
from membership_analytics.llm.order_minhash import as_text, fingerprint_edits, likeness
from membership_analytics.llm.passages import remove_repeated_passages
from membership_analytics.llm.pieces import encode_pieces
from membership_analytics.llm.simhash import simhash_groups
from membership_analytics.llm.toxicity import learn_lexicon, score_toxicity
from membership_analytics.llm.warc import new_archive_folder, read_archives, write_archives

#: Share of each language in a training mixture, relative to the others (1 for any not named).
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(n: int) -> Column:
    """Deals documents into ``n`` fixed parts by their number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with ``domain``: the letters that a source's name begins with (``web`` of ``web12``)."""
    return docs.withColumn("domain", F.regexp_extract(F.coalesce("source", F.lit("")), "^[A-Za-z]*", 0))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every vector whose number is divisible by 50."""
    return nearest_vectors(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known language."""
    docs = _read(spark, folder, "documents")
    model = train_languages(docs.where(_remainder(4) != 2))
    found = detect_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "langs", "shares")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edit, and how alike they and the next document are."""
    found = fingerprint_edits(_read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("fingerprint").alias("fingerprint"),
        as_text("edited_fingerprint").alias("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier document has."""
    found = remove_repeated_passages(_read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash_groups(_read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    found = encode_pieces(_read(spark, folder, "documents"), piece_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mixture has each document, by weights per domain, language and source."""
    docs = with_domain(_read(spark, folder, "documents"))
    found = mix_sources(docs, ["domain", "lang", "source"], {"lang": LANGUAGE_WEIGHTS})
    return found.select("doc_id", "domain", "lang", "source", "copies")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it stands in WARC archives, after writing them and reading them back."""
    index = write_archives(_read(spark, folder, "pages"), new_archive_folder(spark))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model learned from six sevenths of them."""
    found = text_likelihood(_read(spark, folder, "documents"), _remainder(7) != 2)
    return found.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language: phrases of up to five words found 100 times or more."""
    return phrase_collocations(_read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths of them."""
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").where(_remainder(5) != 0).select("doc_id", "toxic")
    found = score_toxicity(docs, learn_lexicon(docs, labels), keep=["doc_id"])
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
