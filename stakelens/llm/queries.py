"""The corpus operators applied to whole tables of one data folder.

Every function takes a session and a folder of Parquet tables and returns one
row per input row (or per piece, where an operator cuts documents).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm import filteraudit, languages, mainpage, neardup, packing, phrases, pieces, quality, resample, secrets, tokens, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def byte_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    return tokens.count_tokens(_table(spark, folder, "documents"), byte_tokenizer())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    return packing.pack(_table(spark, folder, "documents"), byte_tokenizer())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; fold 1 of 3 is held out from learning."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(documents, _table(spark, folder, "labels"), _fold(3) != 1)
    scored = documents.select("doc_id", quality.scored(model, F.col("text")).alias("score"))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out from learning."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    filters = languages.fit(documents, _fold(5) != 0)
    named = documents.select("doc_id", languages.identified(filters, F.col("text")).alias("found"))
    return named.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = mainpage.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document and of its edited text."""
    return phrases.compare_neighbours(_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it stays."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A varied segmentation of every document, and whether it decodes to the
    very same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode(encoded, model)
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), same.alias("lossless"), "pieces")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    drawn = resample.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove in every order, per language."""
    return filteraudit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the reliable ones, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: ~s["linked"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_text(base), 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"),
    )
