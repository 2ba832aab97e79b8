"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that its
predecessor kept, and returns those it keeps with their columns unchanged; the
last returns one row per packed piece. ``sf_dir`` is the folder of the input
tables, of which the first stage also reads ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm import languages, neardup, packing, quality, queries
from stakelens.session import fresh_dir

#: Least part of a text's recognised n-grams that one language must hold.
LEAST_LANGUAGE_PART = 0.3
#: Least part of all n-grams of a text that its language must hold. Labelled
#: documents reach 0.48 and more, gibberish and other languages 0.11 at most.
LEAST_COVERAGE = 0.3
#: Both bounds are lowered by this over the root of a text's n-grams: what a few
#: n-grams show may be chance.
DOUBT = 1.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is below the threshold."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return docs.where(quality.scored(model, F.col("text")) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, and those that no language of the corpus
    accounts for. Where no document has a language, nothing is known to tell them
    apart by, and all stay."""
    filters = languages.fit(docs, F.lit(True))
    if not filters.languages:
        return docs
    found = languages.identified(filters, F.col("text"))
    doubt = F.lit(DOUBT) / F.sqrt(F.greatest(found["grams"], F.lit(1.0)))
    accounted = (found["score"] >= LEAST_LANGUAGE_PART - doubt) & (found["coverage"] >= LEAST_COVERAGE - doubt)
    return docs.where((found["lang"] != "und") & accounted)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops all but the first document of every group of near-duplicates."""
    return neardup.drop_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 1024 tokens."""
    return packing.pack(docs, queries.byte_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what a stage keeps is stored as Parquet
    in the shared work folder and read again by the next one."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
