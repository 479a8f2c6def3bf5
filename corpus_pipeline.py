"""Build training sequences from raw documents: toxicity filter, language filter, near-deduplication, then packing.

Each stage consumes the output of the previous one. The three filters preserve the input schema, and all four
stages accept an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm import language, minhash, packing, toxicity
from ledgermill.llm.learning import is_held_out
from ledgermill.llm.tokens import get_tokenizer_path
from ledgermill.sources import tables
from ledgermill.workspace import stored

MIN_LANGUAGE_SCORE = 0.5


def _filter_by_prediction(
    docs: DataFrame, predict: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter rows on a prediction. Input columns are nested in a struct so prediction columns cannot overwrite them."""
    return (
        predict(docs.select(F.struct("*").alias("document"), "text"))
        .where(condition)
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a classifier trained on ``labels``. Keep all rows if there are no labels.

    Texts are scored without truncation, and duplicate rows get the same prediction. A null or empty text scores
    the same as one with no informative n-grams.
    """
    model = toxicity.fit_toxicity_model(
        docs, tables.read(spark, sf_dir, "labels").where(~is_held_out())
    )
    return _filter_by_prediction(
        docs,
        lambda texts: toxicity.score_toxicity(texts, model),
        F.col("predicted") == 0,
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below the threshold for every language in the corpus.

    Texts are scored without truncation, and duplicate rows get the same prediction. If there are no ``lang`` labels
    to train on, the input is returned unchanged.
    """
    model = language.fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs
    return _filter_by_prediction(
        docs,
        lambda texts: language.identify_language(texts, model),
        F.col("score") >= MIN_LANGUAGE_SCORE,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80% similarity on five-word shingles.

    Texts are compared without truncation. Null or blank texts match nothing and are kept. Duplicate rows are
    reduced to one copy.
    """
    return minhash.drop_near_duplicates(docs, minhash.MinHash(words=5, percent=80))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Return one row per document chunk, with its token ids and checksum.

    Long texts are split into chunks, a null or empty text yields only the EOS token, and duplicate rows are all packed.
    """
    # Earlier stages have filled the executor heaps, which leaves little off-heap memory for the tokenizer.
    chunks = packing.pack_along_curve(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=2, frugal=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
