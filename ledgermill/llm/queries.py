"""Queries that run the operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm import (
    language,
    masked_lm,
    minhash,
    packing,
    pieces,
    polytope,
    search,
    templates,
    toxicity,
)
from ledgermill.llm.learning import is_held_out
from ledgermill.llm.lexical import rank_documents
from ledgermill.llm.lines import drop_common_lines
from ledgermill.llm.token_files import read_token_files, write_token_files
from ledgermill.llm.tokens import get_tokenizer_path
from ledgermill.sources import tables
from ledgermill.workspace import new_run_path


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language using a network trained with 20% of the documents held out."""
    documents = tables.read(spark, sf_dir, "documents")
    model = language.fit_language_model(documents.where(~is_held_out()))
    predictions = language.identify_language(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity using a classifier trained with 20% of the labels held out."""
    documents = tables.read(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, tables.read(spark, sf_dir, "labels").where(~is_held_out())
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site template boilerplate."""
    pages = tables.read(spark, sf_dir, "pages")
    extracted = templates.extract_main_text(
        pages, templates.detect_site_templates(pages)
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 80% on word bigrams."""
    return minhash.find_near_duplicate_groups(
        tables.read(spark, sf_dir, "documents"), minhash.MinHash(words=2)
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = search.quantise_embeddings(tables.read(spark, sf_dir, "embeddings"))
    return search.find_top_inner_products(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, replacing each segment's ids with a checksum."""
    documents = tables.read(spark, sf_dir, "documents")
    packed = packing.pack_along_curve(
        documents, get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label using a cosine similarity threshold of 0.98."""
    return polytope.find_near_duplicate_vectors(
        tables.read(spark, sf_dir, "embeddings")
    )


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood using a masked language model trained on the full corpus."""
    documents = tables.read(spark, sf_dir, "documents")
    scored = masked_lm.score_pseudo_likelihood(
        documents, masked_lm.fit_masked_model(documents), keep=["doc_id"]
    )
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write binary token files and read them back to get each document's offset, token count and checksum."""
    output_dir = new_run_path(spark, "token-files")
    write_token_files(
        tables.read(spark, sf_dir, "documents"),
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and flag whether the ids round-trip to the original text."""
    model_file = get_tokenizer_path("piece_bpe_32k.model")
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    documents = tables.read(spark, sf_dir, "documents").select(
        "doc_id", "text", text_hash.alias("text_hash")
    )
    decoded = pieces.decode_pieces(
        pieces.encode_pieces(documents, model_file), model_file
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return decoded.select(
        "doc_id", n_tokens, "ids", (text_hash == F.col("text_hash")).alias("round_trip")
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return rank_documents(
        tables.read(spark, sf_dir, "documents"),
        tables.read(spark, sf_dir, "benchmark"),
        k=20,
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning total and dropped line counts and a hash of the remaining text."""
    cleaned = drop_common_lines(
        tables.read(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )
