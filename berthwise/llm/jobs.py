"""Ready jobs over a folder of Parquet tables: one per text operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise import session
from berthwise.llm import (
    byte_pair_encoding,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_alignment,
    top_k_search,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return top_k_search.search_top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document; one fold in five is held out."""
    tables = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality_classifier.score_quality(*tables, held_out=_fold(5) == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in padded training batches."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), byte_pair_encoding.vocabulary_file())


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding."""
    return byte_pair_encoding.encode_documents(_table(spark, data_dir, "documents"), byte_pair_encoding.vocabulary_file())


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    tables = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality_rules.judge_documents(*tables)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned toxicity score of every document; one fold in four is held out."""
    tables = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return toxicity.score_toxicity(*tables, held_out=_fold(4) == 2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public vocabularies' tokens line up in every document."""
    files = map(byte_pair_encoding.vocabulary_file, (byte_pair_encoding.VOCABULARY, token_alignment.PIECE_VOCABULARY))
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), *files)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to passages of earlier ones, and a digest of the rest."""
    stripped = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
