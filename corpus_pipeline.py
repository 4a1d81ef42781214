"""Turn raw documents into packed training batches.

Every stage takes the session, the documents that the stage before kept and
the folder with the labels, and returns a DataFrame.  Between stages the
documents are written as Parquet and read again, so a stage that fails can be
repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from berthwise import session
from berthwise.llm import byte_pair_encoding, near_duplicates, packing, personal_data, quality_rules, toxicity


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, _labels(spark, data_dir))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the cutoff."""
    return toxicity.keep_harmless(docs, _labels(spark, data_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first_of_groups(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in padded training batches."""
    return packing.pack_documents(docs, byte_pair_encoding.vocabulary_file())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents in ``data_dir``."""
    session.prepare(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = session.work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
