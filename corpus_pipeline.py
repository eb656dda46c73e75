"""From raw documents to token ids: quality, near copies, benchmark leaks, personal data, encoding.

Every stage takes the documents its predecessor kept and returns them with the same columns; the last one
returns token ids. `run` writes each stage's result as Parquet to the shared work folder and reads it back,
so a lost executor repeats no earlier stage. Stages leave rows with a null doc_id as they are, apart from
their personal data, and treat rows that share a doc_id alike.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.benchmark_leaks import find_leaks
from aurum.llm.importance import resample
from aurum.llm.near_copies import near_copies
from aurum.llm.personal_data import personal_data, redact
from aurum.llm.pieces import encode_documents
from aurum.session import work_folder
from aurum.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among the rejected ones."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["_rejected"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality sample draws."""
    drawn = resample(docs, read_table(spark, sf_dir, "labels"), work_folder(spark, "importance"))
    return without(docs, drawn.where("not kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return without(docs, near_copies(docs, work_folder(spark, "near-copies")).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs, personal_data(docs, work_folder(spark, "personal-data")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality sample", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder: doc_id, ids."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
