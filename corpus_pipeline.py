"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it kept.
``run`` writes every stage's result to the shared folder and reads it back for the next stage,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import exact_copies, mixing, quality, similar_sets, word_bpe
from starforge.llm.words import read_documents
from starforge.session import new_run_dir
from starforge.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the ``labels`` table, does not reject."""
    return quality.keep_good(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similar word shingles."""
    return similar_sets.drop_similar(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its share of the corpus."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return word_bpe.encode_documents(docs, word_bpe.tokenizer_file(), ("ids",))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table after all stages."""
    docs = read_documents(spark, folder)
    target = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
