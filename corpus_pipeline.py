"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it stored and takes effect on all of it:
poor texts go, lines that many documents repeat go from all but one, one of each
group of near duplicates stays, sources are mixed to their weights, and the
rest is packed into sequences. All but the last keep the columns of the
documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.line_dedup import drop_repeated_lines, insert_documents
from reelmart.llm.mixing import repeat_documents
from reelmart.llm.ngram_join import keep_one_of_each
from reelmart.llm.packing import pack_documents
from reelmart.llm.quality import judge_quality, train_quality_model
from reelmart.llm.staging import new_folder
from reelmart.llm.tables import read_table, ship_package, without_added


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the repetition limits and the classifier."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return without_added(judge_quality(docs, model).where("quality.kept"), docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that five documents or more hold from all but one."""
    ship_package(spark)
    cleaned = without_added(drop_repeated_lines(docs, insert_documents(None, docs)), docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_package(spark)
    return keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until sources have their target weights."""
    ship_package(spark)
    return repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of up to 2,048 ids."""
    ship_package(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", dedup_lines),
    ("near-duplicate documents", dedup_documents),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``, storing the result of
    each in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
