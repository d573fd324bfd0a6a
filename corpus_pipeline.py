"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps with the columns
of ``documents``; the last one returns their tokens. ``run`` writes every stage's result as
Parquet in the shared folder of the session and reads it again, so a lost executor costs the
running stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import sitegrid
from sitegrid.llm import byte_bpe, exact_dedup, jobs, mixing, near_dup, toxicity
from sitegrid.session import scratch_path, ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the toxicity classifier does not reject, with all their columns; null and empty texts stay."""
    ship_package(spark, sitegrid)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    packed = docs.select("text", F.struct("*").alias("row"))  # the caller's columns may have any name
    return toxicity.score(packed, toxicity.train(docs, labels), ["row"]).where("score < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that is equal up to white space."""
    return exact_dedup.survivors(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    ship_package(spark, sitegrid)
    return near_dup.survivors(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights; a document used twice is there twice."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    ship_package(spark, sitegrid)
    return byte_bpe.encode(docs, byte_bpe.load_ranks(spark, jobs.tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the corpus that all stages leave of ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
