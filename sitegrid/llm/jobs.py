"""The operators applied to the tables of a folder with their production parameters.

Each job takes ``(spark, folder)`` and reads whole tables ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import sitegrid
from sitegrid.llm import alignment, byte_bpe, chat, exact_dedup, language, mixing, near_dup, quality, token_files, toxicity, urls, vectors
from sitegrid.session import scratch_path, ship_package


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight uses."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat an earlier one up to white space."""
    return exact_dedup.deduplicate(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.judge(_table(spark, folder, "documents"))


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ship_package(spark, sitegrid)
    ranks = byte_bpe.load_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(_table(spark, folder, "documents"), ranks)
    return byte_bpe.digests(byte_bpe.decode(encoded, ranks))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    ship_package(spark, sitegrid)
    return near_dup.similar_groups(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    ship_package(spark, sitegrid)
    return toxicity.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text of each of its participants."""
    return chat.perspectives(_table(spark, folder, "conversations"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return urls.judge(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that state one."""
    ship_package(spark, sitegrid)
    docs = _table(spark, folder, "documents")
    return language.identify(docs, language.train(docs))


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, read back from written files."""
    ship_package(spark, sitegrid)
    path = scratch_path(spark, "token-files")
    tokenizer = token_files.load_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    token_files.write(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    ship_package(spark, sitegrid)
    return vectors.near_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a model of pieces lie over each other in every document."""
    ship_package(spark, sitegrid)
    tokenizers = alignment.load_tokenizers(spark, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return alignment.align(_table(spark, folder, "documents"), tokenizers)
