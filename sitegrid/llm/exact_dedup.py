"""Exact deduplication by recipes of content-defined chunks.

A normalised text is cut into chunks at places its own characters choose. Each chunk text is
stored once under a fingerprint; a fingerprint that two different chunk texts share is found
by comparing the texts and gets a digest beside it, so an identifier stands for one text.
Documents are then compared by their ordered identifier lists, about a hundredth of their
size, and a long document never moves as a whole.

Texts are equal when they are identical after every run of white space became one space;
null counts as empty. An empty text has an empty recipe, so all empty texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegrid.llm.text import SPACES, whole_text
from sitegrid.session import reliable_checkpoint

# A chunk ends after 512 characters or more, behind a word that ends in two letters of these
# classes, and after 4,096 characters at the latest.
CHUNK = r"(?s).{512,4096}?[aeinrst][dehnrst][.,]? |.{1,4096}"


def normalised(text: Column) -> Column:
    return F.regexp_replace(whole_text(text), SPACES, " ")


def _fingerprint(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_store(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct chunk once: ``fingerprint``, ``chunk``, ``other`` and ``uses``.

    ``other`` is null unless a second chunk text has the same fingerprint; then ``chunk`` and
    ``other`` are the first and the last of those texts.
    """
    pieces = docs.select(F.explode(_chunks(normalised(docs[text_col]))).alias("chunk"))
    held = pieces.groupBy(_fingerprint(F.col("chunk")).alias("fingerprint")).agg(
        F.min("chunk").alias("chunk"), F.max("chunk").alias("last"), F.count("*").alias("uses")
    )
    return held.select("fingerprint", "chunk", F.when(F.col("last") != F.col("chunk"), F.col("last")).alias("other"), "uses")


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``recipe``, the verified identifiers of its chunks in order."""
    shared = reliable_checkpoint(chunk_store(docs, text_col).where("other IS NOT NULL").select("fingerprint"))
    plain = docs.select(docs[id_col].alias("doc_id"), normalised(docs[text_col]).alias("text"))
    own = F.transform(_chunks(F.col("text")), _fingerprint)
    if shared.isEmpty():
        return plain.select("doc_id", F.sha2("text", 256).alias("text_sha256"), own.alias("recipe"), F.lit("").alias("proof"))
    # Texts behind an ambiguous fingerprint are told apart by the digests of those chunks.
    rows = plain.select("doc_id", F.sha2("text", 256).alias("text_sha256"), own.alias("recipe"), F.posexplode_outer(_chunks(F.col("text"))).alias("pos", "chunk"))
    marked = rows.select("doc_id", "text_sha256", "recipe", "pos", _fingerprint(F.col("chunk")).alias("fingerprint"), F.sha2("chunk", 256).alias("digest"))
    marked = marked.join(shared.withColumn("ambiguous", F.lit(True)), "fingerprint", "left")
    # Rows that repeat under one id collect the same digests at the same places.
    digests = F.array_sort(F.collect_list(F.when(F.col("ambiguous") & F.col("pos").isNotNull(), F.struct("pos", "digest"))))
    copies = F.greatest(F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0), F.lit(1))
    whole = marked.groupBy("doc_id", "text_sha256", "recipe").agg(F.array_distinct(digests).cast("string").alias("proof"), copies.alias("n"))
    return whole.select("doc_id", "text_sha256", "recipe", "proof", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("col")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays: one row per row of ``docs``.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Of rows that repeat with one id and equal text
    exactly one stays. Null ids sort after all others: such a row stays only when its whole
    group has no id. Other columns of ``docs`` are not read, whatever their names.
    """
    content = ["recipe", "proof"]
    # One row per id and text first: a group of copies may hold much of the table.
    rows = recipes(docs, id_col, text_col).groupBy("doc_id", *content).agg(F.first("text_sha256").alias("text_sha256"), F.count("*").alias("rows"))
    groups = rows.groupBy(*content).agg(F.min("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    return (
        rows.join(groups, content)
        .select("*", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("nth"))
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")
    )


def survivors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, one of each group of equal texts.

    Where several rows repeat the staying id and its text, any one of them stays.
    """
    kept = deduplicate(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    keyed = docs.withColumn("_kept_text", F.sha2(normalised(docs[text_col]), 256))
    found = keyed.join(kept, keyed[id_col].eqNullSafe(kept["_kept_id"]) & (keyed["_kept_text"] == kept["_kept_text"]), "left_semi")
    repeated = docs.groupBy(docs[id_col]).count().where("count > 1")
    if repeated.isEmpty():
        return found.select(*docs.columns)
    return found.dropDuplicates([id_col, "_kept_text"]).select(*docs.columns)
