"""Chat formatting by perspective: one training text per conversation and participant.

For every participant the whole dialogue is rendered with that speaker as the assistant and
all others as named users. The turns to learn from are those of the assistant; their places
in the text are the mask. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegrid.llm.text import bind, whole_text

# Roles that give instructions and never answer.
NOT_PARTICIPANTS = ("system", "tool")
TURNS_PER_TEXT = 1024


def _roles(turns: Column) -> Column:
    return F.array_distinct(F.transform(turns, lambda t: t["role"]))


def _piece(turn: Column, speaker: Column) -> Column:
    """A turn as text, split where the part to learn from begins."""
    mine = turn["role"] == speaker
    head = F.when(mine, F.lit("<|assistant|>\n")).when(turn["role"].isin(*NOT_PARTICIPANTS), F.format_string("<|%s|>\n", turn["role"])).otherwise(F.format_string("<|user name=%s|>\n", turn["role"]))
    return F.struct(head.alias("head"), F.concat(turn["text"], F.lit("<|end|>\n")).alias("body"), mine.alias("mine"))


def _mask(pieces: Column) -> Column:
    """Start and end (exclusive) of the assistant's turns, in characters from 0, end marks included."""
    empty = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["mine"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def _whole(talks: DataFrame) -> DataFrame:
    """What each stretch of a longer conversation takes from the whole: its speakers and how it opens.

    ``opening`` holds the system turns before anyone else's in the first stretch; it is null for
    that stretch itself. Conversations of one stretch are left out.
    """
    answer = F.get(F.filter("turns", lambda t: t["role"] != "system"), F.lit(0))
    opening = bind(answer, lambda a: F.filter("turns", lambda t: a.isNull() | (t < a)))
    parts = talks.select("conv_id", "segment", _roles(F.col("turns")).alias("roles"), F.when(F.col("turns")[0]["role"] == "system", opening).alias("opening"))
    first = F.min_by("opening", "segment").alias("opening")
    long = parts.groupBy("conv_id").agg(F.collect_set("segment").alias("segments"), F.flatten(F.collect_set("roles")).alias("roles"), first).where(F.size("segments") > 1)
    each = long.select("conv_id", F.explode("segments").alias("segment"), F.array_min("segments").alias("first"), F.array_distinct("roles").alias("roles"), "opening")
    return each.select("conv_id", "segment", "roles", F.when(F.col("segment") > F.col("first"), F.col("opening")).alias("opening"))


def perspectives(turns: DataFrame) -> DataFrame:
    """The dialogue of every conversation as each of its participants would have led it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and returns ``conv_id``, ``segment``,
    ``speaker``, ``n_turns``, ``text`` and ``mask``. A null role is the speaker ``unknown``; a
    null text is an empty turn. Rows that repeat entirely count once; different rows of one
    turn follow each other by role and text; turns without a number come first. Conversations
    without a participant, and rows without a conversation, give nothing. A conversation of
    more than ``TURNS_PER_TEXT`` turn numbers gives one text per stretch of that many, its
    ``segment``, so that none is gathered without bound. Every stretch is rendered for all
    participants of the conversation, also those silent in it, and begins with the system turns
    that open the conversation's first stretch; ``n_turns`` counts these too.
    """
    role = F.coalesce(turns["role"].cast("string"), F.lit("unknown"))
    segment = F.coalesce(F.floor(turns["turn"] / TURNS_PER_TEXT), F.lit(0)).alias("segment")
    rows = turns.where(turns["conv_id"].isNotNull()).select(turns["conv_id"], segment, turns["turn"], role.alias("role"), whole_text(turns["text"]).alias("text"))
    talks = rows.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    whole = _whole(talks).withColumnsRenamed({"conv_id": "_conv", "segment": "_segment"})
    talks = talks.join(whole, (talks["conv_id"] == whole["_conv"]) & (talks["segment"] == whole["_segment"]), "left")
    speakers = F.array_except(F.array_sort(F.coalesce("roles", _roles(F.col("turns")))), F.array(*map(F.lit, NOT_PARTICIPANTS)))
    complete = F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat("opening", "turns"))
    each = talks.select("conv_id", "segment", complete.alias("turns"), F.explode(speakers).alias("speaker"))
    rendered = bind(
        F.transform("turns", lambda t: _piece(t, F.col("speaker"))),
        lambda p: F.struct(F.array_join(F.transform(p, lambda x: F.concat(x["head"], x["body"])), "").alias("text"), _mask(p).alias("mask")),
    )
    return each.select("conv_id", "segment", "speaker", F.size("turns").alias("n_turns"), rendered.alias("r")).select("conv_id", "segment", "speaker", "n_turns", "r.text", "r.mask")
