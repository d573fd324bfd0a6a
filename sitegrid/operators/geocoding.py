"""Reverse-geocoding as a lookup table: parse replies, keep one record per point, retry failures.

Replies are kept as raw rows ``(lat, lon, http_status, response, fetched_at)``; the lookup
is derived from them, so retries only ever append replies. Points are matched by exact
double equality. A caller-supplied resolver runs on executors through ``mapInPandas``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
import sitegrid
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegrid.functions.frames import set_columns
from sitegrid.functions.text import ustrip
from sitegrid.session import reliable_checkpoint, ship_package

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("formatted_address", T.StringType()),
                        T.StructField(
                            "address_components",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("long_name", T.StringType()),
                                        T.StructField("types", T.ArrayType(T.StringType())),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("response", T.StringType()),
    ]
)

LOOKUP_COLUMNS = ["lat", "lon", "formatted_address", "city", "area", "street", "status"]

CITY_TYPES = ["locality"]
AREA_TYPES = ["sublocality", "neighborhood"]
STREET_TYPES = ["route"]


def _has_any(types: Column, names: list[str]) -> Column:
    cond = None
    for n in names:
        c = F.coalesce(F.array_contains(types, n), F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond


def parse_replies(replies: DataFrame) -> DataFrame:
    """Adds ok, formatted_address, city, area, street and the reply status to each reply.

    A component is city if its types hold 'locality', else area if they hold
    'sublocality' or 'neighborhood', else street if they hold 'route'; within a class the
    last component wins. Only an 'OK' reply with at least one result is ok.
    """
    doc = F.from_json("response", RESPONSE_SCHEMA)
    df = replies.withColumn("_doc", doc)
    first = F.try_element_at(F.col("_doc.results"), F.lit(1))
    ok = F.coalesce((F.col("_doc.status") == "OK") & (F.size(F.col("_doc.results")) > 0), F.lit(False))
    comps = first["address_components"]

    def last_of(pred) -> Column:
        picked = F.filter(comps, pred)
        return F.when(ok, F.try_element_at(picked, F.lit(-1))["long_name"])

    city = last_of(lambda c: _has_any(c["types"], CITY_TYPES))
    area = last_of(lambda c: ~_has_any(c["types"], CITY_TYPES) & _has_any(c["types"], AREA_TYPES))
    street = last_of(
        lambda c: ~_has_any(c["types"], CITY_TYPES) & ~_has_any(c["types"], AREA_TYPES) & _has_any(c["types"], STREET_TYPES)
    )
    reply_status = F.when(
        F.col("response").isNull(), F.concat(F.lit("HTTP_"), F.col("http_status").cast("string"))
    ).otherwise(F.col("_doc.status"))
    return df.select(
        *[c for c in replies.columns],
        ok.alias("ok"),
        F.when(ok, first["formatted_address"]).alias("formatted_address"),
        city.alias("city"),
        area.alias("area"),
        street.alias("street"),
        reply_status.alias("reply_status"),
    )


def lookup_table(replies: DataFrame) -> DataFrame:
    """One record per queried point: the latest usable reply, else the latest reply's status."""
    p = parse_replies(replies)
    g = p.groupBy("lat", "lon").agg(
        F.max(F.when(F.col("ok"), F.struct("fetched_at", "response", "formatted_address", "city", "area", "street"))).alias("_ok"),
        F.max(F.struct("fetched_at", "response", "reply_status")).alias("_last"),
    )
    has_ok = F.col("_ok").isNotNull()
    return g.select(
        "lat",
        "lon",
        F.col("_ok.formatted_address").alias("formatted_address"),
        F.col("_ok.city").alias("city"),
        F.col("_ok.area").alias("area"),
        F.col("_ok.street").alias("street"),
        F.when(has_ok, F.lit("OK")).otherwise(F.col("_last.reply_status")).alias("status"),
    )


def retry_queue(replies: DataFrame) -> DataFrame:
    """Queried points with no usable reply: attempts, last status and time."""
    p = parse_replies(replies)
    g = p.groupBy("lat", "lon").agg(
        F.bool_or("ok").alias("_any_ok"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "response", "reply_status")).alias("_last"),
    )
    return g.filter(~F.col("_any_ok")).select(
        "lat",
        "lon",
        "attempts",
        F.col("_last.reply_status").alias("last_status"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
    )


def _lookup_side(lookup: DataFrame, prefix: str) -> DataFrame:
    return lookup.select(*[F.col(c).alias(f"{prefix}{c}") for c in LOOKUP_COLUMNS])


def needs_location(df: DataFrame) -> Column:
    blank = F.col("location").isNull() | (ustrip("location") == "")
    return blank & F.col("lat").isNotNull() & F.col("lon").isNotNull()


def fill_locations(inventory: DataFrame, lookup: DataFrame) -> DataFrame:
    """Blank locations with a point take the point's resolved address (null on a miss).

    Adds ``_eligible`` and ``_resolved`` flags for reporting.
    """
    lk = _lookup_side(lookup, "_g_")
    cond = (inventory["lat"] == lk["_g_lat"]) & (inventory["lon"] == lk["_g_lon"])
    j = inventory.join(lk, cond, "left")
    elig = needs_location(j)
    addr = F.col("_g_formatted_address")
    out = set_columns(
        j,
        {
            "location": F.when(elig, addr).otherwise(F.col("location")),
            "_eligible": elig,
            "_resolved": elig & addr.isNotNull(),
        }
    )
    return out.drop(*[f"_g_{c}" for c in LOOKUP_COLUMNS])


def fill_report(filled: DataFrame) -> DataFrame:
    """Per file: rows eligible for a lookup, resolved and failed."""
    return filled.groupBy("file_id").agg(
        F.count_if("_eligible").alias("eligible"),
        F.count_if("_resolved").alias("resolved"),
        F.count_if(F.col("_eligible") & ~F.col("_resolved")).alias("failed"),
    )


def enrich_with_lookup(inventory: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of the lookup record of each row's exact point, as ``_g_*`` columns."""
    lk = _lookup_side(lookup, "_g_")
    cond = (inventory["lat"] == lk["_g_lat"]) & (inventory["lon"] == lk["_g_lon"])
    return inventory.join(lk, cond, "left")


Resolver = Callable[[pd.DataFrame], pd.DataFrame]


def resolve_points(points: DataFrame, resolver: Resolver, fetched_at: dt.datetime) -> DataFrame:
    """Replies for ``points`` (lat, lon, attempt) from ``resolver``, run batch-wise on executors.

    ``resolver`` receives a pandas frame of points and returns one reply row per point with
    ``lat``, ``lon``, ``http_status`` and ``response`` (the reply text, or null on failure).
    An exception fails only its batch's points, which are answered with HTTP status 599.
    """

    def run(batches):
        for pdf in batches:
            try:
                out = resolver(pdf)
                out = out[["lat", "lon", "http_status", "response"]]
            except Exception:
                out = pd.DataFrame(
                    {"lat": pdf["lat"], "lon": pdf["lon"], "http_status": 599, "response": None}
                )
            yield out.astype({"lat": "float64", "lon": "float64", "http_status": "int32"})

    ship_package(points.sparkSession, sitegrid)
    replies = points.mapInPandas(run, REPLY_SCHEMA)
    return replies.withColumn("fetched_at", F.lit(fetched_at).cast("timestamp_ntz"))


def resolve_until_done(
    points: DataFrame,
    replies: DataFrame,
    resolver: Resolver,
    max_rounds: int = 3,
    start: dt.datetime | None = None,
) -> tuple[DataFrame, list[dict]]:
    """Resolve ``points`` in rounds, retrying failed points, until all resolve or rounds run out.

    Returns the replies table with every new reply appended, and one summary per round.
    Points that the given replies leave open are found once; a round then asks only for those
    the round before left open, and stores only its own replies.
    """
    start = start or dt.datetime(2026, 7, 1)
    rounds = []
    all_replies = replies.select("lat", "lon", "http_status", "response", "fetched_at")
    known = parse_replies(all_replies).filter("ok").select("lat", "lon")
    todo = reliable_checkpoint(points.select("lat", "lon").distinct().join(known, ["lat", "lon"], "left_anti"))
    for r in range(1, max_rounds + 1):
        n = todo.count()
        if n == 0:
            break
        new = reliable_checkpoint(resolve_points(todo.withColumn("attempt", F.lit(r)), resolver, start + dt.timedelta(minutes=r)))
        ok = reliable_checkpoint(parse_replies(new).filter("ok").select("lat", "lon"))
        rounds.append({"round": r, "asked": n, "resolved": ok.count()})
        all_replies = all_replies.unionByName(new)
        if r < max_rounds:
            todo = reliable_checkpoint(todo.join(ok, ["lat", "lon"], "left_anti"))
    return all_replies, rounds
