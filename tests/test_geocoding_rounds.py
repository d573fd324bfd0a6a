"""Rounds of reverse geocoding: who is asked again, and what is computed again."""

import json

import pandas as pd
from pyspark.sql import functions as F

from sitegrid.operators import geocoding as geo


def test_rounds_ask_only_open_points_and_find_points_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        seen.add(1)
        return x

    def resolver(points: pd.DataFrame) -> pd.DataFrame:
        # Made-up geocoder for the test: point n answers in round n, and point 9 never.
        found = json.dumps({"status": "OK", "results": [{"formatted_address": "a", "address_components": []}]})
        ok = (points["lat"] <= points["attempt"]) & (points["lat"] < 9)
        return points.assign(http_status=ok.map({True: 200, False: 503}), response=ok.map({True: found, False: None}))

    replies = spark.createDataFrame([], "lat double, lon double, http_status int, response string, fetched_at timestamp_ntz")
    points = spark.createDataFrame([(float(n),) for n in (1, 2, 3, 9)], "n double").select(counted("n").alias("lat"), F.lit(0.0).alias("lon"))
    out, rounds = geo.resolve_until_done(points, replies, resolver, max_rounds=3)
    assert [(r["asked"], r["resolved"]) for r in rounds] == [(4, 1), (3, 1), (2, 1)]
    assert out.count() == 9 and seen.value == 4
