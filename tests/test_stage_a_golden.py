"""Stage A end to end on a hand-built sheet whose expected output is derived by hand."""

import pytest
from pyspark.sql import types as T

from sitegrid.operators.inventory import RAW_FIELDS
from sitegrid.plans.inventory import StageA

MAPPED = [
    "billboard_id",
    "format_type",
    "lighting_type",
    "latitude",
    "longitude",
    "coordinates",
    "width_ft",
    "height_ft",
    "dimensions",
    "minimal_price",
    "base_rate_per_month",
    "image_urls",
]

# row_no, id, format, lighting, lat, lon, coordinates, width, height, dimensions, min price, base rate, image
SHEET = [
    (1, " A1 ", "Hoarding", "BACK LIT", "12.9", "77.6", None, "40", "20", None, "Rs. 50,000", None, "a.jpg"),
    (2, "A1", "Hoarding", "LED", "1", "1", None, "99", "99", None, "1", None, "b.jpg"),
    (3, None, "Hoarding", "LED", "1", "1", None, "99", "99", None, "1", None, "b.jpg"),
    (4, "A2", "Hoarding", "led", None, None, "77.60, 12.95", None, None, "60x25", "on request", None, "c.jpg"),
    (5, "A3", "Hoarding", "NON LIT", "0", "0", None, "20", "10", None, "10000", None, "none"),
    (6, "A4", "Bus Shelter", "semi-lit", "0", "72.8", None, None, None, "12W", "20000", "18000", "d.jpg"),
    (7, "A5", "Skywalk", None, "19.1", "72.9", None, None, None, None, "30000", None, "e.jpg"),
    (8, "A6", "Pole Kiosk", "UNLIT", "19.2", None, None, "4", "3", None, None, None, "f.jpg"),
]

ROW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)

FILE_SCHEMA = (
    "file_id long, original_filename string, uploaded_at timestamp_ntz, "
    "rename_mapping array<struct<source_header:string,target_field:string>>, keep_columns array<string>"
)


def build(spark, mapped=MAPPED, sheet=SHEET):
    rows = []
    for rec in sheet:
        cells = dict(zip(["row_no", *MAPPED], rec))
        rows.append(tuple([1, cells["row_no"]] + [cells.get(f) if f in mapped else None for f in RAW_FIELDS]))
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    files = spark.createDataFrame(
        [(1, "golden.csv", None, [(f.upper(), f) for f in mapped], [])], FILE_SCHEMA
    )
    return StageA(df, files)


def test_golden_clean_inventory(spark):
    stage = build(spark)
    got = {
        r["billboard_id"]: r
        for r in stage.clean().collect()
    }
    assert set(got) == {"A1", "A2", "A4", "A5"}
    expected = {
        "A1": ("Hoarding", "Backlit", 12.9, 77.6, 40.0, 20.0, 0, 1, 50000.0, 55000.0),
        "A2": ("Hoarding", "Digital", 12.95, 77.6, 30.0, 15.0, 10, 1, 25000.0, 27500.0),
        "A4": ("Bus_Shelter", "Semi-Lit", 0.0, 72.8, 12.0, 5.0, 0, 1, 18000.0, 19800.0),
        "A5": ("Gantry", None, 19.1, 72.9, 20.0, 10.0, 0, 1, 30000.0, 33000.0),
    }
    for bid, exp in expected.items():
        r = got[bid]
        actual = (
            r["format_type"],
            r["lighting_type"],
            r["lat"],
            r["lon"],
            r["width_ft"],
            r["height_ft"],
            r["frequency_per_minute"],
            r["quantity"],
            r["base_rate_per_month"],
        )
        assert actual == exp[:9], bid
        assert r["card_rate_per_month"] == pytest.approx(exp[9])
        assert r["card_rate_per_unit"] == pytest.approx(exp[9])
        assert r["base_rate_per_unit"] == exp[8]


def test_golden_validation_report(spark):
    stage = build(spark)
    rep = [tuple(r) for r in stage.validation_report().collect()]
    assert rep == [(1, 4, 1, 1, "SUCCESS_WITH_DROPS")]
    reasons = {r["billboard_id"]: r["reject_reason"] for r in stage.rejected().collect()}
    assert reasons == {"A3": "image", "A6": "coordinates"}


def test_file_without_format_keeps_own_sizes(spark):
    mapped = [f for f in MAPPED if f != "format_type"]
    stage = build(spark, mapped=mapped)
    got = {r["billboard_id"]: (r["width_ft"], r["height_ft"]) for r in stage.clean().collect()}
    assert got["A1"] == (40.0, 20.0)
    assert got["A5"] == (None, None)
    assert got["A2"] == (None, None)


def test_file_without_minimal_price_keeps_null_base(spark):
    mapped = [f for f in MAPPED if f != "minimal_price"]
    stage = build(spark, mapped=mapped)
    got = {r["billboard_id"]: r["base_rate_per_month"] for r in stage.clean().collect()}
    assert got["A4"] == 18000.0
    assert got["A1"] is None


def test_all_null_prices_fall_back(spark):
    sheet = [tuple(list(r[:10]) + [None, None] + [r[12]]) for r in SHEET]
    stage = build(spark, sheet=sheet)
    got = {r["billboard_id"]: r["base_rate_per_month"] for r in stage.clean().collect()}
    assert set(got.values()) == {15000.0}


def test_no_id_column_gives_no_rows(spark):
    mapped = [f for f in MAPPED if f != "billboard_id"]
    stage = build(spark, mapped=mapped)
    assert stage.clean().count() == 0
    assert [tuple(r) for r in stage.validation_report().collect()] == [(1, 0, 0, 0, "SUCCESS")]
