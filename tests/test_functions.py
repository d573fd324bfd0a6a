"""Golden cases for the Column parsers and vocabularies, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from sitegrid.functions import labels, numbers, text
from sitegrid.operators import listings


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_parse_price(spark):
    cases = {
        "Rs. 50,000": 50000.0,
        "1,20,000.50": 120000.5,
        "10000-15000": 10000.0,
        "-500": 500.0,
        ".5": 5.0,
        "1.5 Lakh": 1.5,
        "on request": None,
        "₹ 1,20,000": 120000.0,
        None: None,
    }
    df = one_col(spark, list(cases))
    got = dict(df.select("v", numbers.parse_price("v").alias("p")).collect())
    assert got == cases


def test_lon_lat_text(spark):
    cases = {
        "77.60, 12.95": (12.95, 77.6),
        "1,2,3": (2.0, 1.0),
        "0, 0": (0.0, 0.0),
        "0,0": (None, None),
        "77.6 12.9": (None, None),
        "77.6,x": (None, None),
        "nan": (None, None),
        "": (None, None),
        None: (None, None),
        "19.1°N, 72.8": (None, None),
    }
    df = one_col(spark, list(cases), "coordinates")
    lat, lon = numbers.lon_lat_text("coordinates")
    got = {r[0]: (r[1], r[2]) for r in df.select("coordinates", lat, lon).collect()}
    assert got == cases


def test_lat_lon_pair(spark):
    cases = {
        "12.34, 56.78": (12.34, 56.78),
        "12.34 56.78": (12.34, 56.78),
        "-33.9,151.2": (-33.9, 151.2),
        "12.34": (None, None),
    }
    df = one_col(spark, list(cases))
    lat, lon = numbers.lat_lon_pair("v")
    got = {r[0]: (r[1], r[2]) for r in df.select("v", lat, lon).collect()}
    assert got == cases


def test_marked_dimensions(spark):
    cases = {
        "40W x 20H": (40.0, 20.0),
        "12.5 w": (12.5, None),
        "40x20": (None, None),
        "W 40 H 20": (None, 40.0),
        None: (None, None),
    }
    df = one_col(spark, list(cases))
    w = numbers.marked_dimension("v", "W")
    h = numbers.marked_dimension("v", "H")
    got = {r[0]: (r[1], r[2]) for r in df.select("v", w, h).collect()}
    assert got == cases


def test_width_by_height(spark):
    cases = {
        "10x20": (10.0, 20.0),
        "10 X 20": (10.0, 20.0),
        "10*20": (10.0, 20.0),
        "10 20": (None, None),
        "40W x 20H": (None, None),
    }
    df = one_col(spark, list(cases))
    w, h = numbers.width_by_height("v")
    got = {r[0]: (r[1], r[2]) for r in df.select("v", w, h).collect()}
    assert got == cases


def test_whole_numbers_and_integers(spark):
    df = one_col(spark, [" 12 ", "12.0", "12.5", "+3", "-1", "two", "1e3", "0x10", " 7 "])
    got = {r[0]: (r[1], r[2]) for r in df.select("v", numbers.to_number("v"), numbers.to_int("v")).collect()}
    assert got == {
        " 12 ": (12.0, 12),
        "12.0": (12.0, 12),
        "12.5": (12.5, None),
        "+3": (3.0, 3),
        "-1": (-1.0, -1),
        "two": (None, None),
        "1e3": (None, None),
        "0x10": (None, None),
        " 7 ": (7.0, 7),
    }


def test_standardize_format(spark):
    cases = {"Skywalk": "Gantry", "skywalk": "skywalk", "Wall Wrap": "Wall_Wrap", "Hoarding ": "Hoarding_", None: None}
    df = one_col(spark, list(cases))
    assert dict(df.select("v", labels.standardize_format("v")).collect()) == cases
    assert dict(df.select("v", labels.standardize_format(F.col("v"))).collect()) == cases


def test_standardize_lighting(spark):
    cases = {
        "back lit": "Backlit",
        "led": "Digital",
        "NON-LIT": "Non-Lit",
        " BACK LIT ": "Backlit",
        "semi-lit": "Semi-Lit",
        "BL": "Bl",
        "AMBIENT": "Ambilit",
        None: None,
    }
    df = one_col(spark, list(cases))
    assert dict(df.select("v", labels.standardize_lighting("v")).collect()) == cases
    assert dict(df.select("v", labels.standardize_lighting(F.col("v"))).collect()) == cases


def test_title_case(spark):
    cases = {"navi-mumbai": "Navi-Mumbai", "NEW DELHI": "New Delhi", "3rd street": "3Rd Street", "o'neil": "O'Neil", "pune ": "Pune "}
    df = one_col(spark, list(cases))
    assert dict(df.select("v", text.title_case("v")).collect()) == cases
    assert {k: k.title() for k in cases} == cases


def test_lighting_code(spark):
    cases = {
        "Backlit": "BL",
        "fl": "FL",
        "digital backlit": "Digital",
        "Ambilit": "Ambilit",
        "LED": "NL",
        "Unlit": "NL",
        None: "NL",
    }
    df = one_col(spark, list(cases))
    assert dict(df.select("v", labels.lighting_code("v")).collect()) == cases


def test_price_label(spark):
    df = spark.createDataFrame([(1234567.9,), (0.0,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(labels.price_label("v")).collect()]
    assert got == ["₹1,234,567", "₹0", "Price on Request", "Price on Request"]


def test_print_double_and_format_words(spark):
    df = spark.createDataFrame([(20.0, "Digital_OOH"), (12.5, " bus   shelter "), (None, None)], "w double, f string")
    got = df.select(labels.print_double("w"), listings.format_words("f")).collect()
    assert [tuple(r) for r in got] == [("20.0", "Digital ooh"), ("12.5", "Bus shelter"), ("0.0", "")]


def test_split_image_urls(spark):
    df = spark.createDataFrame(
        [(1, "a", "a.jpg, ,b.jpg"), (1, "b", ""), (1, "c", "None"), (1, "d", None), (1, "e", "x.jpg,x.jpg")],
        "file_id long, billboard_id string, image_urls string",
    )
    got = {r["billboard_id"]: (r["image_list"], r["n_images"]) for r in listings.split_image_urls(df).collect()}
    assert got == {
        "a": (["a.jpg", "b.jpg"], 2),
        "b": ([], 0),
        "c": ([], 0),
        "d": ([], 0),
        "e": (["x.jpg", "x.jpg"], 2),
    }


@pytest.mark.parametrize("value,expected", [("#N/A", None), ("nan", None), ("", None), ("n/a ", "n/a "), ("-", "-")])
def test_na_tokens(spark, value, expected):
    df = one_col(spark, [value])
    assert df.select(text.null_na("v")).collect()[0][0] == expected


def test_apply_mapping_renames_at_once(spark):
    from sitegrid.operators.mapping import apply_mapping

    raw = spark.createDataFrame([("1", "x", "y", "note")], "`S.No` string, a string, b string, Remarks string")
    out = apply_mapping(raw, {"S.No": "billboard_id", "a": "b", "b": "a"}, {"city": "Pune"}, ["Remarks"])
    r = out.collect()[0].asDict()
    assert r == {"billboard_id": "1", "b": "x", "a": "y", "Remarks": "note", "city": "Pune"}


def test_normalize_listing_input(spark):
    import pytest

    from sitegrid.operators.listings import normalize_listing_input

    sheet = spark.createDataFrame(
        [("A1", "10 X 20", "12.34 56.78", "5000")],
        "` Billboard_ID ` string, Dimensions string, Coordinates string, Base_Rate_Per_Month string",
    )
    r = normalize_listing_input(sheet).collect()[0].asDict()
    assert (r["width_ft"], r["height_ft"], r["lat"], r["lon"]) == (10.0, 20.0, 12.34, 56.78)
    assert r["base_rate_per_unit"] == "5000" and r["billboard_id"] == "A1"
    with pytest.raises(ValueError):
        normalize_listing_input(spark.createDataFrame([("A1",)], "id string"))
