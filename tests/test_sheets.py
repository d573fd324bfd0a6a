"""Raw vendor sheets with headers of their own, cleaned in one job."""

import os

from helpers import assert_same_rows
from sitegrid.plans.sheets import clean_sheets
from sitegrid.sources.csv_files import read_records, sink_csv

ALIASES = "field string, required boolean"
FILES = "file_id bigint, original_filename string, uploaded_at timestamp_ntz, headers array<string>, keep_columns array<string>, rename_mapping array<struct<source_header:string,target_field:string>>"


def write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_sheets_with_their_own_headers(spark, scratch):
    # Made up for the test: three vendors' sheets of one site each or more.
    sheets = os.path.join(scratch, "sheets")
    write(sheets, "1.csv", ' Site No ,Where,"Pics\nof it",Lat,Lng,extra\nA1 ,"Main, Road",u1,12.5,77.5,x\nA1,again,u2,1,1,\nA2,No Pic,,12,77,\n')
    write(sheets, "2.csv", "Lng,Site No,Lat,Pics,Where\n77.5,B1,12.5,u3,Café\n", "cp1252")
    write(sheets, "3.csv", "Site No,Lat,Lng\nC1,1,2\n")
    names = {"Site No": "billboard_id", "Where ": "location", "Lat": "latitude", "Lng": "longitude", "Pics": "image_urls", "Absent": "city"}
    mapping = list(names.items())
    late = [("Pics\nof it", "image_urls")]
    files = spark.createDataFrame(
        [(1, "north.csv", None, ["x"] * 6, [], mapping + late), (2, "a b (1).xlsx", None, ["x"] * 5, [], mapping), (3, "south.csv", None, ["x"] * 3, [], mapping)], FILES
    )
    aliases = spark.createDataFrame([(f, True) for f in ("billboard_id", "location", "latitude", "image_urls", "city")], ALIASES)
    constants = spark.createDataFrame([(1, "city", "delhi"), (2, "city", "goa"), (2, "location", "Fixed")], "file_id bigint, field string, value string")
    out = clean_sheets(spark, sheets, files, aliases, constants, os.path.join(scratch, "out"))
    read = lambda name: spark.read.parquet(out[name])
    assert_same_rows([tuple(r) for r in read("blocked_files").collect()], [(3, "city"), (3, "image_urls"), (3, "location")])
    clean = read("clean_inventory").select("file_id", "billboard_id", "lat", "lon", "city", "location", "image_urls").collect()
    assert_same_rows([tuple(r) for r in clean], [(1, "A1", 12.5, 77.5, "Delhi", "Main, Road", "u1"), (2, "B1", 12.5, 77.5, "Goa", "Fixed", "u3")])
    assert [tuple(r) for r in read("quarantine").select("file_id", "billboard_id", "reject_reason").collect()] == [(1, "A2", "image")]
    assert sorted(r.file_id for r in read("validation_report").collect()) == [1, 2]
    assert sorted(n for n in os.listdir(out["processed"]) if n[0] not in "._") == ["processed_a b (1)", "processed_north"]


def test_outputs_are_replaced_whole(spark, scratch):
    files = spark.createDataFrame([(1, "a:b #2.csv", None), (2, "c.csv", None)], "file_id bigint, original_filename string, uploaded_at timestamp_ntz")
    rows = lambda *r: spark.createDataFrame(r, "file_id bigint, v string")
    text = lambda name: spark.read.option("header", True).csv(os.path.join(scratch, name.replace(":", "%3A"))).select("v").first()[0]
    sink_csv(rows((1, "old"), (2, "stays")), files, scratch)
    assert [tuple(r) for r in sink_csv(rows((1, "new"), (1, "new")), files, scratch).collect()] == [("processed_a:b #2", 1, 2)]
    assert text("processed_c") == "stays" and text("processed_a:b #2") == "new"
    # A run that stopped after it had put the old output aside: the next one restores it.
    aside = os.path.join(scratch, "_replaced-stopped")
    os.makedirs(aside)
    os.rename(os.path.join(scratch, "processed_c"), os.path.join(aside, "processed_c"))
    sink_csv(rows((1, "newer")), files, scratch)
    assert text("processed_c") == "stays" and text("processed_a:b #2") == "newer"


def test_headers_are_found_without_sorting_records(spark, scratch):
    sheets = os.path.join(scratch, "sheets")
    write(sheets, "1.csv", '\na,b\n1,"x\n\ny"\n\n,\n2,z\n')
    write(sheets, "2.csv", "b\n")
    write(sheets, "3.csv", "c,a\n3,4\n")
    records, heads = read_records(spark, sheets, max_columns=2)
    name = lambda r: os.path.basename(r.file_path)
    assert_same_rows([(name(r), *r.header) for r in heads.collect()], [("1.csv", "a", "b"), ("2.csv", "b", None), ("3.csv", "c", "a")])
    got = [(name(r), r.record_no, *r.cells) for r in records.collect()]
    assert_same_rows(got, [("1.csv", 1, "1", "x\n\ny"), ("1.csv", 2, None, None), ("1.csv", 3, "2", "z"), ("3.csv", 1, "3", "4")])
    for rows in (records, heads):
        assert "Sort" not in rows._jdf.queryExecution().executedPlan().toString()
