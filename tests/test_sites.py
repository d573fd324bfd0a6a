"""Sites over all files, and listings straight from uploaded sheets."""

from helpers import assert_matches_sql, assert_same_rows
from sitegrid.operators import history
from sitegrid.operators import listings as lst
from sitegrid.operators.inventory import RAW_FIELDS
from sitegrid.plans import listings, sites, sites_sql

FILES = "file_id bigint, original_filename string, rename_mapping array<struct<source_header:string,target_field:string>>"
rows = lambda df: [tuple(r) for r in df.collect()]


def test_current_inventory(spark, folder, scratch):
    first = sites.current_inventory(spark, folder, scratch)
    again = sites.current_inventory(spark, folder, scratch)
    assert_matches_sql(again, sites_sql.CURRENT_INVENTORY_SQL, folder)
    assert first.count() == again.count()  # the version before is still whole


def test_site_rate_history(spark, folder):
    assert_matches_sql(sites.site_rate_history(spark, folder), sites_sql.SITE_RATE_HISTORY_SQL, folder)


def test_unchanged_periods(spark):
    values = [100.0, 100.0, 120.0, None, None, 100.0]
    data = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)] + [("b", 0, None), (None, 3, 1.0)], "k string, at int, v double")
    got = history.unchanged_periods(data.repartition(4), "k", ["at"], ["v"])
    assert_same_rows(rows(got), [("a", 1, 0, 100.0, 2), ("a", 2, 2, 120.0, 1), ("a", 3, 3, None, 2), ("a", 4, 5, 100.0, 1), ("b", 1, 0, None, 1), (None, 1, 3, 1.0, 1)])


def sheet_rows(spark, *cells):
    types = "file_id bigint, row_no bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    return spark.createDataFrame([(f, n, *(c.get(x) for x in RAW_FIELDS)) for f, n, c in cells], types)


def test_listings_from_uploaded_sheets(spark):
    # Made up for the test: one sheet with all columns, one with stand-ins only, one without a place.
    mapping = lambda *fields: [(f.title(), f) for f in fields]
    files = spark.createDataFrame(
        [(1, "full.csv", mapping(*RAW_FIELDS)), (2, "short.csv", mapping("billboard_id", "coordinates", "dimensions", "format_type")), (3, "lost.csv", mapping("billboard_id", "latitude")), (4, "none.csv", None)],
        FILES,
    )
    full = dict(billboard_id=" A ", latitude="12.5", longitude="77.5N", width_ft="40", height_ft="x", dimensions="1x2", quantity="0", lighting_type="Front Lit", format_type="bus shelter",
                location="Main  Road", city="pune", area="Camp", district="nan", base_rate_per_month="1250.9", card_rate_per_month="1,300", coordinates="1,2")
    short = dict(billboard_id="B", coordinates="at 12.9, -77.5 or 3, 4", dimensions="Size 12.5 X 8 ft", format_type="Kiosk", latitude="5", city="unmapped")
    data = sheet_rows(spark, (1, 1, full), (1, 1, full), (1, 2, {}), (2, 1, short), (2, 2, short), (3, 1, dict(billboard_id="C", latitude="1")), (4, 1, short))
    categories = spark.createDataFrame([(1, "Bus_Shelter", "c1")], "seq int, name string, category_id string")
    points = spark.createDataFrame([(12.9, -77.5, "Full address", "Bengaluru", None, "MG Road", "OK")], "lat double, lon double, formatted_address string, city string, area string, street string, status string")
    made = lst.build_listings(lst.sheet_inventory(data, files), categories, points, "org", "own", ("row_no",))
    found = {(r.file_id, r.row_no): r for r in made.collect()}
    assert made.count() == len(found) == 4
    a, empty, b = found[1, 1], found[1, 2], found[2, 1]
    assert (a.source_iid, a.lat, a.lon, a.width, a.height, a.quantity) == (" A ", 12.5, None, 40.0, None, 0)
    assert (a.base_rate_per_unit, a.card_rate_per_unit, a.category_id, a.landmark) == (1250.9, None, "c1", None)
    assert a.title == "Bus shelter in Main Road, pune (40.0x0.0 ft)"
    assert a.description == "Frontlit Bus shelter located at Main Road, pune. This unit measures 40.0x0.0 ft and is available at ₹1,250 per month."
    assert (empty.source_iid, empty.quantity, empty.lat, empty.base_rate_per_unit) == (None, None, None, None)
    assert (b.lat, b.lon, b.width, b.height, b.quantity, b.base_rate_per_unit, b.category_id) == (12.9, -77.5, 12.5, 8.0, 1, 0.0, None)
    assert (b.google_location, b.city, b.street, b.area) == ("Full address", "Bengaluru", "MG Road", None)
    assert b.title == "Kiosk in , Bengaluru (12.5x8.0 ft)"
    assert sorted(r.file_id for r in lst.refused_sheets(files).collect()) == [3, 4]


def test_sheet_listings_export(spark, folder, scratch):
    made = listings.sheet_listings(spark, folder)
    done = listings.export_sheet_listings(spark, folder, scratch, "org-default", "owner-default")
    refused = {r.file_id for r in spark.read.parquet(done["refused_files"]).collect()}
    data = spark.read.parquet(f"{folder}/vendor_rows.parquet").select("file_id", "row_no").distinct()
    assert made.count() == data.where(~data.file_id.isin(*refused, -1)).count()
    assert done["exported"] == (spark.read.parquet(f"{scratch}/missing_categories").count() == 0)
    if done["exported"]:
        assert_same_rows(rows(spark.read.parquet(done["listings"]).select(*made.columns)), rows(made))
