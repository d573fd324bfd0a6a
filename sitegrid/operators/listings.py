"""Stage B: marketplace listings from the clean inventory.

A listing takes its category from the format catalogue (by a normalized key), its
address fields from the geocode lookup, and generated title and description text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegrid.functions.frames import set_columns
from sitegrid.functions import labels, numbers
from sitegrid.functions.text import clean_text, format_token, lookup_key, nonblank, ustrip
from sitegrid.operators.geocoding import enrich_with_lookup
from sitegrid.operators.inventory import RAW_FIELDS, null_na_tokens
from sitegrid.session import bounded_broadcast, row_bound

LISTING_UNIT = "ft"
LISTING_STATUS = "active"
VERIFICATION_STATUS = "approved"

# Listing columns after the two tenant ids, with their source or constant.
LISTING_COLUMNS = [
    "organization_id",
    "owner_id",
    "file_id",
    "source_iid",
    "category_id",
    "lighting_type",
    "quantity",
    "title",
    "description",
    "lat",
    "lon",
    "google_location",
    "address",
    "city",
    "street",
    "area",
    "landmark",
    "height",
    "width",
    "unit",
    "resolution",
    "area_sqm",
    "card_rate_per_unit",
    "base_rate_per_unit",
    "listing_status",
    "verification_status",
    "thumbnail_url",
    "verified_by",
    "verified_at",
    "admin_notes",
    "supporting_documents",
    "is_archived",
    "updated_by",
    "representative_id",
    "representative_name",
    "representative_email",
]


def category_catalogue(entries: DataFrame) -> DataFrame:
    """Per lookup key: the id of the latest (largest seq) entry with a non-blank id."""
    e = entries.withColumn("_cid", ustrip("category_id")).filter(F.col("_cid").isNotNull() & (F.col("_cid") != ""))
    g = e.groupBy(lookup_key(F.col("name")).alias("_key")).agg(F.max(F.struct("seq", "_cid")).alias("_w"))
    return g.select("_key", F.col("_w._cid").alias("category_id"))


def attach_categories(df: DataFrame, entries: DataFrame, column: str = "format_type") -> DataFrame:
    """Adds ``format_token`` and ``category_id`` by the format's lookup key."""
    cat = category_catalogue(entries)
    cat = bounded_broadcast(cat, row_bound(entries))
    token = format_token(column)
    keyed = set_columns(df, {"format_token": token, "_key": lookup_key(token)})
    return keyed.join(cat, "_key", "left").drop("_key")


def listing_categories(clean: DataFrame, entries: DataFrame) -> DataFrame:
    """Per distinct non-null format of the clean inventory: its token and category id."""
    formats = clean.select("format_type").filter(F.col("format_type").isNotNull()).distinct()
    return attach_categories(formats, entries).select("format_type", "format_token", "category_id")


def missing_categories(clean: DataFrame, entries: DataFrame) -> DataFrame:
    """Non-empty formats of the clean inventory without a category, with their site counts."""
    counts = (
        clean.filter(F.col("format_type").isNotNull() & (F.col("format_type") != ""))
        .groupBy("format_type")
        .agg(F.count(F.lit(1)).alias("n_sites"))
    )
    return attach_categories(counts, entries).filter(F.col("category_id").isNull()).select("format_type", "n_sites")


def format_words(c) -> Column:
    """Cleaned format with '_' as space, first character upper and the rest lower."""
    t = F.translate(clean_text(c), "_", " ")
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def size_text(width, height) -> Column:
    return F.concat(labels.print_double(width), F.lit("x"), labels.print_double(height), F.lit(" ft"))


def text_columns(df: DataFrame) -> DataFrame:
    """Lighting code, price label, title and description; needs the ``_g_`` lookup columns."""
    fmt = format_words("format_type")
    loc = clean_text("location")
    g_city = clean_text("_g_city")
    city = F.when(g_city != "", g_city).otherwise(clean_text("city"))
    size = size_text(F.col("width_ft"), F.col("height_ft"))
    code = labels.lighting_code("lighting_type")
    price = labels.price_label("base_rate_per_unit")
    title = F.concat(fmt, F.lit(" in "), loc, F.lit(", "), city, F.lit(" ("), size, F.lit(")"))
    desc = F.concat(
        labels.lighting_label(code),
        F.lit(" "),
        fmt,
        F.lit(" located at "),
        loc,
        F.lit(", "),
        city,
        F.lit(". This unit measures "),
        size,
        F.lit(" and is available at "),
        price,
        F.lit(" per month."),
    )
    return set_columns(df, {"lighting_code": code, "price_label": price, "title": title, "description": desc})


def listing_text(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    df = text_columns(enrich_with_lookup(clean, lookup))
    return df.select("file_id", "billboard_id", "lighting_code", "price_label", "title", "description")


def build_listings(
    clean: DataFrame, entries: DataFrame, lookup: DataFrame, organization_id: str, owner_id: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One 36-column listing (file id included) per clean inventory row, after its ``keep`` columns."""
    df = text_columns(enrich_with_lookup(attach_categories(clean, entries), lookup))
    s = F.lit(None).cast("string")
    cols = {
        "organization_id": F.lit(organization_id),
        "owner_id": F.lit(owner_id),
        "file_id": F.col("file_id"),
        "source_iid": F.col("billboard_id"),
        "category_id": F.col("category_id"),
        "lighting_type": F.col("lighting_code"),
        "quantity": F.col("quantity").cast("int"),
        "title": F.col("title"),
        "description": F.col("description"),
        "lat": F.col("lat"),
        "lon": F.col("lon"),
        "google_location": F.col("_g_formatted_address"),
        "address": F.col("location"),
        "city": F.coalesce(nonblank(F.col("_g_city")), F.col("city")),
        "street": F.coalesce(nonblank(F.col("_g_street")), F.col("area")),
        "area": F.coalesce(nonblank(F.col("_g_area")), F.col("area")),
        "landmark": F.col("district"),
        "height": F.col("height_ft"),
        "width": F.col("width_ft"),
        "unit": F.lit(LISTING_UNIT),
        "resolution": s,
        "area_sqm": F.lit(None).cast("double"),
        "card_rate_per_unit": F.col("card_rate_per_unit"),
        "base_rate_per_unit": F.col("base_rate_per_unit"),
        "listing_status": F.lit(LISTING_STATUS),
        "verification_status": F.lit(VERIFICATION_STATUS),
        "thumbnail_url": F.col("image_urls"),
        "verified_by": s,
        "verified_at": F.lit(None).cast("timestamp_ntz"),
        "admin_notes": s,
        "supporting_documents": s,
        "is_archived": F.lit(False),
        "updated_by": s,
        "representative_id": s,
        "representative_name": s,
        "representative_email": s,
    }
    return df.select(*keep, *[cols[c].alias(c) for c in LISTING_COLUMNS])


def sheet_fields(files: DataFrame) -> DataFrame:
    """Per file: which fields its sheet has (``maps``) and whether they can tell a site's place."""
    targets = F.transform("rename_mapping", lambda m: m["target_field"])
    has = lambda f: F.coalesce(F.array_contains(targets, f), F.lit(False))
    placed = has("coordinates") | (has("latitude") & has("longitude"))
    return files.select("file_id", F.struct(*(has(f).alias(f) for f in RAW_FIELDS)).alias("maps"), placed.alias("placed"))


def refused_sheets(files: DataFrame) -> DataFrame:
    """Files whose sheets have neither coordinates nor both latitude and longitude."""
    refused = sheet_fields(files).where(~F.col("placed")).select("file_id")
    return files.select("file_id", "original_filename").join(refused, "file_id", "left_semi")


def sheet_inventory(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Mapped rows of sheets uploaded by hand, in the columns that listings are built from.

    Nothing is cleaned: every row counts (exact copies of one ``row_no`` once), whatever its id,
    and texts stay as they are. Numbers are whole-string numbers, else null. A field that the
    sheet lacks has a stand-in: the place comes from ``coordinates`` (lat, lon), the size from
    '<width> x <height>' in ``dimensions``, the quantity is 1 and rates are 0. Sheets that
    can't tell a place give no rows (:func:`refused_sheets`).
    """
    fields = bounded_broadcast(sheet_fields(files).where("placed"), row_bound(files.select("file_id")))
    once = null_na_tokens(rows).dropDuplicates(["file_id", "row_no"]).join(fields, "file_id")
    own = lambda f: F.when(F.col("maps")[f], F.col(f))
    number = lambda f, absent: F.when(F.col("maps")[f], numbers.to_number(f)).otherwise(absent)
    lat, lon = numbers.lat_lon_pair(own("coordinates"))
    width, height = numbers.width_by_height(own("dimensions"))
    texts = ("billboard_id", "format_type", "lighting_type", "location", "city", "area", "district", "image_urls")
    return once.select(
        "file_id",
        "row_no",
        *(own(f).alias(f) for f in texts),
        number("latitude", lat).alias("lat"),
        number("longitude", lon).alias("lon"),
        number("width_ft", width).alias("width_ft"),
        number("height_ft", height).alias("height_ft"),
        F.when(F.col("maps.quantity"), numbers.to_int("quantity")).otherwise(1).alias("quantity"),
        number("base_rate_per_month", F.lit(0.0)).alias("base_rate_per_unit"),
        number("card_rate_per_month", F.lit(0.0)).alias("card_rate_per_unit"),
    )


def split_image_urls(clean: DataFrame) -> DataFrame:
    """Each site's image cell as a list of stripped, non-empty URLs, and its length."""
    img = F.col("image_urls")
    items = F.filter(F.transform(F.split(img, ",", -1), lambda x: ustrip(x)), lambda x: x != "")
    empty = img.isNull() | ustrip(img).isin("", "None")
    lst = F.when(empty, F.array().cast("array<string>")).otherwise(items)
    return clean.select("file_id", "billboard_id", lst.alias("image_list"), F.size(lst).cast("int").alias("n_images"))


def normalize_listing_input(sheet: DataFrame) -> DataFrame:
    """Stage B input clean-up for a sheet uploaded by hand (any header spelling).

    Headers are stripped and lower-cased; ``latitude`` becomes ``lat`` and ``longitude`` or
    ``lng`` becomes ``lon``; monthly rates become per-unit rates where the per-unit column is
    absent. Absent ``width_ft``/``height_ft`` come from the first ``<w> x <h>`` in
    ``dimensions``, absent ``lat``/``lon`` from the first two numbers of ``coordinates``
    (lat, lon). A sheet with no way to coordinates is rejected before any job runs.
    """
    names = [c.strip().lower() for c in sheet.columns]
    renamed = []
    for n in names:
        if n == "latitude":
            n = "lat"
        elif n in ("longitude", "lng"):
            n = "lon"
        renamed.append(n)
    for month, unit in (("base_rate_per_month", "base_rate_per_unit"), ("card_rate_per_month", "card_rate_per_unit")):
        if unit not in renamed:
            renamed = [unit if n == month else n for n in renamed]
    df = sheet.toDF(*renamed)
    cols = {}
    if "dimensions" in df.columns:
        w, h = numbers.width_by_height(F.col("dimensions"))
        if "width_ft" not in df.columns:
            cols["width_ft"] = w
        if "height_ft" not in df.columns:
            cols["height_ft"] = h
    if "coordinates" in df.columns:
        lat, lon = numbers.lat_lon_pair(F.col("coordinates"))
        if "lat" not in df.columns:
            cols["lat"] = lat
        if "lon" not in df.columns:
            cols["lon"] = lon
    df = set_columns(df, cols) if cols else df
    if "lat" not in df.columns or "lon" not in df.columns:
        raise ValueError("sheet has neither lat/lon nor coordinates columns")
    return set_columns(df, {"lat": F.col("lat").try_cast("double"), "lon": F.col("lon").try_cast("double")})
