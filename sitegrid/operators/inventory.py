"""Stage A: turn mapped vendor rows into a deduplicated, parsed, imputed and validated inventory.

Input is the mapped vendor-row table (one all-string column per target field, plus
``file_id`` and ``row_no``) and the file table holding each file's confirmed mapping.
Every statistic is taken per file, so results for a file never depend on other files.

Scale notes
-----------
* Deduplication is an aggregation keyed by ``(file_id, billboard_id)`` that keeps the
  row with the smallest ``row_no``. It combines map-side, so a hot id (or a file holding a
  large share of all rows) never has all its copies in one task.
* Per-file format means and price medians are small aggregates joined back through a
  broadcast whose size is bounded before the join is planned (``bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegrid.functions import labels, numbers
from sitegrid.functions.frames import drop_columns, set_columns
from sitegrid.functions.text import null_na_sql, quote_name, title_case_sql, ustrip_sql
from sitegrid.session import bounded_broadcast, row_bound

# Target fields of a mapped vendor row, in catalogue order.
RAW_FIELDS = [
    "billboard_id",
    "latitude",
    "longitude",
    "coordinates",
    "width_ft",
    "height_ft",
    "dimensions",
    "quantity",
    "lighting_type",
    "format_type",
    "location",
    "address",
    "image_urls",
    "minimal_price",
    "locality",
    "frequency_per_minute",
    "city",
    "area",
    "district",
    "base_rate_per_month",
    "card_rate_per_month",
]

# Fields whose absence from a file's mapping changes how the file is cleaned.
FLAG_FIELDS = ["billboard_id", "format_type", "area", "location", "minimal_price", "image_urls", "coordinates"]

# Core clean-inventory columns in output order; ``locality`` is kept only on request.
CLEAN_COLUMNS = [
    "file_id",
    "billboard_id",
    "lat",
    "lon",
    "width_ft",
    "height_ft",
    "frequency_per_minute",
    "quantity",
    "base_rate_per_month",
    "card_rate_per_month",
    "base_rate_per_unit",
    "card_rate_per_unit",
    "city",
    "area",
    "district",
    "location",
    "format_type",
    "lighting_type",
    "image_urls",
    "locality",
]

# Per-axis defaults of the size imputation.
BUS_SHELTER = "Bus_Shelter"
BUS_SHELTER_SIZE = (25.0, 5.0)
DEFAULT_SIZE = (20.0, 10.0)
DIGITAL_FREQUENCY = 10
# Base-rate fallback when a file's median price is null or zero, and the card markup.
FALLBACK_BASE_RATE = 15000.0
CARD_MARKUP = 1.10

IMAGE_BLANKS = ["", "nan", "null", "none", "[]"]


def null_na_tokens(rows: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Null every raw field cell that is exactly an NA token."""
    fields = [f for f in (fields or RAW_FIELDS) if f in rows.columns]
    return set_columns(rows, {f: null_na_sql(quote_name(f)) for f in fields})


def file_flags(files: DataFrame) -> DataFrame:
    """Per file: whether its confirmed mapping targets each field, and kept columns."""
    targets = "transform(rename_mapping, m -> m.target_field)"
    cols = ["file_id"]
    cols += [f"coalesce(array_contains({targets}, '{f}'), false) AS maps_{f}" for f in FLAG_FIELDS]
    cols.append("coalesce(array_contains(keep_columns, 'locality'), false) AS keeps_locality")
    return files.selectExpr(*cols)


def attach_file_flags(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Join each row to its file's mapping flags (broadcast while the file table is small)."""
    flags = file_flags(files)
    flags = bounded_broadcast(flags, row_bound(files.select("file_id")))
    return rows.join(flags, "file_id", "inner")


def dedup_first(rows: DataFrame, columns: list[str], key: str = "billboard_id", order: str = "row_no") -> DataFrame:
    """Keep the first row in file order per ``(file_id, stripped key)``.

    Null keys are dropped; the rest are stripped of Unicode whitespace (a blank key
    survives as ''). Identical repeated rows collapse into one. ``columns`` are the
    other columns to carry through. The minimum is taken with map-side combine, so
    many copies of one key never meet in one task before being reduced.
    """
    others = [c for c in columns if c not in ("file_id", key, order)]
    carried = ", ".join(quote_name(c) for c in [order, *others])
    keyed = rows.where(F.col(key).isNotNull()).selectExpr(
        "file_id", f"{ustrip_sql(quote_name(key))} AS {quote_name(key)}", f"struct({carried}) AS _row"
    )
    first = keyed.groupBy("file_id", key).agg(F.min("_row").alias("_first"))
    return first.selectExpr("file_id", quote_name(key), *[f"_first.{quote_name(c)} AS {quote_name(c)}" for c in [order, *others]])


def standardize(df: DataFrame) -> DataFrame:
    """Stage A format and lighting labels."""
    return set_columns(
        df,
        {
            "format_type": labels.format_label_sql("format_type"),
            "lighting_type": labels.lighting_label_sql("lighting_type"),
        },
    )


def coordinates(df: DataFrame) -> DataFrame:
    """Numeric ``lat``, ``lon``; both come from ``coordinates`` (lon, lat) when either is null."""
    c_lat, c_lon = numbers.lon_lat_sql("coordinates")
    replace = "(latitude IS NULL OR longitude IS NULL)"
    return set_columns(
        df,
        {
            "lat": f"CASE WHEN {replace} THEN {c_lat} ELSE {numbers.number_sql('latitude')} END",
            "lon": f"CASE WHEN {replace} THEN {c_lon} ELSE {numbers.number_sql('longitude')} END",
        },
    )


def hierarchy(df: DataFrame) -> DataFrame:
    """City title case, district fallback, derived area and location."""
    city = title_case_sql("city")
    head = ustrip_sql("substring_index(locality, ',', 1)")
    area_from_locality = f"CASE WHEN contains(locality, ',') THEN {head} ELSE locality END"
    return set_columns(
        df,
        {
            "city": city,
            "district": f"coalesce(district, {city})",
            "area": f"CASE WHEN maps_area THEN area ELSE {area_from_locality} END",
            "location": "CASE WHEN maps_location THEN location ELSE address END",
        },
    )


def geography(df: DataFrame) -> DataFrame:
    return hierarchy(coordinates(df))


def parsed_sizes(df: DataFrame) -> DataFrame:
    """Own width and height: the numeric cell, else the W/H-marked number in ``dimensions``."""
    return set_columns(
        df,
        {
            "width_ft": f"coalesce({numbers.number_sql('width_ft')}, {numbers.marked_sql('dimensions', 'W')})",
            "height_ft": f"coalesce({numbers.number_sql('height_ft')}, {numbers.marked_sql('dimensions', 'H')})",
        },
    )


def counts(df: DataFrame) -> DataFrame:
    """Spot frequency and quantity with their defaults (needs standardized labels)."""
    digital = f"(format_type = '{labels.DIGITAL_FORMAT}' OR lighting_type = '{labels.DIGITAL_LIGHTING}')"
    freq_default = f"CASE WHEN coalesce({digital}, false) THEN {DIGITAL_FREQUENCY} ELSE 0 END"
    qty = f"({numbers.int_sql('quantity')})"
    return set_columns(
        df,
        {
            "frequency_per_minute": f"coalesce({numbers.int_sql('frequency_per_minute')}, {freq_default})",
            "quantity": f"CASE WHEN {qty} IS NULL OR {qty} = 0 THEN 1 ELSE {qty} END",
        },
    )


def parsed_prices(df: DataFrame) -> DataFrame:
    return set_columns(
        df,
        {
            "minimal_price": numbers.price_sql("minimal_price"),
            "base_rate_per_month": numbers.price_sql("base_rate_per_month"),
            "card_rate_per_month": numbers.price_sql("card_rate_per_month"),
        },
    )


def reject_reason_sql() -> str:
    blanks = ", ".join(f"'{b}'" for b in IMAGE_BLANKS)
    no_image = f"(image_urls IS NULL OR lower({ustrip_sql('image_urls')}) IN ({blanks}))"
    no_point = "(lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0))"
    return f"CASE WHEN {no_image} THEN 'image' WHEN {no_point} THEN 'coordinates' END"


def reject_reason(df: DataFrame) -> DataFrame:
    """'image' for a missing image, else 'coordinates' for a missing point or (0, 0), else null."""
    return set_columns(df, {"reject_reason": reject_reason_sql()})


def format_means(parsed: DataFrame) -> DataFrame:
    """Per (file, standardized format; null a group): mean own width and height."""
    return parsed.groupBy("file_id", "format_type").agg(
        F.avg("width_ft").alias("_mean_w"), F.avg("height_ft").alias("_mean_h")
    )


def price_medians(parsed: DataFrame) -> DataFrame:
    """Per file: exact median of the parsed minimal price (mean of the middle pair)."""
    return parsed.groupBy("file_id").agg(F.median("minimal_price").alias("_median_price"))


def attach_format_means(df: DataFrame, source: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Join per-(file, format) means of ``source`` onto ``df``.

    The distinct raw (file, format) pairs bound the number of means, since the
    standardized format is a function of the raw one.
    """
    bound = row_bound(raw_rows.select("file_id", "format_type").distinct())
    means = format_means(source).selectExpr("file_id AS _m_file", "format_type AS _m_fmt", "_mean_w", "_mean_h")
    means = bounded_broadcast(means, bound)
    cond = (df["file_id"] == means["_m_file"]) & df["format_type"].eqNullSafe(means["_m_fmt"])
    return drop_columns(df.join(means, cond, "left"), "_m_file", "_m_fmt")


def attach_price_medians(df: DataFrame, source: DataFrame, files: DataFrame) -> DataFrame:
    """Join the per-file median price of ``source`` onto ``df``; one row per file at most."""
    bound = row_bound(files.select("file_id"))
    med = bounded_broadcast(price_medians(source), bound)
    return df.join(med, "file_id", "left")


def impute_sizes(df: DataFrame) -> DataFrame:
    """Own value; Bus_Shelter default; the file-format mean; the overall default.

    Only for files that map a format; others keep their own (possibly null) sizes.
    """

    def axis(own: str, mean: str, bus_default: float, default: float) -> str:
        filled = (
            f"coalesce({own}, CASE WHEN format_type = '{BUS_SHELTER}' THEN {bus_default}D END, {mean}, {default}D)"
        )
        return f"CASE WHEN maps_format_type THEN {filled} ELSE {own} END"

    out = set_columns(
        df,
        {
            "width_ft": axis("width_ft", "_mean_w", BUS_SHELTER_SIZE[0], DEFAULT_SIZE[0]),
            "height_ft": axis("height_ft", "_mean_h", BUS_SHELTER_SIZE[1], DEFAULT_SIZE[1]),
        },
    )
    return drop_columns(out, "_mean_w", "_mean_h")


def derive_rates(df: DataFrame, fallback: float = FALLBACK_BASE_RATE, markup: float = CARD_MARKUP) -> DataFrame:
    """Base rate: own, minimal price, then the file's median price (null or 0 -> fallback)."""
    median_or_fallback = f"CASE WHEN _median_price IS NULL OR _median_price = 0 THEN {fallback}D ELSE _median_price END"
    base = f"coalesce(base_rate_per_month, minimal_price, CASE WHEN maps_minimal_price THEN {median_or_fallback} END)"
    card = f"coalesce(card_rate_per_month, ({base}) * {markup}D)"
    out = set_columns(
        df,
        {
            "base_rate_per_month": base,
            "card_rate_per_month": card,
            "base_rate_per_unit": base,
            "card_rate_per_unit": card,
        },
    )
    return drop_columns(out, "_median_price")


def clean_projection(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The clean-inventory columns (then ``extra``), ``locality`` only where the file keeps it."""
    special = {
        "locality": "CAST(CASE WHEN keeps_locality THEN locality END AS STRING) AS locality",
        "frequency_per_minute": "CAST(frequency_per_minute AS INT) AS frequency_per_minute",
        "quantity": "CAST(quantity AS INT) AS quantity",
    }
    return df.selectExpr(*[special.get(c, c) for c in CLEAN_COLUMNS], *(extra or []))
