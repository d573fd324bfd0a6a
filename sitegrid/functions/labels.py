"""Vocabulary mappings: format and lighting labels, listing lighting codes and price labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitegrid.functions.numbers import truncate_long
from sitegrid.functions.text import col_, quote_name, sql_str, title_case, title_case_sql, ustrip, ustrip_sql

# Stage A format relabelling, exact and case-sensitive; other values pass through.
FORMAT_LABELS = {
    "Bus Shelter": "Bus_Shelter",
    "Skywalk": "Gantry",
    "Digital OOH": "Digital_OOH",
    "Road Median": "Road_Median",
    "Pole Kiosk": "Pole_Kiosk",
    "Hoarding": "Hoarding",
}

# Stage A lighting labels, keyed by the stripped upper-case text; others are title-cased.
LIGHTING_LABELS = {
    "NON LIT": "Unlit",
    "UNLIT": "Unlit",
    "BACK LIT": "Backlit",
    "FRONT LIT": "Frontlit",
    "LED": "Digital",
    "DIGITAL": "Digital",
    "AMBIENT LIT": "Ambilit",
    "AMBIENT": "Ambilit",
    "AMBILIT": "Ambilit",
}

# Listing lighting codes and their display labels.
LIGHTING_CODE_LABELS = {
    "Digital": "Digital",
    "BL": "Backlit",
    "FL": "Frontlit",
    "Ambilit": "Ambient-lit",
    "NL": "Non-lit",
}

# Formats whose sites show moving content, for the default spot frequency.
DIGITAL_FORMAT = "Digital_OOH"
DIGITAL_LIGHTING = "Digital"


def _map_literal(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])


def _case_sql(x: str, mapping: dict, default: str) -> str:
    whens = " ".join(f"WHEN {sql_str(k)} THEN {sql_str(v)}" for k, v in mapping.items())
    return f"CASE {x} {whens} ELSE {default} END"


def format_label_sql(x: str) -> str:
    return f"replace({_case_sql(x, FORMAT_LABELS, x)}, ' ', '_')"


def lighting_label_sql(x: str) -> str:
    up = ustrip_sql(f"upper({x})")
    return _case_sql(up, LIGHTING_LABELS, title_case_sql(up))


def standardize_format(c) -> Column:
    """Exact lookup in :data:`FORMAT_LABELS`, then every space becomes '_'. No trimming."""
    if isinstance(c, str):
        q = quote_name(c)
        return F.expr(f"replace({_case_sql(q, FORMAT_LABELS, q)}, ' ', '_')")
    c = col_(c)
    mapped = F.coalesce(F.try_element_at(_map_literal(FORMAT_LABELS), c), c)
    return F.translate(mapped, " ", "_")


def standardize_lighting(c) -> Column:
    """Stripped upper-case text looked up in :data:`LIGHTING_LABELS`, else title-cased."""
    if isinstance(c, str):
        up = ustrip_sql(f"upper({quote_name(c)})")
        return F.expr(_case_sql(up, LIGHTING_LABELS, title_case_sql(up)))
    up = ustrip(F.upper(col_(c)))
    return F.coalesce(F.try_element_at(_map_literal(LIGHTING_LABELS), up), title_case(up))


def lighting_code(c) -> Column:
    """Listing lighting code of a raw or standardized lighting text."""
    v = F.lower(ustrip(col_(c)))
    return (
        F.when(v.contains("digital"), "Digital")
        .when(v.contains("back") | (v == "bl"), "BL")
        .when(v.contains("front") | (v == "fl"), "FL")
        .when(v.contains("ambient") | v.contains("ambilit"), "Ambilit")
        .otherwise("NL")
    )


def lighting_label(code) -> Column:
    return F.try_element_at(_map_literal(LIGHTING_CODE_LABELS), col_(code))


def price_label(c) -> Column:
    """'₹' and the truncated rate with comma thousands groups; null -> 'Price on Request'."""
    n = truncate_long(col_(c))
    return F.when(n.isNull(), F.lit("Price on Request")).otherwise(
        F.concat(F.lit("₹"), F.format_number(n, 0))
    )


def print_double(c) -> Column:
    """A double printed with at least one decimal ('20.0', '12.5'); null prints '0.0'."""
    d = F.coalesce(col_(c), F.lit(0.0))
    s = d.cast("string")
    return F.when(s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0"))).otherwise(s)
