"""Numeric parsing of raw vendor text: whole-string numbers, prices, sizes and counts.

Given a column name each parser compiles to one SQL expression; given a ``Column`` it is
composed with the Column API. Both forms are the same JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitegrid.functions.text import col_, quote_name, sql_str, ustrip, ustrip_sql

# A whole-string number: optional sign, digits, optional fraction.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The first unsigned decimal in a text.
UNSIGNED = r"([0-9]+(\.[0-9]+)?)"
# A number marked as width or height: '40W', '12.5 h'.
MARKED_WIDTH = r"(?i)([0-9]+(\.[0-9]+)?)\s*W"
MARKED_HEIGHT = r"(?i)([0-9]+(\.[0-9]+)?)\s*H"
# '<number> x <number>' with x, X or * between.
WIDTH_BY_HEIGHT = r"(?U)([0-9]+(?:\.[0-9]+)?)\s*[xX*]\s*([0-9]+(?:\.[0-9]+)?)"
# Two signed decimals separated by commas or whitespace, as lat, lon.
LAT_LON_PAIR = r"(?U)(-?[0-9]+(?:\.[0-9]+)?)[,\s]+(-?[0-9]+(?:\.[0-9]+)?)"

INT_MAX = 2147483647


def number_sql(x: str) -> str:
    s = ustrip_sql(x)
    return f"CASE WHEN {s} RLIKE {sql_str(NUMBER)} THEN try_cast({s} AS DOUBLE) END"


def to_number(c) -> Column:
    """Double of a whole-string number after stripping, else null."""
    if isinstance(c, str):
        return F.expr(number_sql(quote_name(c)))
    s = ustrip(c)
    return F.when(s.rlike(NUMBER), s.try_cast("double"))


def int_sql(x: str) -> str:
    d = f"({number_sql(x)})"
    return f"CASE WHEN {d} = floor({d}) AND abs({d}) <= {INT_MAX} THEN CAST({d} AS INT) END"


def to_int(c) -> Column:
    """Integer of a whole-string number with no fractional part, else null."""
    if isinstance(c, str):
        return F.expr(int_sql(quote_name(c)))
    d = to_number(c)
    return F.when((d == F.floor(d)) & (F.abs(d) <= INT_MAX), d.cast("int"))


def _first_match_sql(x: str, pattern: str, group: int = 1) -> str:
    m = f"regexp_extract({x}, {sql_str(pattern)}, {group})"
    return f"CASE WHEN {m} <> '' THEN try_cast({m} AS DOUBLE) END"


def price_sql(x: str) -> str:
    return _first_match_sql(f"replace({x}, ',', '')", UNSIGNED)


def marked_sql(x: str, axis: str) -> str:
    return _first_match_sql(x, MARKED_WIDTH if axis.upper() == "W" else MARKED_HEIGHT)


def parse_price(c) -> Column:
    """Commas removed, then the first unsigned decimal: 'Rs. 1,20,000.50' -> 120000.5."""
    if isinstance(c, str):
        return F.expr(_first_match_sql(f"replace({quote_name(c)}, ',', '')", UNSIGNED))
    m = F.regexp_extract(F.translate(c, ",", ""), UNSIGNED, 1)
    return F.when(m != "", m.try_cast("double"))


def marked_dimension(c, axis: str) -> Column:
    """First number followed by W (axis 'W') or H (axis 'H'), any case: '40W x 20H'."""
    pattern = MARKED_WIDTH if axis.upper() == "W" else MARKED_HEIGHT
    if isinstance(c, str):
        return F.expr(_first_match_sql(quote_name(c), pattern))
    m = F.regexp_extract(c, pattern, 1)
    return F.when(m != "", m.try_cast("double"))


def width_by_height(c) -> tuple[Column, Column]:
    """(width, height) of the first '<w> x <h>' in the text."""
    c = col_(c)
    has = c.rlike(WIDTH_BY_HEIGHT)
    w = F.when(has, F.regexp_extract(c, WIDTH_BY_HEIGHT, 1).try_cast("double"))
    h = F.when(has, F.regexp_extract(c, WIDTH_BY_HEIGHT, 2).try_cast("double"))
    return w, h


def lat_lon_pair(c) -> tuple[Column, Column]:
    """(lat, lon) of the first two signed decimals separated by commas or whitespace."""
    c = col_(c)
    has = c.rlike(LAT_LON_PAIR)
    lat = F.when(has, F.regexp_extract(c, LAT_LON_PAIR, 1).try_cast("double"))
    lon = F.when(has, F.regexp_extract(c, LAT_LON_PAIR, 2).try_cast("double"))
    return lat, lon


def lon_lat_sql(x: str) -> tuple[str, str]:
    """SQL for (lat, lon) from a 'lon, lat' text, as vendor sheets deliver it.

    Texts that strip to '', '0', '0,0' or 'nan', texts with fewer than two comma parts
    and texts with a non-numeric first or second part give two nulls.
    """
    parts = f"split({x}, ',', -1)"
    p_lon = number_sql(f"get({parts}, 0)")
    p_lat = number_sql(f"get({parts}, 1)")
    ok = (
        f"({x} IS NOT NULL AND {ustrip_sql(x)} NOT IN ('', '0', '0,0', 'nan') AND size({parts}) >= 2 "
        f"AND ({p_lon}) IS NOT NULL AND ({p_lat}) IS NOT NULL)"
    )
    return f"CASE WHEN {ok} THEN {p_lat} END", f"CASE WHEN {ok} THEN {p_lon} END"


def lon_lat_text(name: str) -> tuple[Column, Column]:
    lat, lon = lon_lat_sql(quote_name(name))
    return F.expr(lat), F.expr(lon)


def truncate_long(c) -> Column:
    """Truncation toward zero of a double, as a long; null for NaN or infinity."""
    d = col_(c)
    finite = ~F.isnan(d) & (F.abs(d) < F.lit(9.2e18))
    return F.when(finite, F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("long"))
