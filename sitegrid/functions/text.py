"""String expressions: NA tokens, Unicode-aware stripping, title case and text keys.

All functions return ``Column`` objects that compile to JVM expressions, so they stay inside
whole-stage code generation. Given a column *name* they build the expression from SQL text
in one step; given a ``Column`` they compose it with the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet readers treat as missing, matched exactly (pandas' defaults).
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Leading or trailing Unicode whitespace (tab and no-break space included).
EDGE_WS = r"(?U)^\s+|\s+$"
# A run of Unicode whitespace.
WS_RUN = r"(?U)\s+"
# Split points where a letter follows a non-letter: each piece starts a new word.
WORD_START = r"(?<=\P{L})(?=\p{L})"


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(s: str) -> str:
    """A SQL string literal (raw, so regular expressions need no extra escaping)."""
    if "'" in s:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + s + "'"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_na_sql(x: str) -> str:
    tokens = ", ".join(sql_str(t) for t in NA_TOKENS)
    return f"CASE WHEN {x} IN ({tokens}) THEN CAST(NULL AS STRING) ELSE {x} END"


def null_na(c) -> Column:
    """Null when the cell is exactly one of the NA tokens."""
    if isinstance(c, str):
        return F.expr(null_na_sql(quote_name(c)))
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def ustrip_sql(x: str) -> str:
    return f"regexp_replace({x}, {sql_str(EDGE_WS)}, '')"


def ustrip(c) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    if isinstance(c, str):
        return F.expr(ustrip_sql(quote_name(c)))
    return F.regexp_replace(c, EDGE_WS, "")


def collapse_ws(c) -> Column:
    """Strip, and collapse inner whitespace runs to one space."""
    if isinstance(c, str):
        return F.expr(f"regexp_replace({ustrip_sql(quote_name(c))}, {sql_str(WS_RUN)}, ' ')")
    return F.regexp_replace(ustrip(c), WS_RUN, " ")


def clean_text(c) -> Column:
    """Stripped, collapsed text; null becomes ''."""
    if isinstance(c, str):
        return F.expr(f"coalesce(regexp_replace({ustrip_sql(quote_name(c))}, {sql_str(WS_RUN)}, ' '), '')")
    return F.coalesce(collapse_ws(c), F.lit(""))


def title_case_sql(x: str) -> str:
    return (
        f"array_join(transform(split({x}, {sql_str(WORD_START)}), "
        "p -> concat(upper(substr(p, 1, 1)), lower(substr(p, 2)))), '')"
    )


def _capitalize_piece(p: Column) -> Column:
    return F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))


def title_case(c) -> Column:
    """Each run of letters gets its first letter upper-cased and the rest lower-cased.

    ``navi-mumbai`` -> ``Navi-Mumbai``, ``NON-LIT`` -> ``Non-Lit``, ``3rd`` -> ``3Rd``.
    """
    if isinstance(c, str):
        return F.expr(title_case_sql(quote_name(c)))
    return F.array_join(F.transform(F.split(c, WORD_START), _capitalize_piece), "")


def format_token(c) -> Column:
    """Listing format token: cleaned text, 'nan' to '', spaces to '_'."""
    t = clean_text(c)
    return F.translate(F.when(t == "nan", F.lit("")).otherwise(t), " ", "_")


def lookup_key(c) -> Column:
    """Catalogue lookup key: lower case with all whitespace and '_' removed."""
    return F.regexp_replace(F.lower(col_(c)), r"(?U)[\s_]+", "")


def nonblank(c) -> Column:
    """Null when null or empty."""
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
