"""Header mapping audits over many vendor files at once.

A vendor file carries its header row (``headers``) and its confirmed mapping
(``rename_mapping``: source header -> target field). The field catalogue
(``field_aliases``) lists each target field with ranked aliases. All per-file work is
array arithmetic on one row per file; the fixed catalogue is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegrid.functions.text import ustrip
from sitegrid.session import bounded_broadcast, row_bound

# Columns the profile stage needs, in its order.
PROFILE_COLUMNS = [
    "billboard_id",
    "lat",
    "lon",
    "width_ft",
    "height_ft",
    "lighting_type",
    "format_type",
    "quantity",
    "frequency_per_minute",
    "locality",
    "image_urls",
    "area",
    "base_rate_per_month",
    "base_rate_per_unit",
    "card_rate_per_month",
    "card_rate_per_unit",
    "city",
    "district",
    "location",
]

# Required fields that another mapped field stands in for.
STAND_INS = {"width_ft": "dimensions", "height_ft": "dimensions", "latitude": "coordinates", "longitude": "coordinates"}


def _targets(c: str = "rename_mapping") -> Column:
    return F.transform(c, lambda m: m["target_field"])


def header_key(c: Column) -> Column:
    """Matching key of a header: lower case, spaces to '_', dots removed."""
    return F.translate(F.translate(F.lower(c), " ", "_"), ".", "")


def normalize_headers(files: DataFrame) -> DataFrame:
    """Each header with its stage A (stripped) and stage B (stripped, lower, renamed) forms."""
    lowered = F.transform("headers", lambda h: F.lower(ustrip(h)))
    df = files.select("file_id", lowered.alias("_low"), F.posexplode("headers").alias("_pos", "header"))
    b = F.lower(ustrip("header"))
    lacks_base = ~F.array_contains("_low", "base_rate_per_unit")
    lacks_card = ~F.array_contains("_low", "card_rate_per_unit")
    stage_b = (
        F.when(b == "latitude", "lat")
        .when(b.isin("longitude", "lng"), "lon")
        .when((b == "base_rate_per_month") & lacks_base, "base_rate_per_unit")
        .when((b == "card_rate_per_month") & lacks_card, "card_rate_per_unit")
        .otherwise(b)
    )
    return df.select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "header",
        ustrip("header").alias("stage_a"),
        stage_b.alias("stage_b"),
    )


def _file_headers(files: DataFrame) -> DataFrame:
    df = files.select("file_id", F.posexplode("headers").alias("_pos", "header"))
    return df.withColumn("key", header_key(F.col("header")))


def _field_list(aliases: DataFrame, where: Column | None = None) -> DataFrame:
    """One row holding the sorted distinct fields of the catalogue (optionally filtered)."""
    a = aliases if where is None else aliases.filter(where)
    return a.agg(F.array_sort(F.collect_set("field")).alias("_fields"))


def file_fields(files: DataFrame, aliases: DataFrame, where: Column | None = None) -> DataFrame:
    """Every (file, catalogue field) pair; the field list is one small broadcast row."""
    fields = F.broadcast(_field_list(aliases, where))
    return files.select("file_id").join(fields, how="cross").select("file_id", F.explode("_fields").alias("field"))


def suggest_mapping(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per (file, field): the suggested header and whether another field also chose it."""
    heads = _file_headers(files)
    cat = aliases.select("field", "alias", "alias_rank").distinct()
    cat = bounded_broadcast(cat, row_bound(aliases))
    exact = (
        heads.join(F.broadcast(aliases.select("field").distinct()), heads["header"] == F.col("field"))
        .groupBy("file_id", "field")
        .agg(F.min(F.struct("_pos", "header")).alias("_exact"))
    )
    hits = (
        heads.join(cat, heads["key"].contains(cat["alias"]))
        .groupBy("file_id", "field")
        .agg(F.min(F.struct("alias_rank", "_pos", "header")).alias("_alias"))
    )
    pairs = file_fields(files, aliases)
    j = pairs.join(exact, ["file_id", "field"], "left").join(hits, ["file_id", "field"], "left")
    chosen = j.select("file_id", "field", F.coalesce(F.col("_exact.header"), F.col("_alias.header")).alias("header"))
    per_header = Window.partitionBy("file_id", "header")
    contested = F.when(F.col("header").isNotNull(), F.count(F.lit(1)).over(per_header) > 1).otherwise(F.lit(False))
    return chosen.withColumn("contested", contested)


def check_required_fields(files: DataFrame, aliases: DataFrame, auto: tuple[str, ...] = ()) -> DataFrame:
    """Required fields that a file leaves unmapped (stand-ins and auto fields satisfy)."""
    pairs = file_fields(files, aliases, F.col("required")).join(
        files.select("file_id", _targets().alias("_t")), "file_id"
    )
    t = F.col("_t")
    field = F.col("field")
    satisfied = F.array_contains(t, field) | field.isin(list(auto))
    for f, stand_in in STAND_INS.items():
        satisfied = satisfied | ((field == f) & F.array_contains(t, stand_in))
    return pairs.filter(~F.coalesce(satisfied, F.lit(False))).select("file_id", F.col("field").alias("missing_field"))


def column_coverage(files: DataFrame, needed: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """Per file column: present, missing or extra against the needed columns."""
    renamed = F.transform(
        _targets(),
        lambda f: F.when(f == "latitude", "lat").when(f == "longitude", "lon").otherwise(f),
    )
    need = F.array(*[F.lit(c) for c in needed])
    df = files.select("file_id", F.array_distinct(renamed).alias("_cols"))
    present = F.array_intersect(need, "_cols")
    missing = F.array_except(need, "_cols")
    extra = F.array_except("_cols", need)

    def tagged(arr: Column, state: str) -> Column:
        return F.transform(arr, lambda c: F.struct(c.alias("column"), F.lit(state).alias("state")))

    df = df.select(
        "file_id",
        (F.size(missing) > 0).alias("blocked"),
        F.explode(F.concat(tagged(present, "present"), tagged(missing, "missing"), tagged(extra, "extra"))).alias("_c"),
    )
    return df.select("file_id", "_c.column", "_c.state", "blocked")


def confirmed_mapping(files: DataFrame) -> DataFrame:
    """Per (file, target field): the source header of its first mapping entry."""
    df = files.select("file_id", F.posexplode("rename_mapping").alias("_pos", "_m"))
    g = df.groupBy("file_id", F.col("_m.target_field").alias("field")).agg(
        F.min(F.struct("_pos", F.col("_m.source_header").alias("h"))).alias("_first")
    )
    return g.select("file_id", "field", F.col("_first.h").alias("confirmed"))


def mapping_disagreements(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Catalogue fields whose confirmed header differs from the suggested one."""
    sug = suggest_mapping(files, aliases).select("file_id", "field", F.col("header").alias("suggested"))
    conf = confirmed_mapping(files)
    j = sug.join(conf, ["file_id", "field"], "left")
    return j.filter(~F.col("confirmed").eqNullSafe(F.col("suggested"))).select(
        "file_id", "field", "confirmed", "suggested"
    )


def apply_mapping(
    raw: DataFrame,
    rename: dict[str, str],
    static: dict[str, str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Map a raw sheet onto target fields in one projection.

    ``rename`` maps source headers to target fields and is applied all at once (a swap
    stays a swap); ``static`` adds constant columns afterwards and overwrites; ``keep``
    names unmapped source headers to carry through unchanged. Headers are matched exactly,
    so odd names such as ``S.No`` need no escaping by the caller.
    """
    static = static or {}
    keep = keep or []
    out: dict[str, Column] = {}
    for src, target in rename.items():
        if src in raw.columns:
            out[target] = raw[f"`{src}`"]
    for src in keep:
        if src in raw.columns and src not in out:
            out[src] = raw[f"`{src}`"]
    for target, value in static.items():
        out[target] = F.lit(value).cast("string")
    extra = [c for c in ("_ord",) if c in raw.columns]
    return raw.select(*[raw[c] for c in extra], *[col.alias(name) for name, col in out.items()])


# A copy marker browsers add to re-downloaded files: 'inventory (1).csv'.
COPY_MARKER = r"\s*\(\d+\)(?=\.[^.]*$|$)"


def sheet_name(original_filename: Column) -> Column:
    """The sheet's base name: lower case, copy markers removed, outer whitespace stripped."""
    return ustrip(F.regexp_replace(F.lower(original_filename), COPY_MARKER, ""))


def reuploaded_sheets(files: DataFrame) -> DataFrame:
    """Per (vendor, sheet name) uploaded at least twice: uploads, their ids, and the latest."""
    keyed = files.select("vendor_name", sheet_name(F.col("original_filename")).alias("sheet"), "file_id", "uploaded_at")
    g = keyed.groupBy("vendor_name", "sheet").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        F.max(F.struct("uploaded_at", "file_id")).alias("_latest"),
    )
    return g.filter(F.col("n_uploads") >= 2).select(
        "vendor_name", "sheet", "n_uploads", "file_ids", F.col("_latest.file_id").alias("latest_file_id")
    )
