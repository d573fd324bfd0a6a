"""Stage A jobs over a folder of inventory tables: dedup, standardize, parse, impute, validate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.functions.text import ustrip
from sitegrid.operators import inventory as inv
from sitegrid.tables import Tables, tables


class StageA:
    """Stage A over one set of mapped vendor rows and their file table.

    Derived plans are built once per instance and shared by every report on it; the
    instance holds plans, never data.
    """

    def __init__(self, rows: DataFrame, files: DataFrame):
        self.rows = rows
        self.files = files
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def raw(self) -> DataFrame:
        """Vendor rows with NA-token cells nulled."""
        return self._get("raw", lambda: inv.null_na_tokens(self.rows))

    def kept(self, fields: list[str]) -> DataFrame:
        """Rows kept by deduplication, with the given raw fields and the file flags."""

        def build():
            # A field a file does not map is null on all its rows, so a file that maps no
            # id field loses every row to the null-id rule and contributes none.
            return inv.attach_file_flags(inv.dedup_first(self.raw(), fields), self.files)

        return self._get("kept:" + ",".join(fields), build)

    def parsed(self) -> DataFrame:
        """Kept rows with every per-row derivation (before imputation)."""

        def build():
            df = self.kept(inv.RAW_FIELDS)
            df = inv.standardize(df)
            df = inv.geography(df)
            df = inv.parsed_sizes(df)
            df = inv.counts(df)
            df = inv.parsed_prices(df)
            return inv.reject_reason(df)

        return self._get("parsed", build)

    def imputed(self) -> DataFrame:
        """Parsed rows with sizes and rates imputed from per-file statistics."""

        def build():
            base = self.parsed()
            df = inv.attach_format_means(base, base, self.raw())
            df = inv.attach_price_medians(df, base, self.files)
            return inv.derive_rates(inv.impute_sizes(df))

        return self._get("imputed", build)

    def valid(self) -> DataFrame:
        """Imputed rows that pass validation, with every derived and raw column."""
        return self._get("valid", lambda: self.imputed().filter(F.col("reject_reason").isNull()))

    def clean(self, extra: list[str] | None = None) -> DataFrame:
        """The clean inventory (plus ``extra`` columns of the valid rows)."""
        key = "clean:" + ",".join(extra or [])
        return self._get(key, lambda: inv.clean_projection(self.valid(), extra=extra))

    def rejected(self) -> DataFrame:
        """Quarantine: kept rows that validation rejects, with their reason and raw cells."""
        df = inv.reject_reason(inv.coordinates(self.kept(inv.RAW_FIELDS)))
        df = df.filter(F.col("reject_reason").isNotNull())
        return df.select("file_id", "row_no", "billboard_id", "reject_reason", *inv.RAW_FIELDS[1:])

    def file_counts(self) -> DataFrame:
        """Per file with rows: input rows, kept rows, eligible for geocoding, validation counts."""
        return self._get("file_counts", self._file_counts)

    def _file_counts(self) -> DataFrame:
        inputs = self.rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("input_rows"))
        blank_loc = F.col("location").isNull() | (ustrip("location") == "")
        eligible = blank_loc & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        kept = self.parsed().groupBy("file_id").agg(
            F.count(F.lit(1)).alias("kept_rows"),
            F.count_if(eligible).alias("eligible"),
            F.count_if(F.col("reject_reason").isNull()).alias("validated_rows"),
            F.count_if(F.col("reject_reason") == "image").alias("dropped_images"),
            F.count_if(F.col("reject_reason") == "coordinates").alias("dropped_coords"),
        )
        zero = F.lit(0).cast("bigint")
        counted = ["kept_rows", "eligible", "validated_rows", "dropped_images", "dropped_coords"]
        return inputs.join(kept, "file_id", "left").select(
            "file_id", "input_rows", *[F.coalesce(F.col(c), zero).alias(c) for c in counted]
        )

    def validation_report(self) -> DataFrame:
        """Per file: validated rows, image drops, coordinate drops and status."""
        c = self.file_counts()
        dropped = (F.col("dropped_images") + F.col("dropped_coords")) > 0
        return c.select(
            "file_id",
            "validated_rows",
            "dropped_images",
            "dropped_coords",
            F.when(dropped, "SUCCESS_WITH_DROPS").otherwise("SUCCESS").alias("status"),
        )


def stage_a(t: Tables) -> StageA:
    """The shared stage A of a folder's vendor tables."""
    return t.memo("stage_a", lambda: StageA(t.vendor_rows, t.vendor_files))


def raw_rows(t: Tables) -> DataFrame:
    return stage_a(t).raw()


def kept_rows(t: Tables, fields: list[str]) -> DataFrame:
    return stage_a(t).kept(fields)


def parsed_rows(t: Tables) -> DataFrame:
    return stage_a(t).parsed()


def imputed_rows(t: Tables) -> DataFrame:
    return stage_a(t).imputed()


def clean_rows(t: Tables) -> DataFrame:
    """The clean inventory of a folder."""
    return stage_a(t).clean()


def ordered_clean_rows(t: Tables) -> DataFrame:
    """The clean inventory with each row's ``row_no`` (its place in the vendor file)."""
    return stage_a(t).clean(["row_no"])


def file_counts(t: Tables) -> DataFrame:
    return stage_a(t).file_counts()


# ---- registered queries: (spark, folder) -> DataFrame ----


def inventory_ids_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First row per stripped id in each vendor file."""
    t = tables(spark, folder)
    return kept_rows(t, ["billboard_id"]).select("file_id", "row_no", "billboard_id")


def standardize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized format and lighting labels of the kept rows."""
    t = tables(spark, folder)
    kept = kept_rows(t, ["format_type", "lighting_type"])
    return inv.standardize(kept).select("file_id", "billboard_id", "format_type", "lighting_type")


def fill_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric coordinates and the city/district/area/location hierarchy of the kept rows."""
    t = tables(spark, folder)
    fields = ["latitude", "longitude", "coordinates", "city", "district", "area", "locality", "location", "address"]
    df = inv.geography(kept_rows(t, fields))
    return df.select("file_id", "billboard_id", "lat", "lon", "city", "district", "area", "location")


def impute_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes from parsing, per-file format means and defaults; frequency and quantity defaults."""
    t = tables(spark, folder)
    fields = ["width_ft", "height_ft", "dimensions", "format_type", "lighting_type", "frequency_per_minute", "quantity"]
    base = inv.counts(inv.parsed_sizes(inv.standardize(kept_rows(t, fields))))
    df = inv.impute_sizes(inv.attach_format_means(base, base, raw_rows(t)))
    return df.select(
        "file_id",
        "billboard_id",
        "width_ft",
        "height_ft",
        F.col("frequency_per_minute").cast("int").alias("frequency_per_minute"),
        F.col("quantity").cast("int").alias("quantity"),
    )


def impute_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed prices and the four rates, with the per-file median fallback."""
    t = tables(spark, folder)
    base = inv.parsed_prices(kept_rows(t, ["minimal_price", "base_rate_per_month", "card_rate_per_month"]))
    df = inv.derive_rates(inv.attach_price_medians(base, base, t.vendor_files))
    return df.select(
        "file_id",
        "billboard_id",
        "base_rate_per_month",
        "card_rate_per_month",
        "base_rate_per_unit",
        "card_rate_per_unit",
    )


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reject reason ('image', 'coordinates' or null) of every kept row."""
    t = tables(spark, folder)
    df = inv.reject_reason(inv.coordinates(kept_rows(t, ["latitude", "longitude", "coordinates", "image_urls"])))
    return df.select("file_id", "billboard_id", "reject_reason")


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: kept rows that validation rejects, with their reason and raw cells."""
    return stage_a(tables(spark, folder)).rejected()


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: validated rows, image drops, coordinate drops and status."""
    return stage_a(tables(spark, folder)).validation_report()


def stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in and out of each cleaning step per file, as (file, step, metric, value)."""
    return step_metrics(file_counts(tables(spark, folder)))


def step_metrics(c: DataFrame) -> DataFrame:
    """The counts of :meth:`StageA.file_counts` as (file, step, metric, value)."""
    triples = [
        (1, "input_rows", "input_rows"),
        (1, "output_rows", "kept_rows"),
        (2, "total_rows", "kept_rows"),
        (2, "eligible", "eligible"),
        (3, "input_rows", "kept_rows"),
        (3, "output_rows", "kept_rows"),
        (4, "input_rows", "kept_rows"),
        (4, "output_rows", "kept_rows"),
        (5, "validated_rows", "validated_rows"),
        (5, "dropped_images", "dropped_images"),
        (5, "dropped_coords", "dropped_coords"),
    ]
    arr = F.array(
        *[
            F.struct(F.lit(step).alias("step"), F.lit(metric).alias("metric"), F.col(src).cast("bigint").alias("value"))
            for step, metric, src in triples
        ]
    )
    return c.select("file_id", F.inline(arr))


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Stage A over all vendor files: the clean inventory."""
    return clean_rows(tables(spark, folder))
