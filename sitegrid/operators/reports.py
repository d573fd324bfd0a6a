"""Summaries of the clean inventory and of vendor data quality.

All reports are aggregations with map-side combine; distinct counts and medians are
grouped so that a large file or a hot value is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegrid.functions.text import ustrip

# Relative standard deviation of the HyperLogLog++ sketch behind approximate distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the approximate percentile (1 / accuracy is the relative rank error).
PERCENTILE_ACCURACY = 10000


def inventory_stats(rows: DataFrame) -> DataFrame:
    """Per file: rows, distinct localities, mean width and height.

    ``rows`` holds the clean rows with their raw ``locality`` whether or not the file keeps it.
    """
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("locality").alias("localities"),
        F.avg("width_ft").alias("mean_width"),
        F.avg("height_ft").alias("mean_height"),
    )


def approx_distinct_localities(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per file: HyperLogLog++ estimate of distinct localities."""
    return rows.groupBy("file_id").agg(F.approx_count_distinct("locality", rsd).alias("approx_localities"))


def approx_median(values: DataFrame, column: str, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per file: the count of non-null values and an approximate median that is one of them."""
    return values.groupBy("file_id").agg(
        F.count(column).alias("n"),
        F.percentile_approx(column, 0.5, accuracy).alias("approx_median"),
    )


def value_distribution(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Counts per (column, value) over the listed columns, nulls left out."""
    stacked = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_cv")
    ).select("_cv.*")
    return stacked.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def cross_file_duplicates(clean: DataFrame) -> DataFrame:
    """Ids present in the clean inventory of at least two files, with their distinct points."""
    g = clean.groupBy("billboard_id").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.array_sort(F.collect_set("file_id")).alias("file_ids"),
        F.count_distinct("lat", "lon").alias("distinct_points"),
    )
    return g.filter(F.col("n_files") >= 2)


def duplicate_id_conflicts(rows: DataFrame, value_columns: list[str]) -> DataFrame:
    """Ids repeated within a file whose distinct copies disagree outside row_no and the id."""
    distinct_rows = rows.filter(F.col("billboard_id").isNotNull()).distinct()
    keyed = distinct_rows.withColumn("_key", ustrip("billboard_id"))
    g = keyed.groupBy("file_id", "_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("row_no").alias("first_row_no"),
        F.count_distinct(F.struct(*value_columns)).alias("_variants"),
    )
    return g.filter(F.col("copies") >= 2).select(
        "file_id",
        F.col("_key").alias("billboard_id"),
        "copies",
        "first_row_no",
        (F.col("_variants") > 1).alias("differs"),
    )


def price_by_city_format(clean: DataFrame) -> DataFrame:
    """Median base rate, site count and mean card rate per (stripped city, format)."""
    priced = clean.filter(F.col("base_rate_per_month").isNotNull()).withColumn("city_key", ustrip("city"))
    return priced.groupBy("city_key", "format_type").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.median("base_rate_per_month").alias("median_base"),
        F.avg("card_rate_per_month").alias("mean_card"),
    )


# Base rates below this share of their city-and-format median are flagged as unit errors.
OUTLIER_RATIO = 0.01


def price_unit_outliers(clean: DataFrame, ratio: float = OUTLIER_RATIO) -> DataFrame:
    """Sites whose base rate is below ``ratio`` x the median of their (stripped city, format).

    Catches unit words lost in parsing ('1.5 Lakh' read as 1.5). The medians are one small
    aggregate per (city, format); the join back is planned by Spark from their size.
    """
    priced = clean.filter(F.col("base_rate_per_month").isNotNull()).withColumn("city_key", ustrip("city"))
    med = priced.groupBy(F.col("city_key").alias("_c"), F.col("format_type").alias("_f")).agg(
        F.median("base_rate_per_month").alias("group_median")
    )
    same = priced["city_key"].eqNullSafe(med["_c"]) & priced["format_type"].eqNullSafe(med["_f"])
    j = priced.join(med, same)
    return j.filter(F.col("base_rate_per_month") < F.col("group_median") * F.lit(ratio)).select(
        "file_id", "billboard_id", "city_key", "format_type", "base_rate_per_month", "group_median"
    )


def top_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a preview), planned as one top-k per partition
    followed by a merge of those small lists (``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(n)
