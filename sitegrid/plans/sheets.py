"""From the vendors' own CSV sheets to the clean inventory, whatever their headers.

All sheets are read in one plan. A small table says for every file in which column each target
field stands; rows pick their cells by it, so no file needs a plan of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.functions.text import ustrip
from sitegrid.operators import inventory as inv
from sitegrid.operators.mapping import check_required_fields
from sitegrid.plans.inventory import StageA
from sitegrid.session import bounded_broadcast, row_bound
from sitegrid.sources import csv_files


def sheet_fields(heads: DataFrame, files: DataFrame, constants: DataFrame) -> DataFrame:
    """Per file the place of every mapped field in its sheet, and its constant fields.

    ``heads`` has each file's header row, ``files`` its confirmed mapping, ``constants`` values
    (file_id, field, value) for whole files. Headers match after stripping white space. Of equal
    headers the first column counts, of several headers for one field the first mapping entry;
    an entry whose header the sheet lacks maps nothing.

    The result has the columns of ``files`` with ``rename_mapping`` reduced to what holds for
    the sheet (constants included), ``places`` (field to column, from 1) and ``fixed`` (field to value).
    """
    fixed = constants.groupBy("file_id", "field").agg(F.max("value").alias("value")).groupBy("file_id")
    fixed = fixed.agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fixed"))
    own = files.join(heads, "file_id").join(fixed, "file_id", "left")
    stripped = F.transform("header", lambda h: ustrip(h))
    found = F.transform(
        "rename_mapping",
        lambda m: F.struct(m["target_field"].alias("field"), F.array_position(F.col("_header"), ustrip(m["source_header"])).cast("int").alias("place")),
    )
    first = lambda f: F.try_element_at(F.filter("_found", lambda x: (x["field"] == f) & (x["place"] > 0)), F.lit(1))["place"]
    places = F.map_from_arrays(F.array(*map(F.lit, inv.RAW_FIELDS)), F.array(*(first(f) for f in inv.RAW_FIELDS)))
    own = own.withColumn("_header", stripped).withColumn("_found", found).withColumn("places", places)
    own = own.withColumn("fixed", F.coalesce("fixed", F.create_map().cast("map<string,string>")))
    mapped = F.concat(F.map_keys(F.map_filter("places", lambda _, p: p.isNotNull())), F.map_keys("fixed"))
    mapping = F.transform(mapped, lambda f: F.struct(f.alias("source_header"), f.alias("target_field")))
    return own.select(*[c for c in files.columns if c != "rename_mapping"], mapping.alias("rename_mapping"), "places", "fixed")


def mapped_rows(records: DataFrame, fields: DataFrame) -> DataFrame:
    """Data records as vendor rows: ``file_id``, ``row_no`` and every target field, null where a file has none."""
    rows = records.join(fields.select("file_id", "places", "fixed"), "file_id")
    value = lambda f: F.coalesce(F.try_element_at("fixed", F.lit(f)), F.get("cells", F.try_element_at("places", F.lit(f)) - 1))
    return rows.select("file_id", F.col("record_no").alias("row_no"), *(value(f).alias(f) for f in inv.RAW_FIELDS))


def clean_sheets(spark: SparkSession, paths: list[str] | str, files: DataFrame, aliases: DataFrame, constants: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean the CSV sheets at ``paths``, named ``<file_id>.csv``, and write every output to ``out_dir``.

    ``files`` is the upload table with each file's confirmed mapping, ``aliases`` the field
    catalogue and ``constants`` (file_id, field, value) what to set on all rows of a file, over
    any cell. A file that leaves a required field unmapped is blocked: it is listed in
    ``blocked_files`` with the missing fields and has no other output.

    Returns the paths of ``blocked_files``, ``mapped_rows``, ``clean_inventory`` (all files in
    one table), ``processed`` (one CSV folder ``processed_<stem>`` a file), ``validation_report``
    and ``quarantine`` (rejected rows with their reason). Sheets are parsed once and every
    later step reads what the one before has written, so a lost executor repeats little.
    """
    to = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("blocked_files", "mapped_rows", "clean_inventory", "processed", "validation_report", "quarantine")}
    width = max(csv_files.MIN_COLUMNS, files.agg(F.max(F.size("headers"))).first()[0] or 0) + 1
    number = csv_files.file_id_from_path(F.col("file_path")).alias("file_id")
    java_charsets = spark.conf.get("spark.sql.legacy.javaCharsets", "false")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")  # without it the reader knows no Windows-1252
    try:
        parts = [csv_files.read_records(spark, group, encoding, width) for encoding, group in csv_files.paths_by_encoding(spark, paths).items()]
        if parts:
            heads = parts[0][1]
            records = parts[0][0]
            for more, more_heads in parts[1:]:
                records, heads = records.unionByName(more), heads.unionByName(more_heads)
            heads = heads.select(number, "header")
            records = records.select(number, "record_no", "cells")
        else:
            heads = spark.createDataFrame([], "file_id bigint, header array<string>")
            records = spark.createDataFrame([], "file_id bigint, record_no bigint, cells array<string>")
        fields = sheet_fields(heads, files, constants)
        fields.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/sheet_fields")
        fields = spark.read.parquet(f"{out_dir.rstrip('/')}/sheet_fields")
        check_required_fields(fields, aliases).write.mode("overwrite").parquet(to["blocked_files"])
        ready = fields.join(spark.read.parquet(to["blocked_files"]), "file_id", "left_anti")
        mapped_rows(records, bounded_broadcast(ready, row_bound(fields))).write.mode("overwrite").parquet(to["mapped_rows"])
    finally:
        spark.conf.set("spark.sql.legacy.javaCharsets", java_charsets)
    stage = StageA(spark.read.parquet(to["mapped_rows"]), ready.drop("places", "fixed"))
    stage.clean(["row_no"]).write.mode("overwrite").parquet(to["clean_inventory"])
    csv_files.sink_csv(spark.read.parquet(to["clean_inventory"]), files, to["processed"], order="row_no")
    stage.validation_report().write.mode("overwrite").parquet(to["validation_report"])
    stage.rejected().write.mode("overwrite").parquet(to["quarantine"])
    return to
