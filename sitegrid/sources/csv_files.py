"""Vendor sheets delivered as CSV: scans that keep every file's own header, and the CSV sink.

Files in one folder may carry different header rows, so a scan reads every file without a
header into positional string columns, takes each file's first record as its header, and
resolves fields by name through the header. Quoted cells may contain commas, doubled
quotes and line breaks (``multiLine``), and text is kept byte for byte (no trimming).
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegrid.functions.text import null_na
from sitegrid.session import bounded_broadcast, hadoop_files, row_bound

# Positional columns read per record at least; wider sheets raise it.
MIN_COLUMNS = 64
# Cells that a record may have, named by the header or not; spreadsheets end at 16,384 columns.
MAX_CELLS = 20_480
UTF8 = "UTF-8"
WINDOWS_1252 = "windows-1252"


def _positional_schema(n: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n)])


def sheet_width(spark: SparkSession, paths: list[str] | str) -> int:
    """A number of columns that no sheet's header exceeds: one more than its most commas.

    A header may hold line breaks inside quotes; it ends at the first line that leaves no quote
    open. It is looked for in the first block of a file (``spark.sql.files.maxPartitionBytes``).
    """
    lines = spark.read.text(paths).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("at"),
        F.regexp_count("value", F.lit(",")).alias("commas"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("quotes"),
    )
    first = lines.groupBy("file").agg(F.min(F.struct("at", "commas", "quotes")).alias("line")).select("file", "line.*")
    known = first.agg(F.max("commas").alias("commas"), F.max("quotes").alias("open")).first()
    most = known["commas"] or 0
    if known["open"]:  # only files whose header goes on are read line by line
        upto = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        longer = lines.join(first.where("quotes = 1").select("file"), "file", "left_semi")
        so_far = longer.select("file", "at", F.sum("commas").over(upto).alias("commas"), (F.sum("quotes").over(upto) % 2).alias("open"))
        heads = so_far.where("open = 0").groupBy("file").agg(F.min_by("commas", "at").alias("commas"))
        most = max(most, heads.agg(F.max("commas")).first()[0] or 0)
    return max(MIN_COLUMNS, most + 1)


def literal_path(file_path: str) -> str:
    """The path of a file from its ``_metadata.file_path``, safe to read again.

    Spaces and the like come percent-encoded there, and readers take brackets for patterns.
    """
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(file_path))


def read_records(
    spark: SparkSession, paths: list[str] | str, encoding: str = UTF8, max_columns: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Data records (file_path, record_no, cells) and headers (file_path, header) of the files.

    ``record_no`` counts a file's data records from 1 in file order; ``header`` is the
    file's first record and ``cells`` the record's values, both as arrays.
    """
    max_columns = max_columns or sheet_width(spark, paths)
    reader = (
        spark.read.schema(_positional_schema(max_columns))
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("maxColumns", max(MAX_CELLS, max_columns + 1))
    )
    scan = reader.csv(paths)
    n_files = len(scan.inputFiles())
    df = scan.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.monotonically_increasing_id().alias("_seq"),
        F.array(*[F.col(f"_c{i}") for i in range(max_columns)]).alias("_cells"),
    )
    # A multi-line CSV is never split, so a file's records are consecutive in one partition
    # and its first record (the header) has the smallest id. Only ids are compared: records
    # themselves are neither sorted nor shuffled.
    first = df.groupBy("file_path").agg(F.min("_seq").alias("_h0"))
    placed = df.join(bounded_broadcast(first, n_files), "file_path")
    heads = placed.filter(F.col("_seq") == F.col("_h0")).select("file_path", F.col("_cells").alias("header"))
    data = placed.filter(F.col("_seq") > F.col("_h0"))
    data = data.select("file_path", (F.col("_seq") - F.col("_h0")).alias("record_no"), F.col("_cells").alias("cells"))
    return data, bounded_broadcast(heads, n_files)


def read_csv_cells(
    spark: SparkSession, paths: list[str] | str, encoding: str = UTF8, max_columns: int | None = None
) -> DataFrame:
    """(file_path, record_no, cells, header): one row per data record of every file."""
    records, heads = read_records(spark, paths, encoding, max_columns)
    return records.join(heads, "file_path")


def cell(name: str):
    """The record's cell under header ``name`` (first such column), else null."""
    hits = F.filter(F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("v")), lambda x: x["h"] == name)
    return F.try_element_at(hits, F.lit(1))["v"]


def file_id_from_path(path_col) -> Column:
    """The integer before '.csv' (or another extension) in a file name like '<file_id>.csv'."""
    return F.regexp_extract(path_col, r"([0-9]+)\.[A-Za-z0-9]+$", 1).try_cast("long")


def scan_csv(
    spark: SparkSession,
    paths: list[str] | str,
    fields: list[str],
    encoding: str = UTF8,
    max_columns: int | None = None,
) -> DataFrame:
    """Vendor CSVs as all-string rows: ``file_id`` from the file name, ``row_no`` from its column.

    Cells exactly equal to an NA token are null; fields missing from a file's header are null.
    """
    cells = read_csv_cells(spark, paths, encoding, max_columns)
    cols = [
        file_id_from_path(F.col("file_path")).alias("file_id"),
        cell("row_no").try_cast("long").alias("row_no"),
    ]
    cols += [null_na(cell(f)).alias(f) for f in fields]
    return cells.select(*cols)


def file_encodings(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(file_path, encoding): UTF-8 when every line's bytes are valid UTF-8, else Windows-1252."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_path"), "value")
    per_file = lines.groupBy("file_path").agg(F.bool_and(F.is_valid_utf8("value")).alias("_utf8"))
    return per_file.select("file_path", F.when(F.col("_utf8"), UTF8).otherwise(WINDOWS_1252).alias("encoding"))


def paths_by_encoding(spark: SparkSession, paths: list[str] | str) -> dict[str, list[str]]:
    """The files that are to be read in each encoding."""
    groups: dict[str, list[str]] = {}
    for r in file_encodings(spark, paths).collect():  # one row per file
        groups.setdefault(r["encoding"], []).append(literal_path(r["file_path"]))
    return {e: sorted(groups[e]) for e in sorted(groups)}


def scan_csv_fallback(
    spark: SparkSession, paths: list[str], fields: list[str], max_columns: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Scan CSVs choosing UTF-8 or Windows-1252 per file; returns (rows, encodings).

    Each file is decoded wholly in one encoding, so no character becomes U+FFFD. The
    encoding table is small (one row per file) and drives one scan per encoding.
    """
    enc = file_encodings(spark, paths)
    # Windows-1252 is one of the JVM charsets that CSV reads only with this switch on.
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    parts = [scan_csv(spark, group, fields, encoding, max_columns) for encoding, group in paths_by_encoding(spark, paths).items()]
    if not parts:
        schema = ["file_id bigint", "row_no bigint", *[f"`{f}` string" for f in fields]]
        return spark.createDataFrame([], ", ".join(schema)), enc
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, enc


def processed_name(original_filename) -> Column:
    """'processed_<stem>' where stem drops the last '.extension' of the original name."""
    stem = F.regexp_replace(original_filename, r"\.[^.]*$", "")
    return F.concat(F.lit("processed_"), stem)


# Rows per written CSV part (by ``row_no`` block): outputs split into bounded parts.
ROWS_PER_PART = 1_000_000


def sink_csv(
    clean: DataFrame, files: DataFrame, out_dir: str, order: str | None = None, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Write each file's clean rows as CSV under ``<out_dir>/processed_<stem>``.

    Files sharing a stem write to the same name; the latest upload (then greatest file id)
    wins. All outputs are first written, in one job, to a new staging folder beside them and
    then moved into place one by one, so a reader finds an old output or a new one, never a mix
    (see :func:`publish`). Rows are grouped by output and, with ``order`` (an integer column such
    as ``row_no``, dropped before writing), by blocks of ``rows_per_part`` within an output:
    a small output becomes one part and a very large one many bounded parts, written by
    many tasks. Returns (output_name, file_id, rows) per output.
    """
    names = files.select("file_id", "uploaded_at", processed_name(F.col("original_filename")).alias("output_name"))
    counts = clean.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).join(names, "file_id")
    winner = counts.groupBy("output_name").agg(F.max(F.struct("uploaded_at", "file_id", "rows")).alias("_w"))
    # One row per output, each of which is moved into place from here as well.
    spark, form = clean.sparkSession, "output_name string, file_id bigint, rows bigint"
    written = spark.createDataFrame(winner.select("output_name", "_w.file_id", "_w.rows").collect(), form)
    small = bounded_broadcast(written.drop("rows"), row_bound(files.select("file_id")))
    out = clean.join(small, "file_id")
    if order is not None:
        out = out.repartition("output_name", F.floor(F.col(order) / F.lit(rows_per_part))).drop(order)
    staged = f"{out_dir.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    (
        out.write.partitionBy("output_name")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", UTF8)
        .csv(staged)
    )
    publish(spark, staged, out_dir)
    return written


def publish(spark: SparkSession, staged: str, out_dir: str) -> None:
    """Move every ``output_name=<name>`` folder of ``staged`` to ``<out_dir>/<name>``; slashes and colons, which paths can't hold, stay ``%2F`` and ``%3A``.

    An earlier output of that name goes to a new ``_replaced-...`` folder, from which it can be
    removed when no reader needs it. If a run stops between the two moves, the next one first
    puts such an output back. Readers of ``out_dir`` ignore folders that begin with ``_``.
    """
    fs, path = hadoop_files(spark, out_dir)
    root = out_dir.rstrip("/")
    for folder in fs.listStatus(path(root)):
        if folder.getPath().getName().startswith("_replaced-"):
            for old in fs.listStatus(folder.getPath()):
                home = path(f"{root}/{old.getPath().getName()}")
                if not fs.exists(home):
                    fs.rename(old.getPath(), home)
    replaced = f"{root}/_replaced-{uuid.uuid4().hex}"
    for new in fs.listStatus(path(staged)):
        if not new.getPath().getName().startswith("output_name="):
            continue
        name = unquote(new.getPath().getName().removeprefix("output_name=")).replace("/", "%2F").replace(":", "%3A")
        home = path(f"{root}/{name}")
        if fs.exists(home):
            fs.mkdirs(path(replaced))
            fs.rename(home, path(f"{replaced}/{name}"))
        if not fs.rename(new.getPath(), home):
            raise OSError(f"cannot move {new.getPath()} to {home}")


def read_processed(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Read the outputs of :func:`sink_csv` back with the clean-inventory schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .csv(out_dir)
    )


__all__ = [
    "read_csv_cells",
    "scan_csv",
    "scan_csv_fallback",
    "file_encodings",
    "sink_csv",
    "read_processed",
]
