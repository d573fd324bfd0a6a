"""Excel workbooks (.xlsx): the first sheet of every file in a folder, one task per file.

Spark has no Excel source, so files are read with the ``binaryFile`` source and decoded on
executors by ``mapInPandas``. The default decoder reads the Office Open XML parts with the
standard library (``zipfile`` and ``xml.etree``); a caller may pass any decoder with the
same signature, ``decode(content: bytes) -> Iterable[list[str | None]]`` (rows of cell texts). Rows are read one
at a time, so memory does not grow with a sheet.
"""

from __future__ import annotations

import io
import pickle
import posixpath
import re
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
import sitegrid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegrid.session import ship_package

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

ROWS_TOGETHER = 2000  # rows held at a time

Decoder = Callable[[bytes], Iterable[list]]


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _elements(part: IO[bytes], name: str) -> Iterator[ET.Element]:
    """The elements ``name`` of an XML part, each dropped from memory once the next is asked for."""
    events = ET.iterparse(part, events=("start", "end"))
    open_ones: list[ET.Element] = []
    for event, el in events:
        if event == "start":
            open_ones.append(el)
            continue
        open_ones.pop()
        if el.tag == f"{{{_NS['m']}}}{name}":
            yield el
            open_ones[-1].remove(el)


def decode_xlsx(content: bytes) -> Iterator[list]:
    """Rows of the first sheet as lists of cell texts (None for empty cells), one at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        with z.open(sheet_path) as sheet:
            for row in _elements(sheet, "row"):
                yield _row(row, shared)


def _row(row: ET.Element, shared: list[str]) -> list:
    values: dict[int, str | None] = {}
    for i, c in enumerate(row.findall("m:c", _NS)):
        ref = c.get("r")
        idx = _col_index(ref) if ref else i
        kind = c.get("t")
        if kind == "inlineStr":
            val = _text(c)
        else:
            v = c.find("m:v", _NS)
            raw = v.text if v is not None else None
            if raw is None:
                val = None
            elif kind == "s":
                val = shared[int(raw)]
            elif kind == "b":
                val = "TRUE" if raw == "1" else "FALSE"
            else:
                val = raw
        values[idx] = val
    return [values.get(i) for i in range(max(values, default=-1) + 1)]


def _records(path: str, rows: Iterable[list]) -> Iterator[dict]:
    rows = iter(rows)
    header = ["" if h is None else str(h) for h in next(rows, [])]
    for n, r in enumerate(rows, start=1):
        cells = {}
        for h, v in zip(header, r):
            if h not in cells:
                cells[h] = v
        yield {"path": path, "row_no": n, "cells": cells, "error": None}


def _whole(path: str, content: bytes, decode: Decoder) -> Iterator[list[dict]]:
    """All records of a workbook in portions, or one with its error.

    An error may come with the last row, so portions wait in a temporary file until all are read.
    """
    with tempfile.TemporaryFile() as waiting:
        try:
            records, portions = _records(path, decode(content)), 0
            while portion := list(islice(records, ROWS_TOGETHER)):
                pickle.dump(portion, waiting)
                portions += 1
        except Exception as exc:
            yield [{"path": path, "row_no": None, "cells": None, "error": f"{type(exc).__name__}: {exc}"}]
            return
        waiting.seek(0)
        for _ in range(portions):
            yield pickle.load(waiting)


def scan_workbooks(spark: SparkSession, path: str, decode: Decoder = decode_xlsx, glob: str = "*.xlsx") -> DataFrame:
    """(path, row_no, cells by header, error) for the first sheet of every workbook under ``path``.

    The first row is the header; ``row_no`` counts data rows from 1. A file that cannot be
    decoded gives one row with ``error`` set, and the job continues.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)

    def run(batches):
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                for portion in _whole(p, bytes(content), decode):
                    yield pd.DataFrame(portion, columns=CELLS_SCHEMA.fieldNames())

    ship_package(spark, sitegrid)
    return files.select("path", "content").mapInPandas(run, CELLS_SCHEMA)


def mapped_fields(cells: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select target fields from workbook cells through a header -> field mapping."""
    cols = [F.col("path"), F.col("row_no")]
    cols += [F.try_element_at(F.col("cells"), F.lit(h)).alias(f) for h, f in mapping.items()]
    return cells.filter(F.col("error").isNull()).select(*cols)
