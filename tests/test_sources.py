"""Connectors: CSV and workbook round trips, encoding choice, manifest reruns, the CSV sink."""

import csv
import datetime as dt
import io
import os
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from helpers import assert_same_rows
from sitegrid.operators.inventory import CLEAN_COLUMNS
from sitegrid.plans import inventory as inv_plans
from sitegrid.sources import csv_files, manifest, workbooks
from sitegrid.tables import tables

# Made-up vendor cells for the tests: quotes, commas, line breaks, padding and NA tokens.
FILE_A = [
    ["row_no", "billboard_id", "city", "location"],
    ["1", " A1 ", "Pune ", 'Opp. "Big" Mall, MG Road'],
    ["2", "A2", "N/A", "Line one\nline two"],
    ["3", "", "nan", ""],
]
FILE_B = [
    ["row_no", "location", "billboard_id", "minimal_price"],
    ["1", "Café Corner", "B1", "Rs. 5,000"],
    ["2", "Naïve Square", "B2", "None"],
]


def write_csv(path, rows, encoding="utf-8"):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue().encode(encoding))


def expected_rows(file_id, rows, fields):
    header = rows[0]
    out = []
    for r in rows[1:]:
        cells = dict(zip(header, r))
        vals = []
        for f in fields:
            v = cells.get(f)
            vals.append(None if v in (None, "", "N/A", "nan", "None") else v)
        out.append((file_id, int(cells["row_no"]), *vals))
    return out


FIELDS = ["billboard_id", "city", "location", "minimal_price"]


def test_scan_csv_round_trip(spark, scratch):
    write_csv(os.path.join(scratch, "11.csv"), FILE_A)
    write_csv(os.path.join(scratch, "12.csv"), FILE_B)
    got = [tuple(r) for r in csv_files.scan_csv(spark, scratch, FIELDS).collect()]
    assert_same_rows(got, expected_rows(11, FILE_A, FIELDS) + expected_rows(12, FILE_B, FIELDS))


def test_scan_csv_fallback_chooses_per_file(spark, scratch):
    write_csv(os.path.join(scratch, "21.csv"), FILE_A, "utf-8")
    write_csv(os.path.join(scratch, "22.csv"), FILE_B, "cp1252")
    paths = [os.path.join(scratch, n) for n in ("21.csv", "22.csv")]
    rows, enc = csv_files.scan_csv_fallback(spark, paths, FIELDS)
    got = [tuple(r) for r in rows.collect()]
    assert_same_rows(got, expected_rows(21, FILE_A, FIELDS) + expected_rows(22, FILE_B, FIELDS))
    chosen = {os.path.basename(r["file_path"]): r["encoding"] for r in enc.collect()}
    assert chosen == {"21.csv": "UTF-8", "22.csv": "windows-1252"}
    assert all("�" not in (r["location"] or "") for r in rows.collect())


def xlsx(rows):
    """A minimal one-sheet workbook with shared strings, as office suites write them."""
    strings = []
    index = {}

    def sid(v):
        if v not in index:
            index[v] = len(strings)
            strings.append(v)
        return index[v]

    def ref(c, r):
        return chr(65 + c) + str(r)

    body = "".join(
        f'<row r="{r}">'
        + "".join(f'<c r="{ref(c, r)}" t="s"><v>{sid(v)}</v></c>' for c, v in enumerate(row) if v != "")
        + "</row>"
        for r, row in enumerate(rows, start=1)
    )
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    from xml.sax.saxutils import escape

    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{m}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId7" Target="worksheets/data.xml" Type="{rel}/worksheet"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{m}"><sheetData>{body}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{m}">{sst}</sst>')
    return buf.getvalue()


def test_scan_workbooks_round_trip(spark, scratch):
    with open(os.path.join(scratch, "31.xlsx"), "wb") as fh:
        fh.write(xlsx(FILE_A))
    with open(os.path.join(scratch, "bad.xlsx"), "wb") as fh:
        fh.write(b"not a zip")
    cells = workbooks.scan_workbooks(spark, scratch)
    errors = cells.filter(F.col("error").isNotNull()).count()
    assert errors == 1
    got = {
        r["row_no"]: (r["cells"].get("billboard_id"), r["cells"].get("location"))
        for r in cells.filter(F.col("error").isNull()).collect()
    }
    assert got == {1: (" A1 ", 'Opp. "Big" Mall, MG Road'), 2: ("A2", "Line one\nline two"), 3: (None, None)}


def test_workbooks_are_read_row_by_row(spark, scratch):
    content = xlsx([["row_no", "city"], *([str(i), f"Town {i % 9}"] for i in range(20_000))])
    tracemalloc.start()
    assert sum(1 for _ in workbooks.decode_xlsx(content)) == 20_001
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12_000_000
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(f"{scratch}/7.xlsx", "w") as new:
        for name in old.namelist():  # a sheet that breaks off after thousands of good rows
            new.writestr(name, old.read(name)[: -20 if name.endswith("data.xml") else None])
    rows = workbooks.scan_workbooks(spark, scratch).collect()
    assert len(rows) == 1 and rows[0].error.startswith("ParseError")


def test_manifest_lists_each_file_once(spark, scratch):
    root = os.path.join(scratch, "landing")
    names = ["1757344966902_national_master_inventory.xlsx", "1777028657984_North Star (1).CSV"]
    for n in names:
        os.makedirs(os.path.join(root, "raw-uploads"), exist_ok=True)
        with open(os.path.join(root, "raw-uploads", n), "wb") as fh:
            fh.write(b"x" if n == names[0] else b"")  # the second upload is empty
    path = os.path.join(scratch, "manifest")
    first = manifest.ingest_manifest(spark, root, path).collect()
    again = manifest.ingest_manifest(spark, root, path).collect()
    assert len(first) == 2 and len(again) == 2
    by_name = {r["stored_filename"]: r for r in again}
    r = by_name[names[1]]
    assert (r["original_filename"], r["upload_timestamp"], r["file_format"], r["storage_path"], r["status"]) == (
        "North Star (1).CSV",
        1777028657984,
        "csv",
        "raw-uploads/" + names[1],
        "uploaded",
    )
    assert r["uploaded_at"] == dt.datetime(2026, 4, 24, 11, 4, 17)


def test_sink_csv_round_trip(spark, folder, scratch):
    t = tables(spark, folder)
    clean = inv_plans.clean_rows(t)
    out = os.path.join(scratch, "processed")
    written = csv_files.sink_csv(clean, t.vendor_files, out).collect()
    assert written, "no outputs"
    schema = clean.schema
    back = csv_files.read_processed(spark, out, schema)
    winners = [r["file_id"] for r in written]
    expected = clean.filter(F.col("file_id").isin(winners))
    got = [tuple(r) for r in back.select(*CLEAN_COLUMNS).collect()]
    assert_same_rows(got, [tuple(r) for r in expected.collect()], digits=9)
    assert sum(r["rows"] for r in written) == expected.count()
    again = csv_files.sink_csv(clean, t.vendor_files, out).collect()
    assert csv_files.read_processed(spark, out, schema).count() == expected.count()
    assert sorted(map(tuple, again)) == sorted(map(tuple, written))
