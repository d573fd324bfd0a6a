"""Wide sheets, awkward file names and tables that grow during a session."""

import os

from sitegrid.sources.csv_files import scan_csv, scan_csv_fallback
from sitegrid.tables import tables


def test_wide_sheet_with_awkward_name(spark, scratch):
    folder = os.path.join(scratch, "North Star [1]")
    os.makedirs(folder)
    names = ["row_no", *[f"extra{i}" for i in range(198)], "billboard_id"]
    with open(os.path.join(folder, "12.csv"), "w") as f:
        f.write(",".join(names) + "\n" + ",".join(["1", *["x"] * 198, "BB-7"]) + "\n")
    rows, _ = scan_csv_fallback(spark, [folder.replace("[", "\\[").replace("]", "\\]")], ["billboard_id"])
    assert [(r["row_no"], r["billboard_id"]) for r in rows.collect()] == [(1, "BB-7")]


def test_wide_sheet_with_line_breaks_in_its_header(spark, scratch):
    # Made up for the test: 213 columns, headers with line breaks, commas and quotes, and a record longer than the header.
    names = ["row_no", *(f'"extra\n{i}, ""x"""' for i in range(211)), "billboard_id"]
    with open(os.path.join(scratch, "5.csv"), "w") as f:
        f.write(",".join(names) + "\n" + ",".join(["1", *["x"] * 211, "BB-7", *["y"] * 400]) + "\n2\n")
    with open(os.path.join(scratch, "6.csv"), "w") as f:
        f.write("row_no,billboard_id\n1,BB-8\n")
    rows = scan_csv(spark, scratch, ["billboard_id"]).collect()
    assert sorted((r["file_id"], r["row_no"], r["billboard_id"]) for r in rows if r["row_no"] == 1) == [(5, 1, "BB-7"), (6, 1, "BB-8")]
    assert len(rows) == 3


def test_tables_show_appended_rows(spark, scratch):
    path = os.path.join(scratch, "profiles.parquet")
    spark.range(5).write.parquet(path)
    assert tables(spark, scratch).profiles.count() == 5
    spark.range(7).write.mode("append").parquet(path)
    assert tables(spark, scratch).profiles.count() == 12
