"""Properties of stage A: every input row is accounted for, and results do not depend on
how the input is partitioned."""

from pyspark.sql import functions as F

from helpers import assert_same_rows
from sitegrid.plans import inventory as plans
from sitegrid.plans import reports
from sitegrid.tables import tables


def test_rows_are_accounted_for(spark, folder):
    score = reports.vendor_quality_scorecard(spark, folder).collect()
    for r in score:
        assert r["rows"] == r["null_ids"] + r["duplicate_rows"] + r["validated"] + r["rejected"]
        assert r["duplicate_rows"] >= 0
    total = sum(r["rows"] for r in score)
    assert total == tables(spark, folder).vendor_rows.join(
        tables(spark, folder).vendor_files.select("file_id"), "file_id"
    ).count()
    clean = plans.clean_inventory(spark, folder).count()
    assert clean == sum(r["validated"] for r in score)


def test_result_does_not_depend_on_partitioning(spark, folder):
    t = tables(spark, folder)
    base = [tuple(r) for r in plans.clean_rows(t).collect()]
    for n in (1, 5):
        rows = t.vendor_rows.repartition(n, F.rand(7))
        files = t.vendor_files.repartition(n)
        stage = plans.StageA(rows, files)
        assert_same_rows([tuple(r) for r in stage.clean().collect()], base)


def test_price_unit_outliers_match_plain_python(spark, folder):
    import statistics

    clean = [r for r in plans.clean_rows(tables(spark, folder)).collect() if r["base_rate_per_month"] is not None]
    groups = {}
    for r in clean:
        key = ((r["city"] or "").strip() if r["city"] is not None else None, r["format_type"])
        groups.setdefault(key, []).append(r["base_rate_per_month"])
    expected = []
    for r in clean:
        key = ((r["city"] or "").strip() if r["city"] is not None else None, r["format_type"])
        med = statistics.median(groups[key])
        if r["base_rate_per_month"] < med * 0.01:
            expected.append((r["file_id"], r["billboard_id"], key[0], key[1], r["base_rate_per_month"], med))
    got = [tuple(r) for r in reports.price_unit_outliers(spark, folder).collect()]
    assert_same_rows(got, expected)


def test_top_n_is_a_top_k_plan(spark, folder):
    from sitegrid.operators.reports import top_n

    listings = tables(spark, folder).market_listings
    unmatched = top_n(listings.select("id", "source_iid"), [F.col("id").asc()], 50)
    plan = unmatched._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    got = [r["id"] for r in unmatched.collect()]
    assert got == sorted(r["id"] for r in listings.select("id").collect())[:50]
