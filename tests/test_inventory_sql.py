"""Stage A jobs against their cross-check SQL on every test folder."""

import pytest

from helpers import assert_matches_sql
from sitegrid.plans import inventory as P
from sitegrid.plans import inventory_sql as S

PAIRS = [
    ("inventory_ids_dedup", S.INVENTORY_IDS_DEDUP_SQL),
    ("standardize_values", S.STANDARDIZE_VALUES_SQL),
    ("fill_geography", S.FILL_GEOGRAPHY_SQL),
    ("impute_dimensions", S.IMPUTE_DIMENSIONS_SQL),
    ("impute_prices", S.IMPUTE_PRICES_SQL),
    ("validate_rows", S.VALIDATE_ROWS_SQL),
    ("validation_report", S.VALIDATION_REPORT_SQL),
    ("stage_metrics", S.STAGE_METRICS_SQL),
    ("clean_inventory", S.CLEAN_INVENTORY_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_stage_a_matches_sql(spark, folder, name, sql):
    assert_matches_sql(getattr(P, name)(spark, folder), sql, folder)
