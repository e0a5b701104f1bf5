"""Sales jobs agree with their SQL statement."""

import pytest

from tallyhouse.plans import sales as S
from tests.oracle import assert_same

CASES = [
    (S.sales_raw_append, S.SALES_RAW_APPEND_SQL),
    (S.sales_incremental_extract, S.SALES_INCREMENTAL_EXTRACT_SQL),
    (S.sales_watermark_advance, S.SALES_WATERMARK_ADVANCE_SQL),
    (S.sales_validation_split, S.SALES_VALIDATION_SPLIT_SQL),
    (S.sales_reject_reasons, S.SALES_REJECT_REASONS_SQL),
    (S.sales_run_metrics, S.SALES_RUN_METRICS_SQL),
    (S.sales_date_parse_day_first, S.SALES_DATE_PARSE_DAY_FIRST_SQL),
    (S.sales_reject_export, S.SALES_REJECT_EXPORT_SQL),
    (S.silver_sales_upsert, S.SILVER_SALES_UPSERT_SQL),
    (S.silver_sales_rebuild, S.SILVER_SALES_REBUILD_SQL),
    (S.sales_landing_to_silver, S.SALES_LANDING_TO_SILVER_SQL),
    (S.product_attribute_conflicts, S.PRODUCT_ATTRIBUTE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)
