"""Gold jobs agree with their SQL statement."""

import pytest

from tallyhouse.plans import gold as G
from tallyhouse.plans import recall, summary
from tests.oracle import assert_same

CASES = [
    (G.gold_customers_upsert, G.GOLD_CUSTOMERS_UPSERT_SQL),
    (G.gold_products_derive, G.GOLD_PRODUCTS_DERIVE_SQL),
    (G.gold_facts_upsert, G.GOLD_FACTS_UPSERT_SQL),
    (G.gold_promotion, G.GOLD_PROMOTION_SQL),
    (G.gold_incremental_promotion, G.GOLD_INCREMENTAL_PROMOTION_SQL),
    (G.gold_primary_key_check, G.GOLD_PRIMARY_KEY_CHECK_SQL),
    (G.gold_foreign_key_check, G.GOLD_FOREIGN_KEY_CHECK_SQL),
    (G.gold_row_constraints, G.GOLD_ROW_CONSTRAINTS_SQL),
    (G.gold_fact_layout_write, G.GOLD_FACT_LAYOUT_WRITE_SQL),
    (summary.sales_summary_refresh, summary.SALES_SUMMARY_REFRESH_SQL),  # so few buyers are counted exactly
    (recall.product_recall_notice, recall.PRODUCT_RECALL_NOTICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)
