"""Reports and dashboard measures agree with their SQL statement."""

import pytest

from tallyhouse.plans import dashboard as D
from tallyhouse.plans import reports as R
from tests.oracle import assert_same

CASES = [
    (R.sales_by_region_category, R.SALES_BY_REGION_CATEGORY_SQL),
    (R.top_products, R.TOP_PRODUCTS_SQL),
    (R.monthly_sales, R.MONTHLY_SALES_SQL),
    (R.avg_discount_by_region, R.AVG_DISCOUNT_BY_REGION_SQL),
    (R.high_value_count, R.HIGH_VALUE_COUNT_SQL),
    (R.sales_by_customer_region, R.SALES_BY_CUSTOMER_REGION_SQL),
    (R.top_product_names, R.TOP_PRODUCT_NAMES_SQL),
    (R.monthly_sales_trunc, R.MONTHLY_SALES_TRUNC_SQL),
    (R.avg_discount_pct_by_customer_region, R.AVG_DISCOUNT_PCT_BY_CUSTOMER_REGION_SQL),
    (R.high_value_count_unrounded, R.HIGH_VALUE_COUNT_UNROUNDED_SQL),
    (R.line_total_value, R.LINE_TOTAL_VALUE_SQL),
    (D.total_sales, D.TOTAL_SALES_SQL),
    (D.avg_sale, D.AVG_SALE_SQL),
    (D.total_loyalty_points, D.TOTAL_LOYALTY_POINTS_SQL),
    (D.high_value_sales, D.HIGH_VALUE_SALES_SQL),
    (D.total_customers, D.TOTAL_CUSTOMERS_SQL),
    (D.sales_by_region, D.SALES_BY_REGION_SQL),
    (D.loyalty_share_by_region, D.LOYALTY_SHARE_BY_REGION_SQL),
    (D.sales_ytd, D.SALES_YTD_SQL),
    (D.ytd_series, D.YTD_SERIES_SQL),
    (D.date_dimension, D.DATE_DIMENSION_SQL),
    (D.dashboard_kpi_cards, D.DASHBOARD_KPI_CARDS_SQL),
    (D.sliced_kpis, D.SLICED_KPIS_SQL),
    (D.drill_down_rollup, D.DRILL_DOWN_ROLLUP_SQL),
    (D.region_scorecard, D.REGION_SCORECARD_SQL),
    (D.monthly_category_trend, D.MONTHLY_CATEGORY_TREND_SQL),
    (D.high_value_transactions_by_month, D.HIGH_VALUE_TRANSACTIONS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)
