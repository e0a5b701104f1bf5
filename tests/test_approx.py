"""Approximate dashboard figures stay within the errors they promise."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.operators import approx
from tallyhouse.plans import dashboard as D
from tallyhouse.plans.reports import LINE_VALUE_SQL, TOP_PRODUCTS_SQL
from tests.oracle import assert_same, duckdb_rows


def test_buyers_per_month(spark, sf_small):
    _, exact = duckdb_rows("SELECT strftime(transaction_datetime, '%Y-%m'), COUNT(DISTINCT customer_id) "
                           "FROM gold_facts GROUP BY 1", sf_small)
    found = dict(map(tuple, D.approx_buyers_by_month(spark, sf_small).collect()))
    assert found.keys() == dict(exact).keys()
    for month, buyers in exact:
        assert abs(found[month] - buyers) <= (0.02 if buyers <= 1000 else 0.05) * buyers


def test_sale_value_quantiles_have_the_right_rank(spark, sf_small):
    _, rows = duckdb_rows(f"SELECT region, list({LINE_VALUE_SQL} ORDER BY {LINE_VALUE_SQL}) FROM gold_facts f "
                          f"WHERE {LINE_VALUE_SQL} IS NOT NULL GROUP BY region", sf_small)
    found = {r.region: r for r in D.approx_sale_value_quantiles(spark, sf_small).collect()}
    assert found.keys() == dict(rows).keys()
    for region, values in rows:
        for share, value in zip((0.5, 0.9, 0.99), found[region][1:]):
            assert value in values
            slack = 0.01 * len(values) + 1
            assert bisect_left(values, value) - slack <= share * len(values) <= bisect_right(values, value) + slack


def test_top_products_are_the_exact_ones(spark, sf_small):
    assert assert_same(D.approx_top_products(spark, sf_small), TOP_PRODUCTS_SQL, sf_small, ordered=True) == 5


@pytest.mark.parametrize("heavy", [True, False])
def test_top_products_need_no_sum_for_each_product(spark, heavy, monkeypatch):
    """With few buckets, heavy products are found among the candidates; even revenue takes a sum of them all."""
    summed = []
    whole = approx._top_revenues
    monkeypatch.setattr(approx, "_top_revenues", lambda facts, k: summed.append(facts) or whole(facts, k))
    rows = [(f"P{n}", 1, "0.00", str(10_000 - n if heavy and n < 3 else 10 + n % 7)) for n in range(400)]
    rows += [(None, 1, "0.00", "5"), ("P0", 1, None, "7"), ("P9", 2, "0.00", "-3")]
    facts = spark.createDataFrame(rows, "product_id string, quantity int, discount string, price string").selectExpr(
        "product_id", "quantity", "cast(discount as decimal(5,2)) discount", "cast(price as decimal(12,2)) price")
    names = spark.createDataFrame([(f"P{n}", f"name {n}") for n in range(400)], "product_id string, product_name string")
    found = approx.top_products(facts, names, k=3, buckets=64, candidates=8).collect()
    expected = ["P0", "P1", "P2"] if heavy else ["P104", "P111", "P118"]
    assert [r.product_id for r in found] == expected
    assert [r.product_name for r in found] == [f"name {p[1:]}" for p in expected]
    assert len(summed) == (1 if heavy else 2)
