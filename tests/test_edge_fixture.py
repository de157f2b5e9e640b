"""Queries over the hand-made edge fixture, against results worked out by hand, and on empty input."""

import pytest

from ledgerframe.operators import countries, invoices, prices, rankings
from ledgerframe.schema import LINE_SCHEMA
from tests.conftest import assert_same_rows
from tests.edge_rows import edge_lines, empty_lines

N = None

EXPECTED = {
    "line_amounts": (
        invoices.line_amounts,
        [("1001", "A1", 15.0), ("1001", "B2", 20.0), ("1002", "A1", 7.5), ("1002", "A1", 7.5), ("1002", "B2", 15.0),
         ("C1003", "A1", -5.0), ("1004", "B2", 15.0), ("1004", "007", 40.0), ("1005", "D4", 0.6), ("1005", "D4", -0.6),
         ("1006", "E5", 0.0), ("1007", "F6", 0.00005), ("1008", "G7", N), ("1009", "H8", N)],
    ),
    "product_quantities": (
        rankings.product_quantities,
        [("A1", 10), ("B2", 10), ("007", 1), ("D4", 0), ("E5", 5), ("F6", 1), ("G7", 2), ("H8", N)],
    ),
    "customer_spend": (
        rankings.customer_spend,
        [("501", 30.0), ("502", 30.0), (N, 55.0), ("503", 0.0), ("504", 0.0), ("505", 0.0001), ("506", N), ("507", N)],
    ),
    "top_products": (rankings.top_products, [(10, "A1"), (10, "B2")]),
    "invoice_totals": (
        invoices.invoice_totals,
        [("1001", 35.0), ("1002", 30.0), ("C1003", -5.0), ("1004", 55.0), ("1005", 0.0), ("1006", 0.0),
         ("1007", 0.00005), ("1008", N), ("1009", N)],
    ),
    "top_customers": (rankings.top_customers, [(55.0, N)]),
    "top_customers_known": (
        lambda df: rankings.top_customers(df, include_unknown=False),
        [(30.0, "501"), (30.0, "502")],
    ),
    "invoice_price_ratio": (
        invoices.invoice_price_ratio,
        [("1001", 10, 7.5, 0.75), ("1002", 9, 10.0, 1.1111111111111112), ("C1003", -2, 2.5, -1.25),
         ("1004", 4, 45.0, 11.25), ("1005", 0, 0.6, N), ("1006", 5, 0.0, 0.0), ("1007", 1, 0.00005, 0.00005),
         ("1008", 2, N, N), ("1009", N, -1.0, N)],
    ),
    "invoice_average_price": (
        invoices.invoice_average_price,
        [("1001", 3.5), ("1002", 3.3333333333333335), ("C1003", 2.5), ("1004", 13.75), ("1005", N), ("1006", 0.0),
         ("1007", 0.00005), ("1008", N), ("1009", N)],
    ),
    "country_counts": (
        countries.country_counts,
        [("France", 5), ("Spain", 6), ("Côte d'Ivoire", 2), (N, 0)],
    ),
    "country_exists": (lambda df: countries.country_exists(df, "France"), [(True,)]),
    "country_product_lines": (
        lambda df: countries.country_product_lines(df, "France"),
        [("A1", 6), ("B2", 4), ("A1", -2), ("B2", 3), ("007", 1)],
    ),
    "country_product_distribution": (
        lambda df: countries.country_product_distribution(df, "France"),
        [("A1", 6, -2, 4), ("B2", 7, 0, 7), ("007", 1, 0, 1)],
    ),
    "quantity_by_price": (
        prices.quantity_by_price,
        [(-1.0, N), (0.0, 5), (0.00005, 1), (0.3, 0), (2.5, 10), (5.0, 10), (40.0, 1), (N, 2)],
    ),
    "price_histogram": (
        lambda df: prices.price_histogram(df, 5),
        [(-1, -5.0, 0.0, 1), (0, 0.0, 5.0, 4), (1, 5.0, 10.0, 1), (8, 40.0, 45.0, 1)],
    ),
    "price_histogram_weighted": (
        lambda df: prices.price_histogram_weighted(df, 5),
        [(-1, -5.0, 0.0, N), (0, 0.0, 5.0, 16), (1, 5.0, 10.0, 10), (8, 40.0, 45.0, 1)],
    ),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_edge_fixture(spark, name):
    query, expected = EXPECTED[name]
    rows = [tuple(r) for r in query(edge_lines(spark)).collect()]
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_empty_input(spark, name):
    query, _ = EXPECTED[name]
    rows = [tuple(r) for r in query(empty_lines(spark)).collect()]
    assert rows == ([(False,)] if name == "country_exists" else [])


def test_absent_country(spark):
    lines = edge_lines(spark)
    assert countries.country_exists(lines, "FRANCE").collect()[0]["Found"] is False
    assert countries.country_product_lines(lines, "France ").count() == 0
    assert countries.country_product_distribution(lines, "Atlantis").count() == 0


def test_fractional_bin_width_is_exact(spark):
    # 0.3 / 0.1 is 2.9999999999999996 as doubles; the bin must still be 3.
    from ledgerframe.schema import LINE_SCHEMA

    lines = spark.createDataFrame([("1", "X", None, 1, None, 0.3, None, None)], LINE_SCHEMA)
    row = prices.price_histogram_weighted(lines, 0.1).collect()[0]
    assert row["Bin"] == 3 and row["Quantities"] == 1


def test_results_ignore_partitioning(spark):
    one = rankings.customer_spend(edge_lines(spark, 1)).collect()
    many = rankings.customer_spend(edge_lines(spark, 7)).collect()
    assert_same_rows([tuple(r) for r in one], [tuple(r) for r in many])
