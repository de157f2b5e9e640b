"""Estimates checked against exact answers computed the slow way, within their stated bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgerframe.operators import approx, invoices
from ledgerframe.sources.lines import read_documents, read_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_lines(spark, f"{data_root}/sf0.01/invoice_lines.parquet")


@pytest.fixture(scope="module")
def local_rows(lines):
    return [r.asDict() for r in lines.collect()]


def test_distinct_customers_within_five_percent(lines, local_rows):
    exact: dict = {}
    for r in local_rows:
        exact.setdefault(r["Country"], set())
        if r["CustomerID"] is not None:
            exact[r["Country"]].add(r["CustomerID"])
    got = {r["Country"]: r["customers_estimate"] for r in approx.approx_distinct_customers_by_country(lines).collect()}
    assert set(got) == set(exact)
    for country, ids in exact.items():
        if not ids:
            assert got[country] == 0
        else:
            assert abs(got[country] - len(ids)) <= 0.05 * len(ids)


def _check_rank(values, q, v, n):
    below = bisect_left(values, v)
    at_or_below = bisect_right(values, v)
    assert below <= (q + 0.001) * n
    assert at_or_below >= (q - 0.001) * n


def test_price_quantiles_rank_error(lines, local_rows):
    values = sorted(r["UnitPrice"] for r in local_rows if r["UnitPrice"] is not None)
    got = approx.approx_price_quantiles(lines).collect()
    assert [r["q"] for r in got] == approx.PRICE_QUANTILES
    for r in got:
        assert r["price"] in set(values)
        _check_rank(values, r["q"], r["price"], len(values))


def test_invoice_total_quantiles_rank_error(lines):
    values = sorted(r["Total"] for r in invoices.invoice_totals(lines).collect() if r["Total"] is not None)
    for r in approx.approx_invoice_total_quantiles(lines).collect():
        nearest = min(values, key=lambda x: abs(x - r["total"]))
        assert math.isclose(nearest, r["total"], rel_tol=1e-9)
        _check_rank(values, r["q"], r["total"], len(values))


def test_top_products_error_and_membership(lines, local_rows):
    sold = Counter()
    for r in local_rows:
        if r["StockCode"] is not None:
            sold[r["StockCode"]] += max(r["Quantity"] or 0, 0)
    total = sum(sold.values())
    got = {r["StockCode"]: r["sold_estimate"] for r in approx.approx_top_products(lines).collect()}
    assert len(got) == min(20, len(sold))
    for code, est in got.items():
        assert abs(est - sold[code]) <= 0.001 * total
    twentieth = sorted(sold.values(), reverse=True)[19]
    for code, units in sold.items():
        if units > twentieth + 0.002 * total:
            assert code in got


def test_sample_rate_per_country_and_repeatable(spark, data_root):
    docs = read_documents(spark, f"{data_root}/sf0.01/invoice_lines.parquet")
    sample = approx.sample_lines_by_country(docs, 0.01, seed=5)
    sizes = {r["Country"]: r["count"] for r in docs.groupBy("Country").count().collect()}
    kept = {r["Country"]: r["count"] for r in sample.groupBy("Country").count().collect()}
    for country, n in sizes.items():
        k = kept.get(country, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    again = approx.sample_lines_by_country(docs.repartition(5), 0.01, seed=5)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    other = approx.sample_lines_by_country(docs, 0.01, seed=6)
    assert other.exceptAll(sample).count() > 0
    assert sample.exceptAll(docs.drop("_id")).count() == 0
