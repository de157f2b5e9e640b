"""Physical plans: filters reach the scan, reads are pruned, no Python runs in the line queries."""

import pytest

from ledgerframe import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(jobs.country_product_lines(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,France)]" in plan
    assert "ReadSchema: struct<StockCode:string,Quantity:bigint,Country:string>" in plan


def test_invoice_totals_reads_only_its_columns(spark, small_dir):
    plan = _plan(jobs.invoice_totals(spark, small_dir))
    assert "ReadSchema: struct<InvoiceNo:string,Quantity:bigint,UnitPrice:double>" in plan
    assert "HashAggregate" in plan


@pytest.mark.parametrize(
    "job",
    [jobs.invoice_totals, jobs.top_products, jobs.top_customers, jobs.customer_summary, jobs.running_customer_spend,
     jobs.country_price_histogram, jobs.lines_quality_summary, jobs.conform_lines],
)
def test_no_python_in_line_queries(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_top_products_has_no_sort_and_no_single_partition_window(spark, small_dir):
    plan = _plan(jobs.top_products(spark, small_dir))
    assert "Window" not in plan and "Sort " not in plan
