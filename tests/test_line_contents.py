"""How lines are grouped by content: copies meet first, so no task holds or sorts a whole file."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerframe import jobs
from ledgerframe.operators import history, invoices, price_gaps, quality
from ledgerframe.operators.asof import latest_before
from ledgerframe.schema import DOCUMENT_SCHEMA, SHEET_ROW_SCHEMA


@pytest.fixture()
def documents(spark):
    # Invented lines: a copy, one without an invoice and one that only differs by a null.
    line = ("1", "a", "cup", 2, "2024-01-05 10:00:00", 1.5, "7", "France")
    rows = [("3", *line), ("2", *line), ("4", None, *line[1:]), ("5", *line[:6], None, "France"), ("6", *line[:6], "7", None)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [quality.dedupe_lines, quality.duplicate_lines, quality.lines_quality_summary])
def test_lines_are_dealt_once_before_copies_are_combined(documents, query):
    plan = _plan(query(documents))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan.split("Exchange hashpartitioning")[1]


def test_grouping_keeps_nulls_apart(documents):
    assert sorted(r["_id"] for r in quality.dedupe_lines(documents).collect()) == ["2", "4", "5", "6"]
    assert [r["Copies"] for r in quality.duplicate_lines(documents).collect()] == [2]
    assert quality.lines_quality_summary(documents).first()["repeated_rows"] == 1


def test_conflicts_are_found_without_sorting_lines(documents):
    found = quality.invoice_conflicts(documents)
    assert "SortAggregate" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("1", 2, 2, 1)]


def test_invoice_documents_deal_lines_once(documents):
    checked = history.checked_lines(documents, whole_invoices=True)
    found = invoices.invoice_documents(history.usable_lines(checked, "Description"))
    assert _plan(found).count("Exchange hashpartitioning(InvoiceNo") == 1
    assert [(r["InvoiceNo"], len(r["Lines"])) for r in found.collect()] == [("1", 3)]


def test_price_checks_deal_lines_once(spark, scratch):
    # Invented sales: a copy, two at one time, one on the next day and a return.
    sales = [("4", 1, "05 10:00:00", 1.0), ("3", 1, "05 10:00:00", 1.0), ("2", 2, "05 10:00:00", 2.0), ("5", 1, "06 09:00:00", 4.0), ("6", -1, "07 09:00:00", 8.0)]
    lines = [(number, "1", "a", "cup", units, f"2024-01-{at}", price, "7", "France") for number, units, at, price in sales]
    spark.createDataFrame(lines, DOCUMENT_SCHEMA).write.parquet(f"{scratch}/invoice_lines.parquet")
    asked = ["2024-01-05 09:59:59", "05/01/2024 10:00", "2024-01-06 08:00:00", "2024-01-06 09:00:00", "2024-02-01 00:00:00", "soon"]
    rows = [("f", n, "9", "a", "cup", "1", at, "2", "7", "France") for n, at in enumerate(asked)]
    spark.createDataFrame(rows, SHEET_ROW_SCHEMA).write.parquet(f"{scratch}/sheet_rows.parquet")

    found = jobs.upload_price_check(spark, scratch)
    assert {r["sheet_row"]: r["SaleId"] for r in found.collect()} == {0: None, 1: "3", 2: "3", 3: "5", 4: "5", 5: None}
    # Copies, days and prices in force are all found where the lines were dealt first.
    dealt_again = re.findall(r"Exchange hashpartitioning\((.*?)\), ENSURE_REQUIREMENTS", _plan(found))
    assert dealt_again and not any("day#" in keys for keys in dealt_again)
    # A hash stands for the texts that no price depends on, so they stay where they are.
    assert not any("Description" in keys for keys in re.findall(r"Aggregate\(keys=\[(.*)", _plan(found)))


def test_lines_of_product_days_are_the_same_lines(spark, documents):
    # Invented lines, each twice: values in each other's column, and odd prices, times and products.
    rows = [
        ("1", "a", "cup", 2, "2024-01-05 10:00:00", 1.5, "France", None), ("1", "a", "cup", 2, "2024-01-05 10:00:00", 1.5, None, "France"),
        ("1", "a", None, 2, "05/01/2024 10:00", 1.5, "7", "FRANCE "), ("1", "a", "", 2, "05/01/2024 10:00", 1.5, "7", "FRANCE "),
        ("1", "a", "cup", None, "2024-01-05 10:00:00", float("nan"), "7", "France"), ("1", "a", "cup", 0, "2024-01-05 10:00:00", None, "7", "France"),
        ("1", None, "cup", 2, "2024-01-05 10:00:00", 1.5, "7", "France"), ("1", "a", "cup", 2, "soon", 0.0, "7", "France"), (None,) * 8,
    ]
    odd = documents.unionByName(spark.createDataFrame([(f"{i:02}", *row) for i, row in enumerate(rows * 2)], DOCUMENT_SCHEMA))
    usual, by_day = history.checked_lines(odd), history.checked_lines(odd, product_days=True)
    assert by_day.columns == [*usual.columns, "day"]
    found = sorted(map(str, by_day.drop("day").collect()))
    assert found == sorted(map(str, usual.collect())) and len(found) == 12


def test_events_are_carried_only_into_days_that_ask(spark):
    # Invented prices of three days; rows ask on the last of them, on a later day and before the first.
    events = spark.createDataFrame([("a", 1, 86_400), ("a", 2, 2 * 86_400), ("a", 3, 3 * 86_400 + 50), (None, 4, 5)], "key string, price int, s long")
    asked = spark.createDataFrame([(1, "a", 3 * 86_400), (2, "a", 3 * 86_400 + 50), (3, "a", 9 * 86_400), (4, "a", 0), (5, None, 9), (6, "b", 9), (7, "a", None)], "n int, key string, s long")
    time = F.timestamp_seconds("s").alias("time")
    found = latest_before(asked.select("n", "key", time), events.select("key", "price", time), "key", ["price"])
    assert {r["n"]: r["found"] and r["found"]["price"] for r in found.collect()} == {1: 2, 2: 3, 3: 3, 4: None, 5: None, 6: None, 7: None}
    # Only the days that ask are dealt back to their rows.
    assert re.search(r"Filter \(.*awaited", _plan(found))


def test_price_gaps_deal_lines_once(spark, scratch):
    # Invented sales in two countries: France keeps its price over days without sales, with a copy and a changed day in between.
    sales = [("France", "01", 1.0), ("France", "04", 1.0), ("France", "05", 2.0), ("France", "05", 2.0), ("France", "06", 1.0), ("France", "09", 1.0)]
    sales += [("Spain", "03", 3.0), ("Spain", "08", 1.0), ("Spain", "20", 5.0), (None, "04", 9.0)]
    lines = [(str(n), "1", "a", "cup", 1, f"2024-01-{day} 10:00:00", price, "7", country) for n, (country, day, price) in enumerate(sales)]
    spark.createDataFrame(lines, DOCUMENT_SCHEMA).write.parquet(f"{scratch}/invoice_lines.parquet")

    found = jobs.country_price_gaps(spark, scratch)
    assert [tuple(r) for r in found.collect()] == [("a", "France", "Spain", 5, 2.0)]
    dealt_again = re.findall(r"Exchange hashpartitioning\((.*?)\), ENSURE_REQUIREMENTS", _plan(found))
    assert dealt_again and not any("day#" in keys or "UnitPrice#" in keys for keys in dealt_again)
    # Days on which the price stays as it was start no new period.
    periods = price_gaps.country_prices(history.usable_lines(history.checked_lines(spark.createDataFrame(lines, DOCUMENT_SCHEMA))))
    assert sorted((r["price"], r["start"].day, r["end"].day) for r in periods.where("Country = 'France'").collect()) == [(1.0, 1, 4), (1.0, 6, 9), (2.0, 5, 5)]


def test_first_purchases_need_no_search_for_copies(documents):
    lines = history.usable_lines(history.checked_lines(documents, in_place=True))
    firsts = lines.groupBy("CustomerID", "StockCode").agg(F.min("InvoiceTime").alias("first"))
    assert _plan(firsts).count("Exchange") == 1 and "Exchange hashpartitioning(CustomerID" in _plan(firsts)
    assert sorted(r["CustomerID"] or "" for r in firsts.collect()) == ["", "7"]
    # Where copies matter, they are still dropped.
    assert sorted(r["_id"] for r in lines.collect()) == ["2", "5", "6"]
