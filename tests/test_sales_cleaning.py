"""Cancellations, repeated uploads, the cleaned history and expected spend on small tables made up for the tests."""

import random
import statistics

from ledgerframe import jobs
from ledgerframe.operators import cancellations, history, uploads
from ledgerframe.schema import DOCUMENT_SCHEMA, SHEET_ROW_SCHEMA


def stored(number, invoice, units, date, price=2.0, customer="c", code="A", country="Peru"):
    return (number, invoice, code, "d", units, date, price, customer, country)


def test_cancellations_find_their_sale(spark):
    rows = [
        stored("01", "1", 5, "2024-01-01 10:00:00"),
        stored("02", "2", 5, "2024-01-01 10:00:00"),
        stored("03", "3", 9, "2024-01-03 10:00:00"),
        stored("04", "4", 5, "2024-01-03 12:00:00", price=float("nan")),
        stored("05", "A5", 5, "2024-01-04 09:00:00"),
        stored("10", "C1", -5, "2024-01-04 10:00:00"),
        stored("11", "C1", -5, "2024-01-04 10:00:00"),
        stored("12", "C2", -5, "2024-01-04 10:00:00", price=float("nan")),
        stored("13", "C3", -7, "2024-01-03 10:00:01"),
        stored("14", "C4", -7, "2024-01-03 10:00:00"),
        stored("15", "C5", -10, "2024-01-04 10:00:00"),
        stored("16", "C6", -1, "soon"),
        stored("17", "C7", -1, "2024-01-04 10:00:00", customer=None),
        stored("18", "C8", 1, "2024-01-04 10:00:00"),
        stored("19", "C9", -6, "03/01/2024 23:00", price=None),
    ]
    found = cancellations.cancellation_matches(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    none = (None, None, None)
    assert {r[0]: tuple(r[2:]) for r in found} == {
        "10": ("01", "1", True), "11": ("01", "1", True), "12": ("04", "4", False), "13": ("03", "3", False),
        "14": none, "15": none, "16": none, "17": none, "19": ("03", "3", False),
    }


def test_cancellations_of_a_busy_account(spark):
    random.seed(4)
    rows, expected = [], {}
    moves = [(random.randrange(300), random.randrange(-9, 10), random.choice([1.0, 2.0])) for _ in range(600)]
    for i, (at, units, price) in enumerate(moves):
        if units:
            day, minute = divmod(at, 100)
            rows.append(stored(f"{i:03}", "C1" if units < 0 else "1", units, f"2024-01-0{day + 1} 10:{minute // 60:02}:{minute % 60:02}", price=price))
    for number, _, _, _, units, date, price, *_ in rows:
        if units < 0:
            sales = [(r[4] == -units and r[6] == price, r[5], -int(r[0])) for r in rows if r[4] >= -units and r[5] < date]
            expected[number] = f"{-max(sales)[2]:03}" if sales else None
    found = cancellations.cancellation_matches(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    assert {r["_id"]: r["SaleId"] for r in found} == expected


def test_uploads_that_share_lines(spark):
    def sheet(file, invoices):
        return [(file, at, i, "A", "", None, "2", "1.5", None, "Peru") for at, i in enumerate(invoices)]

    # Every file holds line "x", which pairs none of them.
    rows = sheet("b", "x12345") + sheet("a", "5x4321") + sheet("part", "x3499") + sheet("other", "x678") + sheet("third", "x12abc")
    found = uploads.repeated_uploads(spark.createDataFrame(rows, SHEET_ROW_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("a", "b", 6, 1.0), ("a", "part", 3, 0.75), ("b", "part", 3, 0.75), ("a", "third", 3, 0.5), ("b", "third", 3, 0.5)}


def test_history_and_quarantine_hold_every_distinct_line(spark):
    rows = [
        stored("01", "1", 2, "2024-01-01 10:00:00", country="PERU"),
        stored("02", "1", 2, "2024-01-01 10:00:00", country="PERU"),
        stored("03", "2", 3, "05/01/2024 10:00", country=" peru "),
        stored("04", "3", 3, "2024-01-05", country=None),
        stored("05", "4", None, "2024-01-01 10:00:00"),
        stored("06", "5", 1, "2024-01-01 10:00:00", price=float("inf")),
        stored("07", "6", 1, "2024-01-01 10:00:00", price=0.1, country=None),
    ]
    checked = history.checked_lines(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    good = history.usable_lines(checked).collect()
    assert {(r["_id"], r["Amount"], r["Country"]) for r in good} == {("01", 4.0, "PERU"), ("03", 6.0, "PERU"), ("07", 0.1, None)}
    bad = {r["_id"]: r["Reason"] for r in history.unusable_lines(checked).collect()}
    assert bad == {"04": "InvoiceDate gives no time", "05": "no Quantity", "06": "UnitPrice is not finite"}


def test_expected_spend_beats_one_amount_for_all(spark, data_root):
    found = jobs.customer_lifetime_value(spark, f"{data_root}/sf0.01").where("TestForecast IS NOT NULL").collect()
    alike = statistics.median(r.TestSpend for r in found)
    assert sum(abs(r.TestForecast - r.TestSpend) for r in found) < sum(abs(alike - r.TestSpend) for r in found)
