"""Invoice times: only the two exact spellings give a time; the DuckDB spelling of the rule agrees."""

import datetime as dt

import duckdb
import pytest

from ledgerframe.functions.dates import INVOICE_TIME_SQL, invoice_time

CASES = [
    ("2024-01-05 08:30:00", dt.datetime(2024, 1, 5, 8, 30)),
    ("05/01/2024 13:09", dt.datetime(2024, 1, 5, 13, 9)),
    ("29/02/2024 00:00", dt.datetime(2024, 2, 29, 0, 0)),
    ("2023-02-29 10:00:00", None),
    ("2024-13-01 10:00:00", None),
    ("2024-01-05 24:00:00", None),
    ("2024-01-05 08:30:60", None),
    ("31/04/2024 10:00", None),
    (" 2024-01-05 08:30:00", None),
    ("2024-01-05 08:30", None),
    ("2024-01-05T08:30:00", None),
    ("5/1/2024 13:09", None),
    ("45296.5", None),
    ("", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, InvoiceDate string")
    return {r["i"]: r["t"] for r in df.select("i", invoice_time().alias("t")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_invoice_time(parsed, i):
    assert parsed[i] == CASES[i][1], CASES[i][0]


def test_duckdb_spelling_agrees():
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, InvoiceDate VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, text) for i, (text, _) in enumerate(CASES)])
    got = dict(con.execute(f"SELECT i, {INVOICE_TIME_SQL} FROM t").fetchall())
    assert [got[i] for i in range(len(CASES))] == [expected for _, expected in CASES]
