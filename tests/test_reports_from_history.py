"""Invoice documents and the report over uploads against plain Python over the same rows."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerframe import jobs
from ledgerframe.plans.sales_report import uploads_to_sales_report
from ledgerframe.schema import BINARY_FILE_SCHEMA


def usual(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def money(rows):
    return float(sum(r["Quantity"] * Decimal(repr(r["UnitPrice"])).quantize(Decimal("0.000001")) for r in rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_invoice_documents_hold_the_sales_history(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    texts = {r["_id"]: r["Description"] for r in spark.read.parquet(f"{base}/invoice_lines.parquet").select("_id", "Description").collect()}
    by_invoice = defaultdict(list)
    for row in sorted(jobs.sales_history(spark, base).collect(), key=lambda r: r["_id"]):
        by_invoice[row["InvoiceNo"]].append(row)
    found = jobs.invoice_documents(spark, base).collect()
    assert {r["InvoiceNo"] for r in found} == by_invoice.keys() and len(found) == len(by_invoice)
    for document in found:
        rows = by_invoice[document["InvoiceNo"]]
        assert [tuple(line) for line in document["Lines"]] == [
            (r["StockCode"], texts[r["_id"]], r["Quantity"], r["UnitPrice"], r["Amount"]) for r in rows
        ]
        assert document["InvoiceTime"] == min(r["InvoiceTime"] for r in rows)
        assert document["CustomerID"] == usual(r["CustomerID"] for r in rows) and document["Country"] == usual(r["Country"] for r in rows)
        assert document["Total"] == pytest.approx(money(rows), abs=1e-9)


def test_report_over_uploads(spark, data_root, scratch):
    base = f"{data_root}/odd"
    files = spark.read.schema(BINARY_FILE_SCHEMA).parquet(f"{base}/workbook_files.parquet")
    again = files.selectExpr("concat(path, '-copy') AS path", "modificationTime", "length", "content")
    report = uploads_to_sales_report(files.union(again), scratch).collect()
    distinct = jobs.import_workbooks(spark, base).distinct().collect()
    groups = defaultdict(list)
    spellings = defaultdict(list)
    for row in distinct:
        spellings[" ".join((row["Country"] or "").lower().split())].append(row["Country"])
    for row in distinct:
        date = row["InvoiceDate"] or ""
        month = date[:7] if date[4:5] == "-" and len(date) == 19 else f"{date[6:10]}-{date[3:5]}" if date[2:3] == "/" and len(date) == 16 else None
        if month and None not in (row["InvoiceNo"], row["StockCode"], row["Quantity"], row["UnitPrice"]):
            groups[month, usual(spellings[" ".join((row["Country"] or "").lower().split())])].append(row)
    expected = {
        key: (len({r["InvoiceNo"] for r in rows if r["InvoiceNo"][0] not in "CA"}), sum(r["Quantity"] for r in rows), pytest.approx(money(rows), abs=1e-6))
        for key, rows in groups.items()
    }
    assert {tuple(r)[:2]: tuple(r)[2:] for r in report} == expected and expected
    assert spark.read.parquet(f"{scratch}/verdicts").where("status = 'refused' AND reason IS NOT NULL").count() > 0
    assert spark.read.parquet(f"{scratch}/quarantine").where("Reason IS NULL").count() == 0
