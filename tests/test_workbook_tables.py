"""The workbook jobs over the landing-folder tables, against a plain-Python reading of the same files."""

import re

import pytest

from ledgerframe import jobs
from ledgerframe.sources.xlsx import WorkbookError, first_sheet_rows

WHOLE = re.compile(r"^[+-]?\d+(\.0*)?$")
DECIMAL = re.compile(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$")


def _strip(text):
    return re.sub(r"^\s+|\s+$", "", text)


def _expected_import(files):
    """Rows a strict import must produce, worked out file by file without Spark."""
    out = []
    for path, content in files:
        content = bytes(content)
        if not content or not (content.startswith(b"PK\x03\x04") and b"xl/workbook.xml" in content):
            continue
        try:
            rows = first_sheet_rows(content)
        except WorkbookError:
            continue
        typed, ok = [], True
        for _, cells in rows:
            inv, code, desc, qty, date, price, cust, country = cells
            q = None if qty is None else _strip(qty)
            if not q or not WHOLE.match(q):
                ok = False
                break
            p = None if price is None else _strip(price)
            if p and p.lower() != "nan" and not DECIMAL.match(p):
                ok = False
                break
            price_value = float(p) if p and DECIMAL.match(p) else None
            text = [None if v == "" else v for v in (inv, code, desc, date, cust, country)]
            typed.append((text[0], text[1], text[2], int(q.split(".")[0]), text[3], price_value, text[4], text[5]))
        if ok:
            out.extend(typed)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_import_workbooks_matches_plain_reading(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    files = [(r["path"], r["content"]) for r in spark.read.parquet(f"{base}/workbook_files.parquet").collect()]
    expected = sorted(_expected_import(files), key=str)
    got = sorted((tuple(r) for r in jobs.import_workbooks(spark, base).collect()), key=str)
    assert got == expected
    again = sorted((tuple(r) for r in jobs.import_new_workbooks(spark, base).collect()), key=str)
    assert again == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scan_workbooks_matches_plain_reading(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = []
    for r in spark.read.parquet(f"{base}/workbook_files.parquet").collect():
        content = bytes(r["content"])
        if content.startswith(b"PK\x03\x04") and b"xl/workbook.xml" in content:
            try:
                expected += [(r["path"], n, *cells) for n, cells in first_sheet_rows(content)]
            except WorkbookError:
                pass
    got = [tuple(x) for x in jobs.scan_workbooks(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_classify_files_matches_byte_check(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = {
        r["path"]: bytes(r["content"]).startswith(b"PK\x03\x04") and b"xl/workbook.xml" in bytes(r["content"])
        for r in spark.read.parquet(f"{base}/workbook_files.parquet").collect()
    }
    got = {r["path"]: r["is_workbook"] for r in jobs.classify_files(spark, base).collect()}
    assert got == expected
