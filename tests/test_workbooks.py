"""Workbook decoding, screening and strict import, on workbooks assembled by hand."""

import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans.workbook_imports import WorkbookLedger, import_workbooks
from ledgerframe.schema import BINARY_FILE_SCHEMA
from ledgerframe.plans.store import read_store
from ledgerframe.sources.workbooks import classify_files, decode_workbooks, scan_workbooks
from ledgerframe.sources.xlsx import WorkbookError, first_sheet_rows, render_number, render_serial_date
from tests.xlsx_builder import HEADER, header_row, workbook

GOOD_ROWS = [
    header_row(),
    (2, [("s", "1001"), ("s", "A1"), ("s", "Red mug"), ("n", "6"), ("s", "2024-01-05 08:30:00"), ("n", "2.5"), ("n", "501"), ("s", "France")]),
    (3, ["1001", "B2", ("rich", ["Blue ", "plate"]), ("n", "4.0"), "2024-01-05 08:30:00", ("n", "5"), ("n", "501"), "France"]),
    # Row 4 is blank (skipped in the sheet); row 5 has a skipped Description and an error customer.
    (5, [("s", "1002"), ("s", "007"), None, ("n", "3"), ("n", "45296.5", 1), ("f", "2.5"), ("e", "#VALUE!"), ("s", "Spain")]),
]


def files_frame(spark, named_bytes):
    rows = [(f"file:/landing/{name}", None, len(content), bytearray(content)) for name, content in named_bytes]
    import datetime as dt

    rows = [(p, dt.datetime(2024, 1, 1), n, c) for p, _, n, c in rows]
    return spark.createDataFrame(rows, BINARY_FILE_SCHEMA)


def test_decoder_renders_cells():
    rows = first_sheet_rows(workbook(GOOD_ROWS))
    assert rows == [
        (2, ["1001", "A1", "Red mug", "6", "2024-01-05 08:30:00", "2.5", "501", "France"]),
        (3, ["1001", "B2", "Blue plate", "4", "2024-01-05 08:30:00", "5", "501", "France"]),
        (5, ["1002", "007", None, "3", "2024-01-05 12:00:00", "2.5", None, "Spain"]),
    ]


def test_first_sheet_in_workbook_order_not_sheet1():
    rows = first_sheet_rows(workbook(GOOD_ROWS, first_sheet_part="sheet2.xml", decoy_rows=[header_row()]))
    assert len(rows) == 3


def test_columns_bind_by_name_and_extra_columns_are_ignored():
    order = ["Notes"] + list(reversed(HEADER))
    data = (2, ["note"] + list(reversed(["1", "X", "d", ("n", "2"), "t", ("n", "1"), "c", "Peru"])))
    rows = first_sheet_rows(workbook([header_row(order), data]))
    assert rows == [(2, ["1", "X", "d", "2", "t", "1", "c", "Peru"])]


def test_date_systems():
    assert render_serial_date("45296.5", date1904=False) == "2024-01-05 12:00:00"
    assert render_serial_date("43834.5", date1904=True) == "2024-01-05 12:00:00"
    rows = first_sheet_rows(workbook([header_row(), (2, ["1", "X", "d", ("n", "1"), ("n", "43834.5", 2), ("n", "1"), "c", "Peru"])], date1904=True))
    assert rows[0][1][4] == "2024-01-05 12:00:00"


def test_number_rendering():
    assert render_number("48") == "48"
    assert render_number("6.5") == "6.5"
    assert render_number("1000001") == "1000001"
    assert render_number("6.0") == "6"


@pytest.mark.parametrize(
    "header, message",
    [(HEADER[:-1], "lacks column Country"), (HEADER + ["Country"], "repeats column Country")],
)
def test_bad_headers_are_named(header, message):
    with pytest.raises(WorkbookError, match=message):
        first_sheet_rows(workbook([header_row(header)]))


def test_header_only_gives_no_rows():
    assert first_sheet_rows(workbook([header_row()])) == []


def test_truncated_archive_is_an_error():
    content = workbook(GOOD_ROWS)
    with pytest.raises(WorkbookError):
        first_sheet_rows(content[: len(content) // 2])


def _bad_files():
    other_zip = __import__("io").BytesIO()
    with zipfile.ZipFile(other_zip, "w") as z:
        z.writestr("word/document.xml", "<w/>")
    good = workbook(GOOD_ROWS)
    bad_quantity = workbook([header_row(), (2, ["9", "Z", "d", "6.5", "t", ("n", "1"), "c", "Peru"])])
    return [
        ("good.bin", good),
        ("also-good.XLSX", workbook(GOOD_ROWS, first_sheet_part="sheet2.xml")),
        ("text.xlsx", b"InvoiceNo,StockCode\n1,A\n"),
        ("legacy.xlsx", bytes.fromhex("D0CF11E0A1B11AE1") + b"\x00" * 64),
        ("other.xlsx", other_zip.getvalue()),
        ("truncated.xlsx", good[: len(good) - 200]),
        ("fractional.xlsx", bad_quantity),
        ("empty.xlsx", b""),
    ]


def test_classify_files_by_bytes(spark):
    got = {r["path"].rsplit("/", 1)[1]: r["is_workbook"] for r in classify_files(files_frame(spark, _bad_files())).collect()}
    assert got == {
        "good.bin": True, "also-good.XLSX": True, "text.xlsx": False, "legacy.xlsx": False,
        "other.xlsx": False, "truncated.xlsx": True, "fractional.xlsx": True, "empty.xlsx": False,
    }


def test_scan_reports_undecodable_archives(spark):
    decoded = decode_workbooks(files_frame(spark, _bad_files()))
    from ledgerframe.sources.workbooks import undecodable_files

    errors = {r["path"].rsplit("/", 1)[1] for r in undecodable_files(decoded).collect()}
    assert errors == {"truncated.xlsx"}
    rows = scan_workbooks(decoded)
    assert rows.where(F.col("path").endswith("good.bin")).count() == 3
    assert rows.where(F.col("path").endswith("fractional.xlsx")).first()["Quantity"] == "6.5"


def test_import_refuses_bad_files_whole(spark, scratch):
    result = import_workbooks(files_frame(spark, _bad_files()), f"{scratch}/store", f"{scratch}/work")
    verdicts = {r["path"].rsplit("/", 1)[1]: (r["status"], r["reason"]) for r in result.verdicts.collect()}
    assert verdicts["good.bin"] == ("imported", None)
    assert verdicts["also-good.XLSX"] == ("imported", None)
    assert verdicts["empty.xlsx"] == ("skipped", None)
    for name in ("text.xlsx", "legacy.xlsx", "other.xlsx", "truncated.xlsx", "fractional.xlsx"):
        status, reason = verdicts[name]
        assert status == "refused" and reason
    assert "whole number" in verdicts["fractional.xlsx"][1]
    stored = read_store(spark, f"{scratch}/store")
    assert stored.count() == 6
    row = stored.where(F.col("StockCode") == "007").first()
    assert (row["Quantity"], row["UnitPrice"], row["CustomerID"], row["InvoiceDate"]) == (3, 2.5, None, "2024-01-05 12:00:00")


def test_ledger_imports_each_path_once_across_runs(spark, scratch):
    files = _bad_files()
    ledger = WorkbookLedger(spark, f"{scratch}/ledger")
    # The first run sees one good file and two bad ones; later runs see the whole folder.
    ledger.run(files_frame(spark, [files[0], files[2], files[3]]))
    assert ledger.imported_rows().count() == 3
    ledger.run(files_frame(spark, files))
    ledger.run(files_frame(spark, files))
    assert ledger.imported_rows().count() == 6
    refused = {r["path"].rsplit("/", 1)[1] for r in ledger.refused().collect()}
    assert refused == {"text.xlsx", "legacy.xlsx", "other.xlsx", "truncated.xlsx", "fractional.xlsx"}


def test_ledger_hides_rows_of_an_uncommitted_run(spark, scratch):
    ledger = WorkbookLedger(spark, f"{scratch}/ledger")
    good = _bad_files()[:1]
    # Rows written under a run id that never reached the ledger stay invisible.
    from ledgerframe.plans.workbook_imports import accepted_rows, file_verdicts, stage_decoded

    files = files_frame(spark, good)
    decoded = stage_decoded(files, f"{scratch}/stage")
    rows = accepted_rows(decoded, file_verdicts(decoded), keep_path=True)
    rows.write.parquet(f"{ledger.rows_path}/run_id=orphan")
    assert ledger.imported_rows().count() == 0
    ledger.run(files)
    assert ledger.imported_rows().count() == 3


def test_other_sheet_by_position():
    content = workbook([header_row(), (2, ["1", "X", "d", ("n", "1"), "t", ("n", "1"), "c", "Peru"])], decoy_rows=[header_row()])
    assert len(first_sheet_rows(content, sheet=0)) == 1
    assert first_sheet_rows(content, sheet=1) == []
    with pytest.raises(WorkbookError, match="no sheet 2"):
        first_sheet_rows(content, sheet=2)


def test_read_workbooks_from_a_folder(spark, scratch):
    import os

    os.makedirs(f"{scratch}/landing/2024")
    for name, content in _bad_files():
        with open(f"{scratch}/landing/2024/{name}", "wb") as fh:
            fh.write(content)
    from ledgerframe.sources.workbooks import read_workbooks

    rows = read_workbooks(spark, f"{scratch}/landing")
    assert rows.count() == 3 + 3 + 1


def test_import_summary_per_file(spark, scratch):
    from ledgerframe.plans.workbook_imports import import_summary

    result = import_workbooks(files_frame(spark, _bad_files()), f"{scratch}/store", f"{scratch}/work")
    decoded = spark.read.parquet(f"{scratch}/work/decoded")
    got = {r["path"].rsplit("/", 1)[1]: (r["status"], r["Rows"], r["Total"]) for r in import_summary(decoded, result.verdicts).collect()}
    # good.bin: 6 x 2.5 + 4 x 5 + 3 x 2.5 = 42.5
    assert got["good.bin"] == ("imported", 3, 42.5)
    assert got["fractional.xlsx"] == ("refused", 1, None)
    assert got["empty.xlsx"] == ("skipped", 0, None)
    assert got["text.xlsx"] == ("refused", 0, None)


@pytest.mark.parametrize("cell_kind", ["shared", "inline"])
def test_edge_rows_survive_a_workbook_and_lenient_typing(spark, cell_kind):
    from ledgerframe.sources.sheets import conform_lines
    from ledgerframe.sources.workbooks import decode_workbooks, scan_workbooks
    from tests.edge_rows import EDGE_ROWS

    def cell(value, column):
        if value is None:
            return None
        if column in ("Quantity", "UnitPrice"):
            return ("n", repr(value) if isinstance(value, float) else str(value))
        return ("s", value) if cell_kind == "shared" else value

    rows = [header_row()] + [(i + 2, [cell(v, c) for v, c in zip(r, HEADER)]) for i, r in enumerate(EDGE_ROWS)]
    files = files_frame(spark, [("edge.xlsx", workbook(rows))])
    scanned = scan_workbooks(decode_workbooks(files)).withColumnRenamed("path", "source_file")
    typed = conform_lines(scanned).drop("source_file", "sheet_row")
    assert sorted(map(tuple, typed.collect()), key=str) == sorted(EDGE_ROWS, key=str)


def test_ledger_runs_over_a_folder_in_bounded_steps(spark, scratch):
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = [f for f in _bad_files() if f[1]]
    for name, content in files[:4]:
        with open(f"{landing}/{name}", "wb") as fh:
            fh.write(content)
    ledger = WorkbookLedger(spark, f"{scratch}/ledger")
    assert ledger.run_folder(landing, max_files=3) is not None
    assert ledger.run_folder(landing, max_files=3) is None
    # New uploads arrive between runs.
    for name, content in files[4:]:
        with open(f"{landing}/{name}", "wb") as fh:
            fh.write(content)
    ledger.run_folder(landing)
    assert ledger.run_folder(landing) is None
    assert ledger.imported_rows().count() == 6
    assert ledger.ledger().count() == len(files)


def test_sheet_broken_part_way_gives_no_rows(spark):
    import io

    from ledgerframe.sources.workbooks import decode_workbooks, scan_workbooks, undecodable_files

    good = workbook(GOOD_ROWS)
    # Made-up damage for the test: the sheet XML is cut off after its first data row.
    src = zipfile.ZipFile(io.BytesIO(good))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in src.namelist():
            data = src.read(name)
            if name == "xl/worksheets/sheet1.xml":
                data = data[: data.index(b'<row r="3"')] + b"<row"
            z.writestr(name, data)
    decoded = decode_workbooks(files_frame(spark, [("broken.xlsx", out.getvalue()), ("good.xlsx", good)]))
    assert decoded.where(F.col("path").endswith("broken.xlsx") & F.col("sheet_row").isNotNull()).count() >= 1
    rows = scan_workbooks(decoded)
    assert rows.where(F.col("path").endswith("broken.xlsx")).count() == 0
    assert rows.where(F.col("path").endswith("good.xlsx")).count() == 3
    assert [r["path"].rsplit("/", 1)[1] for r in undecodable_files(decoded).collect()] == ["broken.xlsx"]
