"""Decoding of the first sheet of one spreadsheet workbook (Office Open XML, ECMA-376).

This is the per-file step of :mod:`ledgerframe.sources.workbooks`; Spark
runs it inside ``mapInPandas`` so that many files decode in parallel on the
executors.  A workbook is a zip archive.  ``xl/workbook.xml`` lists the
sheets in workbook order and its relationships name the part that holds the
first one (not necessarily ``sheet1.xml``).  Cells are read in a streaming
pass over the sheet XML, so memory holds the shared strings and one row at a
time rather than the whole sheet.

Rendering rules for a cell, all as text:

* shared, inline (also rich-text) and formula strings: the text as is;
* numbers: the shortest form, whole numbers without ``.0`` (``48``, ``6.5``);
* numbers with a date style: ``yyyy-MM-dd HH:mm:ss`` rounded to the second,
  in the workbook's 1900 or 1904 date system;
* booleans: ``TRUE`` / ``FALSE``;
* error cells and cells without a value: null.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal
from xml.etree.ElementTree import XMLParser, iterparse

# Built-in number formats that display dates or times (ECMA-376 Part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

REQUIRED_HEADERS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

_EPOCH_1900 = _dt.datetime(1899, 12, 30)
_EPOCH_1904 = _dt.datetime(1904, 1, 1)
_CELL_REF = re.compile(r"^([A-Za-z]+)(\d+)$")


class WorkbookError(Exception):
    """The file is not a readable workbook, or its first sheet lacks the expected header."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(elem, name: str):
    """An attribute by local name, whatever its namespace."""
    for key, value in elem.attrib.items():
        if _local(key) == name:
            return value
    return None


def _parse(data: bytes):
    parser = XMLParser()
    parser.feed(data)
    return parser.close()


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _relationships(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type, resolved target) for one part."""
    folder, name = posixpath.split(part)
    rels_name = posixpath.join(folder, "_rels", name + ".rels")
    if rels_name not in zf.namelist():
        return {}
    out = {}
    for rel in _parse(zf.read(rels_name)):
        if _local(rel.tag) != "Relationship":
            continue
        out[rel.get("Id")] = (rel.get("Type", ""), _resolve(folder, rel.get("Target", "")))
    return out


def _string_item_text(si) -> str:
    """Text of a shared or inline string item: plain ``t`` or rich-text runs, phonetic runs skipped."""
    parts = []
    for child in si:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for t in child:
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, part: str | None) -> list[str]:
    if not part or part not in zf.namelist():
        return []
    strings = []
    with zf.open(part) as fh:
        for _, elem in iterparse(fh, events=("end",)):
            if _local(elem.tag) == "si":
                strings.append(_string_item_text(elem))
                elem.clear()
    return strings


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"', "", code)
    code = re.sub(r"\\.", "", code)
    code = re.sub(r"\[[^\]]*\]", "", code)
    return bool(re.search(r"[ymdhs]", code, re.IGNORECASE))


def _date_styles(zf: zipfile.ZipFile, part: str | None) -> set[int]:
    """Indexes of cell formats (``cellXfs``) that display a date or time."""
    if not part or part not in zf.namelist():
        return set()
    root = _parse(zf.read(part))
    custom = {}
    styles = set()
    for child in root:
        if _local(child.tag) == "numFmts":
            for fmt in child:
                custom[int(fmt.get("numFmtId", "-1"))] = fmt.get("formatCode", "")
    for child in root:
        if _local(child.tag) == "cellXfs":
            for i, xf in enumerate(x for x in child if _local(x.tag) == "xf"):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    styles.add(i)
    return styles


def render_number(text: str) -> str:
    """A numeric cell value in shortest form, whole numbers without a trailing ``.0``."""
    value = float(text)
    if value.is_integer():
        return str(int(value))
    return repr(value)


def render_serial_date(text: str, date1904: bool) -> str:
    """A day serial as ``yyyy-MM-dd HH:mm:ss``, rounded to the second."""
    seconds = int((Decimal(text) * 86400).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    if date1904:
        moment = _EPOCH_1904 + _dt.timedelta(seconds=seconds)
    elif seconds < 61 * 86400:
        # Serials before 1900-03-01 count from 1899-12-31 (the 1900 system
        # numbers a 29 February 1900 that never existed).
        moment = _EPOCH_1900 + _dt.timedelta(seconds=seconds + 86400)
    else:
        moment = _EPOCH_1900 + _dt.timedelta(seconds=seconds)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _render_iso_date(text: str) -> str:
    moment = _dt.datetime.fromisoformat(text.replace("Z", ""))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(cell, shared: list[str], date_styles: set[int], date1904: bool):
    kind = cell.get("t", "n")
    value = None
    inline = None
    for child in cell:
        name = _local(child.tag)
        if name == "v":
            value = child.text
        elif name == "is":
            inline = _string_item_text(child)
    if kind == "inlineStr":
        return inline if inline is not None else value
    if kind == "s":
        return shared[int(value)] if value is not None else None
    if kind == "str":
        return value
    if kind == "e":
        return None
    if kind == "b":
        return None if value is None else ("TRUE" if value.strip() in ("1", "true") else "FALSE")
    if value is None or value.strip() == "":
        return None
    if kind == "d":
        return _render_iso_date(value.strip())
    if int(cell.get("s", "0")) in date_styles:
        return render_serial_date(value.strip(), date1904)
    return render_number(value.strip())


def iter_first_sheet(content: bytes, headers: list[str] = REQUIRED_HEADERS, sheet: int = 0):
    """Yield ``(sheet_row, [cell text per header])`` for every data row of the first sheet.

    ``sheet`` picks another sheet by its 0-based position in workbook order.

    Raises :class:`WorkbookError` when the archive or its parts cannot be
    read, or when the header row lacks or repeats one of ``headers``.
    Columns bind by header name; other columns are ignored.  Rows whose bound
    cells are all empty are blank sheet rows and are skipped.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = set(zf.namelist())
        if "xl/workbook.xml" not in names:
            raise WorkbookError("archive has no xl/workbook.xml")
        workbook = _parse(zf.read("xl/workbook.xml"))
        date1904 = False
        sheet_rids = []
        for child in workbook.iter():
            name = _local(child.tag)
            if name == "workbookPr":
                date1904 = (child.get("date1904") or "").lower() in ("1", "true")
            elif name == "sheet":
                sheet_rids.append(_attr(child, "id"))
        if len(sheet_rids) <= sheet:
            raise WorkbookError(f"workbook lists {len(sheet_rids)} sheets, no sheet {sheet}")
        first_sheet_rid = sheet_rids[sheet]
        rels = _relationships(zf, "xl/workbook.xml")
        if first_sheet_rid not in rels:
            raise WorkbookError(f"first sheet relationship {first_sheet_rid} is missing")
        sheet_part = rels[first_sheet_rid][1]
        shared_part = next((t for ty, t in rels.values() if ty.endswith("/sharedStrings")), "xl/sharedStrings.xml")
        styles_part = next((t for ty, t in rels.values() if ty.endswith("/styles")), "xl/styles.xml")
        shared = _shared_strings(zf, shared_part)
        date_styles = _date_styles(zf, styles_part)
        if sheet_part not in names:
            raise WorkbookError(f"first sheet part {sheet_part} is missing")

        binding = None
        row_number = 0
        with zf.open(sheet_part) as fh:
            for _, elem in iterparse(fh, events=("end",)):
                if _local(elem.tag) != "row":
                    continue
                row_number = int(elem.get("r")) if elem.get("r") else row_number + 1
                cells = {}
                col = -1
                for cell in elem:
                    if _local(cell.tag) != "c":
                        continue
                    ref = cell.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col = _column_index(m.group(1)) if m else col + 1
                    cells[col] = _cell_text(cell, shared, date_styles, date1904)
                elem.clear()
                if binding is None:
                    binding = _bind_header(cells, headers)
                    continue
                values = [cells.get(i) for i in binding]
                if all(v is None or v == "" for v in cells.values()):
                    continue
                yield row_number, values
        if binding is None:
            raise WorkbookError("first sheet has no header row")
    except WorkbookError:
        raise
    except SyntaxError as exc:
        raise WorkbookError(f"malformed XML in workbook: {exc}") from exc
    except Exception as exc:  # damaged bytes can fail anywhere in the decoder; the file is refused, not the import
        raise WorkbookError(f"cannot decode workbook: {type(exc).__name__}: {exc}") from exc


def _bind_header(cells: dict[int, str | None], headers: list[str]) -> list[int]:
    positions: dict[str, list[int]] = {}
    for i, text in cells.items():
        if text is not None:
            positions.setdefault(text.strip(), []).append(i)
    binding = []
    for h in headers:
        found = positions.get(h, [])
        if not found:
            raise WorkbookError(f"header lacks column {h}")
        if len(found) > 1:
            raise WorkbookError(f"header repeats column {h}")
        binding.append(found[0])
    return binding


def first_sheet_rows(content: bytes, headers: list[str] = REQUIRED_HEADERS, sheet: int = 0) -> list[tuple[int, list]]:
    """All data rows of the first sheet as a list (see :func:`iter_first_sheet`)."""
    return list(iter_first_sheet(content, headers, sheet))


__all__ = [
    "REQUIRED_HEADERS",
    "WorkbookError",
    "first_sheet_rows",
    "iter_first_sheet",
    "render_number",
    "render_serial_date",
]
