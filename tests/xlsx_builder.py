"""Builds small spreadsheet workbooks by hand (zip + XML) for the decoder tests.

The XML is written out literally, following the public Office Open XML
layout, so the decoder is tested against files it did not produce itself.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref: str, value) -> str:
    """value: str (inline string), ("s", text) shared, ("n", num, style), ("f", cached), ("e", err), None."""
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    kind = value[0]
    if kind == "n":
        style = f' s="{value[2]}"' if len(value) > 2 else ""
        return f'<c r="{ref}"{style}><v>{value[1]}</v></c>'
    if kind == "f":
        return f'<c r="{ref}" t="str"><f>A1</f><v>{escape(value[1])}</v></c>'
    if kind == "e":
        return f'<c r="{ref}" t="e"><v>{value[1]}</v></c>'
    if kind == "rich":
        runs = "".join(f"<r><t>{escape(p)}</t></r>" for p in value[1])
        return f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>'
    raise ValueError(kind)


def sheet_xml(rows: list[tuple[int, list]], shared: list[str]) -> str:
    out = []
    for number, values in rows:
        cells = []
        for i, v in enumerate(values):
            ref = f"{col_letter(i)}{number}"
            if isinstance(v, tuple) and v[0] == "s":
                if v[1] not in shared:
                    shared.append(v[1])
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(v[1])}</v></c>')
            else:
                cells.append(cell_xml(ref, v))
        out.append(f'<row r="{number}">{"".join(cells)}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


STYLES = (
    f'<?xml version="1.0" encoding="UTF-8"?><styleSheet xmlns="{MAIN}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/></numFmts>'
    '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>'
)


def workbook(rows: list[tuple[int, list]], first_sheet_part: str = "sheet1.xml", date1904: bool = False,
             decoy_rows: list[tuple[int, list]] | None = None) -> bytes:
    """A workbook whose first sheet (in workbook order) holds ``rows``; a decoy second sheet optional."""
    shared: list[str] = []
    first = sheet_xml(rows, shared)
    other_part = "sheet1.xml" if first_sheet_part != "sheet1.xml" else "sheet2.xml"
    decoy = sheet_xml(decoy_rows or [(1, ["nothing"])], shared)
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    wb = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
        '<sheet name="Lines" sheetId="1" r:id="rIdFirst"/><sheet name="Other" sheetId="2" r:id="rIdOther"/>'
        "</sheets></workbook>"
    )
    rels = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">'
        f'<Relationship Id="rIdOther" Type="{REL}/worksheet" Target="worksheets/{other_part}"/>'
        f'<Relationship Id="rIdFirst" Type="{REL}/worksheet" Target="worksheets/{first_sheet_part}"/>'
        f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        f'<Relationship Id="rIdY" Type="{REL}/styles" Target="styles.xml"/></Relationships>'
    )
    sst = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types/>')
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr(f"xl/worksheets/{first_sheet_part}", first)
        z.writestr(f"xl/worksheets/{other_part}", decoy)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/styles.xml", STYLES)
    return buf.getvalue()


def header_row(order: list[str] | None = None) -> tuple[int, list]:
    return (1, [("s", h) for h in (order or HEADER)])
