"""Round trip: generated sheet rows written as a workbook by hand and decoded back by the decoder."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerframe.sources.xlsx import first_sheet_rows, render_number
from tests.xlsx_builder import HEADER, header_row, workbook

# Made-up cell texts, including white space, accents, quotes and markup characters.
text = st.text(alphabet=st.sampled_from(list("abcXYZ 019-/.'\"&<>éÇ£\t")), min_size=0, max_size=12)
number = st.one_of(st.integers(-10**9, 10**9).map(str), st.floats(-1e6, 1e6, allow_nan=False).map(repr))


def _cell(draw_kind, value):
    return {"shared": ("s", value), "inline": value, "rich": ("rich", [value[:2], value[2:]]), "number": ("n", value),
            "error": ("e", "#VALUE!"), "missing": None}[draw_kind]


@st.composite
def sheets(draw):
    order = draw(st.permutations(HEADER))
    rows = []
    expected = []
    number_of_rows = draw(st.integers(0, 6))
    row_no = 1
    for _ in range(number_of_rows):
        row_no += draw(st.integers(1, 3))
        cells, values = [], {}
        for name in order:
            kind = draw(st.sampled_from(["shared", "inline", "rich", "number", "error", "missing"]))
            value = draw(number) if kind == "number" else draw(text)
            cells.append(_cell(kind, value))
            if kind in ("error", "missing"):
                values[name] = None
            elif kind == "number":
                values[name] = render_number(value)
            else:
                values[name] = value
        ordered = [values[h] for h in HEADER]
        rows.append((row_no, cells))
        if not all(v is None or v == "" for v in ordered):
            expected.append((row_no, ordered))
    return order, rows, expected


@settings(max_examples=60, deadline=None)
@given(sheets())
def test_decoder_round_trip(sheet):
    order, rows, expected = sheet
    content = workbook([header_row(list(order))] + rows)
    assert first_sheet_rows(content) == expected
