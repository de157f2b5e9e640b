"""The audit of document filters against applying them one after the other."""

from itertools import permutations

import numpy as np
import pytest

from ledgerframe.llm.filter_audit import audit_filters, bit_counts

LONG = " ".join(f"word{i}" for i in range(210))
TEXTS = [
    LONG, LONG, LONG + " #", LONG + " #", "short", "short", "", None, "SHORT & LOUD", " ".join(["same"] * 300),
    LONG.upper(), LONG.upper() + " 100%", LONG + " é", "a\x1cb " * 200, LONG, "$ " * 199,
]
ROWS = [(i, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(TEXTS)]
LABELS = [(0, 1, 0), (1, 1, 1), (4, 0, 1), (6, 1, None), (8, None, 1), (8, 1, 0), (10, 1, 1), (999, 1, 1)]


def _fails(rows):
    """The filters that each row fails, word by word."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = [w for w in text.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
        fails = "A" * (len(words) < 200) + "B" * (len(set(words)) / max(1, len(words)) < 0.5 and words != [])
        fails += "C" * (sum("A" <= c <= "Z" for c in text) > 0.02 * len(text)) + "D" * any(c in text for c in "#$%&*|")
        found.append(fails + "E" * any(other < doc_id and (t or "") == text for other, t, _ in rows))
    return found


def _expected(rows, labels):
    fails, result = _fails(rows), {}
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    for part in {r[2] or "" for r in rows}:
        shapley, steps = dict.fromkeys("ABCDE", 0), {}
        members = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                lost = [m for m in left if name in m[1]]
                gone = [m for m in members if m not in left and name in m[1]]
                left = [m for m in left if name not in m[1]]
                shapley[name] += len(lost)
                steps["".join(order), step] = (
                    len(left), len(lost), len(gone), sum(m[1] == name for m in members),
                    sum(m[0] in good for m in lost), sum(m[0] in toxic for m in lost),
                )
        result |= {(part, *key): (*value, shapley[key[0][key[1] - 1]]) for key, value in steps.items()}
    return result


def _found(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}


def test_every_order_matches_step_by_step_filtering(spark):
    assert _found(spark, ROWS, LABELS) == _expected(ROWS, LABELS)


def test_empty_tables(spark):
    assert _found(spark, [], LABELS) == {}
    assert {v[4:6] for v in _found(spark, ROWS, []).values()} == {(0, 0)}


def test_repeated_rows_of_the_first_id_are_no_copies(spark):
    found = _found(spark, [(1, LONG, "web"), (1, LONG, "web"), (2, LONG, "web")], [])
    assert found["web", "EABCD", 1][:3] == (2, 1, 0)


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, LONG, "web", 5, "x")], "doc_id long, text string, source string, fails int, digest string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 600


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 1000])
def test_bit_counts(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint64).astype(np.uint32)
    assert bit_counts(words).tolist() == [sum(int(w) >> i & 1 for w in words) for i in range(32)]
