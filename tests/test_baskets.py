"""Frequent itemsets, pairs and rules against brute-force enumeration on small baskets."""

from itertools import combinations

import pytest

from ledgerframe.operators import baskets
from ledgerframe.schema import LINE_SCHEMA
from tests.conftest import assert_same_rows


def _line(inv, code):
    return (inv, code, None, 1, None, 1.0, None, None)


# Invented invoices: repeats, a cancellation and an adjustment (both excluded),
# a null code, a null invoice and an invoice with no codes at all.
BASKETS = {
    "1": ["a", "b", "c"], "2": ["a", "b"], "3": ["a", "b", "c", "d"], "4": ["b", "c"], "5": ["a", "c"],
    "6": ["a", "b", "c"], "7": ["d"], "8": ["a", "b", "b", None], "9": [None], "C10": ["a", "b", "c", "d"],
    "A11": ["a", "d"], None: ["a", "b"],
}


@pytest.fixture()
def lines(spark):
    rows = [_line(inv, code) for inv, codes in BASKETS.items() for code in codes]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _brute_force(min_support):
    sales = {k: {c for c in v if c is not None} for k, v in BASKETS.items() if k and k[0] not in "CA"}
    n = len(sales)
    items = sorted(set().union(*sales.values()))
    found = {}
    for size in range(1, len(items) + 1):
        for combo in combinations(items, size):
            count = sum(1 for b in sales.values() if set(combo) <= b)
            if count and count / n >= min_support:
                found[combo] = count
    return found, n


@pytest.mark.parametrize("min_support", [0.2, 0.3, 0.5])
def test_frequent_itemsets(lines, min_support):
    found, n = _brute_force(min_support)
    got = [(tuple(r["items"]), r["invoices"], r["support"]) for r in baskets.frequent_itemsets(lines, min_support).collect()]
    assert_same_rows(got, [(k, v, v / n) for k, v in found.items()])


def test_support_exactly_on_threshold_is_kept(lines):
    found, n = _brute_force(0.3)
    threshold = min(v for v in found.values()) / n
    got = baskets.frequent_itemsets(lines, threshold).count()
    assert got == len(_brute_force(threshold)[0])


def test_product_pairs(lines):
    found, n = _brute_force(0.3)
    expected = [(k[0], k[1], v, v / n) for k, v in found.items() if len(k) == 2]
    got = [tuple(r) for r in baskets.product_pairs(lines, 0.3).collect()]
    assert_same_rows(got, expected)


def test_association_rules(lines):
    found, n = _brute_force(0.2)
    expected = []
    for itemset, count in found.items():
        if len(itemset) < 2:
            continue
        for c in itemset:
            ante = tuple(x for x in itemset if x != c)
            conf = count / found[ante]
            if conf >= 0.5:
                expected.append((ante, c, conf, conf / (found[(c,)] / n), count / n))
    got = [(tuple(r["antecedent"]), r["consequent"], r["confidence"], r["lift"], r["support"])
           for r in baskets.association_rules(lines, 0.2, 0.5).collect()]
    assert_same_rows(got, expected)


def test_pairs_agree_with_the_mined_sets(lines):
    pairs = sorted(tuple(r) for r in baskets.product_pairs(lines, 0.2).collect())
    mined = [r for r in baskets.frequent_itemsets(lines, 0.2).collect() if len(r["items"]) == 2]
    assert pairs and pairs == sorted((*r["items"], r["invoices"], r["support"]) for r in mined)


@pytest.fixture()
def many_baskets(spark):
    """Invented invoices of four codes each, read in many small blocks."""
    rows = [(i, f"p{(i * step + i // 7) % 9}") for i in range(700) for step in (1, 2, 3, 5)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    yield spark.createDataFrame([_line(str(i), code) for i, code in rows], LINE_SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def _counted(rows):
    held = {}
    for r in rows:
        held.setdefault(r["InvoiceNo"], set()).add(r["StockCode"])
    codes = sorted(set().union(*held.values()))
    sets = [s for size in range(1, 5) for s in combinations(codes, size)]
    return {s: n for s in sets if (n := sum(set(s) <= b for b in held.values())) / len(held) >= 0.02}, len(held)


def test_itemsets_add_up_over_blocks(many_baskets):
    found, n = _counted(many_baskets.collect())
    got = [(tuple(r["items"]), r["invoices"], r["support"]) for r in baskets.frequent_itemsets(many_baskets, num_partitions=3).collect()]
    assert max(map(len, found)) >= 3
    assert_same_rows(got, [(k, v, v / n) for k, v in found.items()])


def test_rules_add_up_over_blocks(many_baskets):
    found, n = _counted(many_baskets.collect())
    expected = []
    for s, count in found.items():
        for c in s if len(s) > 1 else ():
            rest = tuple(x for x in s if x != c)
            if count / found[rest] >= 0.5:
                expected.append((rest, c, count / found[rest], count / found[rest] / (found[(c,)] / n), count / n))
    assert expected
    assert_same_rows([(tuple(r[0]), *r[1:]) for r in baskets.association_rules(many_baskets).collect()], expected)
