"""Matching catalogues, purchase sequences and rolling activity against plain computations."""

import datetime as dt
import random
from collections import defaultdict
from itertools import permutations

import pytest

from ledgerframe.operators import activity, catalogues
from ledgerframe.operators.sequences import purchase_sequences, usual_sequences

CODES = "StockCode string, Description string"
SALES = "CustomerID string, StockCode string, InvoiceTime timestamp, Quantity bigint, UnitPrice double"


def near(a, b):
    """Equal, or one edit apart, by trying all edits."""
    shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
    changed = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a == b or (min(len(a), len(b)) >= 4 and (changed or b in shorter or a in {b[:i] + b[i + 1 :] for i in range(len(b))}))


def expected_matches(shop, stock):
    def words(text):
        return (text or "").lower().split()

    return {
        (a, b, x, y, sorted(words(x)) == sorted(words(y)))
        for a, x in shop for b, y in stock
        if words(x) and len(words(x)) == len(words(y)) and any(all(map(near, words(x), p)) for p in permutations(words(y)))
    }


def test_descriptions_match_despite_misspellings(spark):
    random.seed(3)
    spellings = ["heart", "hart", "heat", "hearts", "earth", "red", "rad", "mug", "mugs", "mugz", "Café", "CAFES", "bébé", "été"]
    shop = [(f"s{i}", random.choice([" ", " ", "  "]).join(random.choices(spellings, k=random.randint(1, 4)))) for i in range(80)]
    stock = [(f"w{i}", " ".join(random.choices(spellings, k=random.randint(1, 4)))) for i in range(80)]
    shop += [("none", None), ("blank", " \t "), ("same", stock[0][1]), ("twin", stock[0][1])]
    found = catalogues.matching_descriptions(spark.createDataFrame(shop, CODES), spark.createDataFrame(stock + [("void", "")], CODES))
    assert {tuple(r) for r in found.collect()} == expected_matches(shop, stock)
    assert found.count() == len(expected_matches(shop, stock))


def made_sales(seed, customers, codes):
    random.seed(seed)
    start = dt.datetime(2024, 1, 1)
    return [
        (f"c{c}" if c else None, f"p{random.randrange(codes)}", start + dt.timedelta(hours=random.randrange(40)), random.choice([1, 1, 2, -1]), 1.0)
        for c in range(customers) for _ in range(9)
    ]


@pytest.mark.parametrize(("customers", "codes", "share"), [(36, 6, 0.2), (11, 4, 0.5), (6, 9, 0.4)])
def test_sequences_that_many_customers_follow(spark, customers, codes, share):
    sales = made_sales(customers, customers, codes)
    firsts = defaultdict(dict)
    for customer, code, time, units, _ in sales:
        if customer and units > 0:
            firsts[customer][code] = min(time, firsts[customer].get(code, time))
    expected = {}
    for size in range(2, codes + 1):
        for order in permutations([f"p{i}" for i in range(codes)], size) if size < 6 else []:
            follow = sum(all(a in f and b in f and f[a] < f[b] for a, b in zip(order, order[1:])) for f in firsts.values())
            if follow * 10 >= round(share * 10) * len(firsts):
                expected[order] = (follow, follow / len(firsts))
    found = purchase_sequences(spark.createDataFrame(sales, SALES), share).collect()
    assert {tuple(r[0]): tuple(r[1:]) for r in found if len(r[0]) < 6} == expected and expected
    assert purchase_sequences(spark.createDataFrame([], SALES)).count() == 0


def test_sequences_deal_customers_once(spark):
    # Invented first purchases: "b" and "c" at one time, and "d" by one customer only.
    firsts = [("1", "a", 1), ("1", "c", 2), ("1", "b", 2), ("2", "b", 1), ("2", "a", 5), ("2", "d", 3), ("3", "c", 4)]
    found = usual_sequences(spark.createDataFrame(firsts, "CustomerID string, StockCode string, first int"), 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(CustomerID") == 1 and "SortMergeJoin" not in plan
    assert sorted(r["sequence"] for r in found.collect()) == [[["a"], ["b", "c"]], [["b"], ["a"]], [["c"]]]


def test_activity_from_stored_summaries(spark):
    random.seed(9)
    start = dt.datetime(1969, 11, 20)
    sales = [
        (random.choice([None, *map(str, range(3000))]), "p", start + dt.timedelta(days=random.choice([0, 3, 40, 41, 90, 300]), hours=5), random.choice([1, 3, -2]), random.choice([0.5, 2.0, random.random() * 50]))
        for _ in range(9000)
    ]
    days = activity.summarise_days(spark.createDataFrame(sales, SALES))
    found = activity.activity(activity.summarise_blocks(days), activity.rolling_ranges(days, [1, 7, 91, 364])).collect()
    assert len(found) == 6 * 4
    for day, length, customers, median in found:
        chosen = [s for s in sales if s[3] > 0 and 0 <= (day - s[2].date()).days < length]
        exact, prices = len({s[0] for s in chosen} - {None}), [s[4] for s in chosen]
        assert abs(customers - exact) <= 0.05 * exact and median in prices
        assert sum(p < median for p in prices) <= 0.51 * len(prices) and sum(p <= median for p in prices) >= 0.49 * len(prices)


@pytest.mark.parametrize(("first", "last"), [(0, 0), (5, 4), (-9, 12), (19_000, 19_363), (19_723, 19_723)])
def test_blocks_cover_each_day_once(first, last):
    blocks = list(activity.blocks_of(first, last))
    assert [d for level, i in blocks for d in range(i << level, (i + 1) << level)] == list(range(first, last + 1))
    assert len(blocks) <= 18
