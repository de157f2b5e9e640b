"""Product variants, revenue classes and restated months on small tables made up for the tests."""

from ledgerframe.operators import products
from ledgerframe.schema import DOCUMENT_SCHEMA, LINE_SCHEMA


def lines(spark, rows):
    return spark.createDataFrame([("1", c, "d", q, "2024-01-05 10:00:00", p, None, "Peru") for c, q, p in rows], LINE_SCHEMA)


def test_variants_share_their_base_code(spark):
    rows = [("12345", 1), (" 12345b ", 2), ("12345B", -5), ("00137a", None), ("00137C", 3), ("99999A", 4), ("12345BC", 9), ("123456", 9), ("POSTAGE", 1), (None, 1), ("12345B\n", 9)]
    found = products.product_variants(lines(spark, [(c, q, 1.0) for c, q in rows])).collect()
    assert {tuple(r) for r in found} == {("12345", "", 1), ("12345", "B", -3), ("00137", "A", None), ("00137", "C", 3)}


def test_classes_follow_the_revenue_above(spark):
    rows = [("a", 1, 80.0), ("b", 1, 10.0), ("c", 1, 5.0), ("d", 1, 5.0), ("e", -1, 3.0), ("f", None, 1.0), (None, 1, 900.0), ("a", 0, 1.0)]
    found = products.product_abc_classes(lines(spark, rows)).collect()
    assert {(r.StockCode, r.Revenue, r.Class) for r in found} == {("a", 80.0, "A"), ("b", 10.0, "B"), ("c", 5.0, "B"), ("d", 5.0, "B"), ("e", -3.0, "C"), ("f", None, "C")}
