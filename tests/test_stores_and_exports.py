"""Stores and exports: append doubling, country partition pruning, merge idempotence, JSON round trips."""

import json

from pyspark.sql import functions as F

from ledgerframe.operators import rankings
from ledgerframe.plans import export, reports, store
from ledgerframe.schema import LINE_COLUMNS
from tests.conftest import assert_same_rows
from tests.edge_rows import edge_lines


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_append_twice_doubles_every_row(spark, scratch):
    lines = edge_lines(spark)
    store.append_lines(lines, f"{scratch}/t")
    store.append_lines(lines, f"{scratch}/t")
    back = store.read_store(spark, f"{scratch}/t")
    assert_same_rows(_rows(back), _rows(lines.unionAll(lines)))


def test_country_store_reads_only_one_partition(spark, scratch):
    lines = edge_lines(spark)
    store.store_lines_by_country(lines, f"{scratch}/c")
    france = store.read_country(spark, f"{scratch}/c", "France")
    plan = france._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country_key" in plan and "(country_key#" in plan
    assert_same_rows(_rows(france), _rows(lines.where(F.col("Country") == "France").select(*LINE_COLUMNS)))
    # The null country keeps a part of its own and reads back as null.
    everything = store.read_store(spark, f"{scratch}/c")
    assert everything.where(F.col("Country").isNull()).count() == 1


def test_merge_replaces_and_inserts_but_never_deletes(spark, scratch):
    from ledgerframe.schema import SHEET_ROW_SCHEMA
    from ledgerframe.sources.sheets import conform_lines

    def rows(*items):
        return conform_lines(spark.createDataFrame(
            [("f", r, "1", code, "d", q, "t", "1", "c", "X") for r, code, q in items], SHEET_ROW_SCHEMA))

    table = store.MergeTable(spark, f"{scratch}/m", ["source_file", "sheet_row"])
    table.merge(rows((2, "A", "1"), (3, "B", "2")))
    table.merge(rows((3, "B2", "5"), (4, "C", "1")))
    table.merge(rows((3, "B2", "5"), (4, "C", "1")))
    got = {(r["sheet_row"], r["StockCode"], r["Quantity"]) for r in table.read().collect()}
    assert got == {(2, "A", 1), (3, "B2", 5), (4, "C", 1)}


def test_json_records_round_trip(spark, scratch):
    quantities = rankings.product_quantities(edge_lines(spark))
    export.write_json_records(quantities, f"{scratch}/j")
    parsed = [json.loads(r["value"]) for r in export.read_json_records(spark, f"{scratch}/j").collect()]
    assert all(list(p)[:1] in (["StockCode"], ["Quantities"]) for p in parsed)
    assert sorted(parsed, key=str) == sorted(({k: v for k, v in r.asDict().items() if v is not None} for r in quantities.collect()), key=str)


def test_report_records_hold_every_report_row(spark, scratch):
    lines = edge_lines(spark)
    reports.write_report_records(lines, f"{scratch}/r", "France", 5)
    records = reports.read_report_records(spark, f"{scratch}/r").collect()
    by_report = {}
    for r in records:
        by_report.setdefault(r["report"], []).append(json.loads(r["record"]))
    expected = reports.service_reports(lines, "France", 5)
    assert set(by_report) == set(reports.REPORT_NAMES)
    for name, df in expected.items():
        want = [{k: v for k, v in row.asDict().items() if v is not None} for row in df.collect()]
        assert sorted(by_report[name], key=str) == sorted(want, key=str), name
        for rec in by_report[name]:
            assert list(rec) == [c for c in df.columns if c in rec]


def test_merge_table_compaction_keeps_the_view_and_prunes_history(spark, scratch):
    from ledgerframe.schema import SHEET_ROW_SCHEMA
    from ledgerframe.sources.sheets import conform_lines

    def rows(*items):
        return conform_lines(spark.createDataFrame(
            [("f", r, "1", code, "d", "1", "t", "1", "c", "X") for r, code in items], SHEET_ROW_SCHEMA))

    table = store.MergeTable(spark, f"{scratch}/m", ["source_file", "sheet_row"])
    table.merge(rows((2, "A"), (3, "B")))
    table.merge(rows((3, "B2")))
    before = sorted(map(tuple, table.read().collect()))
    table.compact()
    assert sorted(map(tuple, table.read().collect())) == before
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(commit" in plan
    table.merge(rows((4, "C"), (2, "A2")))
    got = {(r["sheet_row"], r["StockCode"]) for r in table.read().collect()}
    assert got == {(2, "A2"), (3, "B2"), (4, "C")}
