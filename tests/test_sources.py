"""Sources: the line collection as JSON documents and as Parquet read the same; the package version."""

from pyspark.sql import functions as F

import ledgerframe
from ledgerframe.plans.store import append_lines, read_store
from ledgerframe.sources.lines import read_documents, read_lines
from tests.conftest import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_json_documents_read_like_parquet(spark, data_root, scratch):
    parquet = read_documents(spark, f"{data_root}/odd/invoice_lines.parquet")
    # Spark's JSON writer leaves null fields out of each document, as a document store does.
    parquet.write.json(f"{scratch}/docs")
    raw = spark.read.text(f"{scratch}/docs")
    assert raw.where(~F.col("value").contains('"CustomerID"')).count() > 0
    from_json = read_lines(spark, f"{scratch}/docs", format="json")
    assert from_json.schema == read_lines(spark, f"{data_root}/odd/invoice_lines.parquet").schema
    assert_same_rows(_rows(from_json), _rows(parquet.drop("_id")))


def test_append_through_another_format(spark, data_root, scratch):
    lines = read_lines(spark, f"{data_root}/sf0.001/invoice_lines.parquet")
    append_lines(lines, f"{scratch}/store", format="json")
    append_lines(lines, f"{scratch}/store", format="json")
    back = read_store(spark, f"{scratch}/store", format="json")
    assert back.count() == 2 * lines.count()
    assert back.exceptAll(lines.unionAll(lines)).count() == 0


def test_version():
    assert ledgerframe.__version__ == "0.1.0"
