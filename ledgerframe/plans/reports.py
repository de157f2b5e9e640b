"""The seven reports of the original sales service, computed in one batch run as JSON records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import countries, invoices, prices, rankings
from ledgerframe.plans.export import write_json_records
from ledgerframe.session import work_root

REPORT_NAMES = [
    "top_products",
    "invoice_totals",
    "top_customers",
    "invoice_price_ratio",
    "country_counts",
    "country_product_distribution",
    "price_histogram",
]


def service_reports(lines: DataFrame, country: str, width: float, invoice_sums: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven reports, by name, for one country and one price-bin width.

    ``invoice_sums`` (from :func:`ledgerframe.operators.invoices.invoice_sums`)
    lets the two per-invoice reports share one aggregate.
    """
    sums = invoices.invoice_sums(lines) if invoice_sums is None else invoice_sums
    return {
        "top_products": rankings.top_products(lines),
        "invoice_totals": invoices.totals_from_sums(sums),
        "top_customers": rankings.top_customers(lines, include_unknown=True),
        "invoice_price_ratio": invoices.ratios_from_sums(sums),
        "country_counts": countries.country_counts(lines),
        "country_product_distribution": countries.country_product_distribution(lines, country),
        "price_histogram": prices.price_histogram(lines, width),
    }


def write_report_records(lines: DataFrame, folder: str, country: str, width: float) -> None:
    """Write each report as JSON lines into its own sub-folder of ``folder``.

    The per-invoice aggregate behind two of the reports is checkpointed once
    (to the session's checkpoint folder), so the lines are scanned for it
    only once and a lost executor recomputes from the checkpoint.
    """
    work_root(lines.sparkSession)
    sums = invoices.invoice_sums(lines).checkpoint()
    for name, report in service_reports(lines, country, width, sums).items():
        write_json_records(report, f"{folder.rstrip('/')}/{name}")


def read_report_records(spark: SparkSession, folder: str) -> DataFrame:
    """All written reports as (report, record) rows."""
    parts = [
        spark.read.text(f"{folder.rstrip('/')}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("record"))
        for name in REPORT_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)
