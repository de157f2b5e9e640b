"""Batch entry points: each reads the tables under ``base_dir`` and returns one query's result.

``base_dir`` is a folder holding the line store as ``invoice_lines.parquet``
(documents with ``_id``), decoded workbook rows as ``sheet_rows.parquet`` and
the landing folder listing as ``workbook_files.parquet`` (Spark's binaryFile
shape).  Every function returns a lazy DataFrame over the whole tables; the
few that must write (stores, imports, exports, streams) write under the
session's shared work folder and return the table they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import (
    activity,
    approx,
    baskets,
    calendar,
    cancellations,
    catalogues,
    countries,
    history,
    invoices,
    models,
    price_gaps,
    prices,
    products,
    quality,
    rankings,
    sequences,
    uploads,
)
from ledgerframe.plans import export, imports, reports, sales_report, store, workbook_imports
from ledgerframe.schema import BINARY_FILE_SCHEMA, SHEET_ROW_SCHEMA
from ledgerframe.session import new_work_dir
from ledgerframe.sources import sheets, workbooks
from ledgerframe.sources.lines import read_documents, read_lines
from ledgerframe.streaming import aggregates as stream_aggregates
from ledgerframe.streaming import dedupe as stream_dedupe
from ledgerframe.streaming import hourly as stream_hourly
from ledgerframe.streaming import sessions as stream_sessions
from ledgerframe.streaming.sources import read_document_stream

DEFAULT_COUNTRY = "France"
DEFAULT_BIN_WIDTH = 5
DEFAULT_K = 10


def lines_path(base_dir: str) -> str:
    """The line store (stored documents) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/invoice_lines.parquet"


def sheet_rows_path(base_dir: str) -> str:
    """The decoded workbook rows under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/sheet_rows.parquet"


def workbook_files_path(base_dir: str) -> str:
    """The landing-folder listing (binary files) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/workbook_files.parquet"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_lines(spark, lines_path(base_dir))


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_documents(spark, lines_path(base_dir))


# -- invoices -----------------------------------------------------------------

def line_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money amount of every line, repeated lines included; null when a factor is null."""
    return invoices.line_amounts(_lines(spark, base_dir))


def invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded sum of line amounts per exact ``InvoiceNo`` (null is one group)."""
    return invoices.invoice_totals(_lines(spark, base_dir))


def invoice_price_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed unit prices over summed quantities per invoice, as the original report computed it."""
    return invoices.invoice_price_ratio(_lines(spark, base_dir))


def invoice_average_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity-weighted average unit price per invoice over its priced lines."""
    return invoices.invoice_average_price(_lines(spark, base_dir))


def invoice_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per invoice: lines, distinct products, units, money total, cancellation flag."""
    return invoices.invoice_summary(_lines(spark, base_dir))


def basket_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many invoices hold each number of distinct products (cancellations included)."""
    return invoices.basket_sizes(_lines(spark, base_dir))


# -- rankings -----------------------------------------------------------------

def product_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net quantity per exact ``StockCode`` (null is one group), returns subtracted."""
    return rankings.product_quantities(_lines(spark, base_dir))


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per exact ``CustomerID`` rounded to 4 places; unknown customers are one group."""
    return rankings.customer_spend(_lines(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product code tied for the largest net quantity."""
    return rankings.top_products(_lines(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers tied for the largest rounded spend; unknown customers compete as one customer."""
    return rankings.top_customers(_lines(spark, base_dir), include_unknown=True)


def top_customers_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known customers tied for the largest rounded spend; lines without a customer are left out."""
    return rankings.top_customers(_lines(spark, base_dir), include_unknown=False)


def top_k_products(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Products ranked by net quantity with rank <= k; ties at the cut kept."""
    return rankings.top_k_products(_lines(spark, base_dir), k)


def top_k_customers(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Known customers ranked by rounded spend with rank <= k; ties at the cut kept."""
    return rankings.top_k_customers(_lines(spark, base_dir), k)


def top_products_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, every product code tied for the largest net quantity there."""
    return rankings.top_products_by_country(_lines(spark, base_dir))


def top_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, the known customers tied for the largest rounded spend there."""
    return rankings.top_customers_by_country(_lines(spark, base_dir))


# -- countries ----------------------------------------------------------------

def country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exact ``Country`` value with its line count; the null country counts 0."""
    return countries.country_counts(_lines(spark, base_dir))


def country_exists(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row: whether any line has exactly this ``Country`` (case-sensitive, untrimmed)."""
    return countries.country_exists(_lines(spark, base_dir), country)


def country_product_lines(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Product code and quantity of every line shipped to ``country``, not aggregated."""
    return countries.country_product_lines(_lines(spark, base_dir), country)


def country_product_distribution(
    spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Per product in one country: units sold, units returned (<= 0) and the net."""
    return countries.country_product_distribution(_lines(spark, base_dir), country)


def country_product_distribution_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold, returned and net units per (Country, StockCode) for every country in one pass."""
    return countries.country_product_distribution_all(_lines(spark, base_dir))


def country_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: unrounded money total, distinct invoices and distinct known customers."""
    return countries.country_spend(_lines(spark, base_dir))


def country_price_histogram(spark: SparkSession, base_dir: str, width: float = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Net quantity per fixed-width unit-price bin, separately for every country."""
    return countries.country_price_histogram(_lines(spark, base_dir), width)


# -- prices -------------------------------------------------------------------

def quantity_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net quantity at each exact unit price (null price is one group)."""
    return prices.quantity_by_price(_lines(spark, base_dir))


def price_histogram(spark: SparkSession, base_dir: str, width: float = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Number of distinct unit prices per bin, as the price chart plotted them."""
    return prices.price_histogram(_lines(spark, base_dir), width)


def price_histogram_weighted(spark: SparkSession, base_dir: str, width: float = DEFAULT_BIN_WIDTH) -> DataFrame:
    """Net quantity sold per price bin; bins over all priced lines conserve their quantity."""
    return prices.price_histogram_weighted(_lines(spark, base_dir), width)


def product_price_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest, highest and number of distinct unit prices per product code."""
    return prices.product_price_ranges(_lines(spark, base_dir))


# -- products -----------------------------------------------------------------

def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded money total and line count per exact product code; returns reduce revenue."""
    return products.product_revenue(_lines(spark, base_dir))


def returns_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold, units returned (<= 0) and ``-Returned / Sold`` per product code."""
    return products.returns_by_product(_lines(spark, base_dir))


def product_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One canonical description per product code and the number of distinct descriptions."""
    return products.product_descriptions(_lines(spark, base_dir))


def product_country_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct countries (exact text) and distinct known customers per product code."""
    return products.product_country_spread(_lines(spark, base_dir))


# -- data quality ---------------------------------------------------------------

def duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every content stored at least twice, with its number of copies."""
    return quality.duplicate_lines(_lines(spark, base_dir))


def invoice_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices whose lines disagree on customer, country or invoice date text."""
    return quality.invoice_conflicts(_lines(spark, base_dir))


def customer_country_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known customers recorded under two or more exact country values."""
    return quality.customer_country_conflicts(_lines(spark, base_dir))


def lines_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: nulls, signs, zero prices, date spellings and repeated rows over all lines."""
    return quality.lines_quality_summary(_lines(spark, base_dir))


# -- calendar -----------------------------------------------------------------

def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per known customer: invoices, lines, units, rounded spend, first/last purchase."""
    return calendar.customer_summary(_lines(spark, base_dir))


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency (days), frequency (sales invoices) and monetary value per known customer."""
    return calendar.customer_rfm(_lines(spark, base_dir))


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money total, units and invoices per calendar month ``yyyy-MM``; untimed rows form a null month."""
    return calendar.monthly_totals(_lines(spark, base_dir))


def daily_country_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money total and line count per calendar day and exact country; untimed rows left out."""
    return calendar.daily_country_totals(_lines(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and distinct invoices by hour of day (0-23)."""
    return calendar.hourly_profile(_lines(spark, base_dir))


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money total and distinct invoices by day of week, 1 = Monday to 7 = Sunday."""
    return calendar.weekday_profile(_lines(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-purchase month who bought again m months later."""
    return calendar.cohort_retention(_lines(spark, base_dir))


def running_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each known customer's cumulative spend, invoice by invoice, ordered by (time, invoice number)."""
    return calendar.running_customer_spend(_lines(spark, base_dir))


# -- sheet rows -----------------------------------------------------------------

def _sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(SHEET_ROW_SCHEMA).parquet(sheet_rows_path(base_dir))


def conform_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded sheet rows typed into the line schema, one output row per input row."""
    return sheets.conform_lines(_sheet_rows(spark, base_dir))


def validate_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict checks per sheet row; failing rows are written to a quarantine table."""
    rows = _sheet_rows(spark, base_dir)
    imports.quarantine(rows).write.mode("overwrite").parquet(new_work_dir(spark, "quarantine"))
    return sheets.validate_sheet_rows(rows)


def import_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict file-by-file import of sheet rows into a new line store, read back."""
    work = new_work_dir(spark, "import_sheet_rows")
    imports.import_sheet_rows(_sheet_rows(spark, base_dir), f"{work}/lines", f"{work}/refused")
    return store.read_store(spark, f"{work}/lines")


def merge_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert typed sheet rows twice into an empty keyed table and read it back."""
    table = store.MergeTable(spark, new_work_dir(spark, "merge_sheet_rows"), sheets.KEY_COLUMNS)
    typed = sheets.conform_lines(_sheet_rows(spark, base_dir))
    table.merge(typed)
    table.merge(typed)
    return table.read()


# -- stored documents and stores ----------------------------------------------------

def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight business columns of every stored line, read with the fixed schema."""
    return read_lines(spark, lines_path(base_dir))


def append_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every line twice to an empty table and read it back."""
    target = new_work_dir(spark, "append_lines")
    lines = _lines(spark, base_dir)
    store.append_lines(lines, target)
    store.append_lines(lines, target)
    return store.read_store(spark, target)


def store_lines_by_country(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Write a country-partitioned table, then read one country's partition back."""
    target = new_work_dir(spark, "lines_by_country")
    store.store_lines_by_country(_lines(spark, base_dir), target)
    return store.read_country(spark, target, country)


def dedupe_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated collection as a new table and read it back."""
    target = new_work_dir(spark, "deduped_lines")
    quality.dedupe_lines(_documents(spark, base_dir)).write.parquet(target)
    return read_documents(spark, target)


def json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net quantity per product exported as JSON lines, read back as text."""
    target = new_work_dir(spark, "json_records")
    export.write_json_records(rankings.product_quantities(_lines(spark, base_dir)), target)
    return export.read_json_records(spark, target)


def report_records(
    spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY, width: float = DEFAULT_BIN_WIDTH
) -> DataFrame:
    """The seven service reports written as JSON lines, one folder each, read back."""
    target = new_work_dir(spark, "reports")
    reports.write_report_records(_lines(spark, base_dir), target, country, width)
    return reports.read_report_records(spark, target)


# -- workbooks ------------------------------------------------------------------

def _workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(BINARY_FILE_SCHEMA).parquet(workbook_files_path(base_dir))


def classify_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: its path and whether its bytes are a spreadsheet workbook."""
    return workbooks.classify_files(_workbook_files(spark, base_dir))


def scan_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded first-sheet rows of every workbook; undecodable archives are listed in a report table."""
    work = new_work_dir(spark, "scan_workbooks")
    decoded = workbook_imports.stage_decoded(_workbook_files(spark, base_dir), f"{work}/decoded")
    workbooks.undecodable_files(decoded).write.mode("overwrite").parquet(f"{work}/undecodable")
    return workbooks.scan_workbooks(decoded)


def import_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import every uploaded workbook into a new line store and read the store back."""
    work = new_work_dir(spark, "import_workbooks")
    workbook_imports.import_workbooks(_workbook_files(spark, base_dir), f"{work}/lines", work)
    return store.read_store(spark, f"{work}/lines")


def import_new_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two ledger runs over the landing folder (the second finds nothing new); committed rows read back."""
    ledger = workbook_imports.WorkbookLedger(spark, new_work_dir(spark, "workbook_ledger"))
    files = _workbook_files(spark, base_dir)
    ledger.run(files)
    ledger.run(files)
    return ledger.imported_rows()


def product_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per variant of the web shop's products that come in several."""
    return products.product_variants(spark.read.parquet(f"{base_dir}/shop_lines.parquet"))


def product_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products sorted into classes A, B and C by their part in revenue."""
    return products.product_abc_classes(_lines(spark, base_dir))


def month_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's money total changed as late and repeated lines were stored."""
    return calendar.month_restatements(_documents(spark, base_dir))


# -- streams ----------------------------------------------------------------------

def _document_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    # The pattern matches this one name, whether it is a file or a folder of part files.
    return read_document_stream(spark, f"{base_dir.rstrip('/')}/invoice_lines.parque[t]")


def stream_invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice money totals kept by a checkpointed stream over the stored lines, read back when caught up."""
    root = new_work_dir(spark, "stream_invoice_totals")
    return stream_aggregates.run_to_end(spark, _document_stream(spark, base_dir), stream_aggregates.INVOICE_TOTALS, root)


def stream_product_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net quantity per product code kept by a checkpointed stream, read back when caught up."""
    root = new_work_dir(spark, "stream_product_quantities")
    return stream_aggregates.run_to_end(
        spark, _document_stream(spark, base_dir), stream_aggregates.PRODUCT_QUANTITIES, root
    )


def stream_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded spend per customer kept exact by a checkpointed stream, read back when caught up."""
    root = new_work_dir(spark, "stream_customer_spend")
    return stream_aggregates.run_to_end(spark, _document_stream(spark, base_dir), stream_aggregates.CUSTOMER_SPEND, root)


def stream_country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country line counts kept by a checkpointed stream, read back when caught up."""
    root = new_work_dir(spark, "stream_country_counts")
    return stream_aggregates.run_to_end(spark, _document_stream(spark, base_dir), stream_aggregates.COUNTRY_COUNTS, root)


def stream_dedupe_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """First copies of every line content emitted by a checkpointed stream, read back when caught up."""
    root = new_work_dir(spark, "stream_dedupe_lines")
    return stream_dedupe.run_to_end(spark, _document_stream(spark, base_dir), root)


def stream_hourly_totals_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly money totals closed after a lateness allowance by a streaming job, read back."""
    root = new_work_dir(spark, "stream_hourly_totals_late")
    return stream_hourly.run_to_end(spark, _document_stream(spark, base_dir), root)


def stream_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web shop visits reported by a checkpointed stream as pauses end them, read back when caught up."""
    # The pattern matches this one name, whether it is a file or a folder of part files.
    events = spark.readStream.schema(stream_sessions.EVENT_SCHEMA).parquet(f"{base_dir.rstrip('/')}/events.parque[t]")
    return stream_sessions.run_to_end(spark, events, new_work_dir(spark, "stream_user_sessions"))


# -- estimates, baskets and models ------------------------------------------------------

def approx_distinct_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct known customers per exact country (0 when none)."""
    return approx.approx_distinct_customers_by_country(_lines(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of unit price over all priced lines (each line once); no rows when none."""
    return approx.approx_price_quantiles(_lines(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``n`` product codes with the most units sold (positive quantities), with their counts."""
    return approx.approx_top_products(_lines(spark, base_dir))


def approx_invoice_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of invoice money totals (one value per invoice with a total)."""
    return approx.approx_invoice_total_quantiles(_lines(spark, base_dir))


def sampled_lines_by_country(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each line independently with probability ``fraction``, within every country."""
    return approx.sample_lines_by_country(_documents(spark, base_dir), fraction, seed)


def product_pairs(spark: SparkSession, base_dir: str, min_support: float = 0.01) -> DataFrame:
    """Pairs of codes on at least ``min_support`` of the sales invoices, ``item_a < item_b``."""
    return baskets.product_pairs(_lines(spark, base_dir), min_support)


def frequent_itemsets(spark: SparkSession, base_dir: str, min_support: float = 0.02) -> DataFrame:
    """Every set of codes held together by at least ``min_support`` of the sales invoices."""
    return baskets.frequent_itemsets(_lines(spark, base_dir), min_support)


def association_rules(
    spark: SparkSession, base_dir: str, min_support: float = 0.02, min_confidence: float = 0.5
) -> DataFrame:
    """Rules A -> c over frequent itemsets, with confidence, lift and support."""
    return baskets.association_rules(_lines(spark, base_dir), min_support, min_confidence)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group known customers into ``k`` segments by recency, frequency and spend (k-means)."""
    return models.customer_segments(_lines(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ``n`` product codes per known customer among codes the customer has not bought."""
    return models.product_recommendations(_lines(spark, base_dir))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units expected per product code and country in each of the next ``horizon_weeks`` weeks."""
    return models.demand_forecast(_lines(spark, base_dir))


# -- further reports ----------------------------------------------------------------

def country_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country names written in more than one way, differing only in case or surrounding white space."""
    return quality.country_variants(_lines(spark, base_dir))


def customer_home_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """One home country per known customer: the exact country value on most of their lines."""
    return quality.customer_home_country(_lines(spark, base_dir))


def customer_churn(spark: SparkSession, base_dir: str, inactive_days: int = 90) -> DataFrame:
    """Known customers whose last purchase lies at least ``inactive_days`` before the newest invoice day."""
    return calendar.customer_churn(_lines(spark, base_dir), inactive_days)


def upload_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between each workbook's newest invoice and its upload; decoded rows are staged once."""
    files = _workbook_files(spark, base_dir)
    decoded = workbook_imports.stage_decoded(files, f"{new_work_dir(spark, 'upload_delays')}/decoded")
    return workbook_imports.upload_delays(files, decoded)


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a product's usual unit price changed, with the old and new price."""
    return prices.price_changes(_lines(spark, base_dir))


def import_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import every uploaded workbook into a new store and report, per file, what happened."""
    work = new_work_dir(spark, "import_summary")
    result = workbook_imports.import_workbooks(_workbook_files(spark, base_dir), f"{work}/lines", work)
    decoded = spark.read.schema(workbooks.DECODED_SCHEMA).parquet(f"{work}/decoded")
    return workbook_imports.import_summary(decoded, result.verdicts)


def cancellation_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cancellation line with the earlier sale it most likely reverses."""
    return cancellations.cancellation_matches(_documents(spark, base_dir))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected spend of each known customer over the next year, tested on the last one."""
    return models.customer_lifetime_value(_lines(spark, base_dir))


def repeated_uploads(spark: SparkSession, base_dir: str, min_share: float = 0.5) -> DataFrame:
    """Pairs of uploaded files that bring the same invoice lines, wholly or partly."""
    return uploads.repeated_uploads(_sheet_rows(spark, base_dir), min_share)


def sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned sales history and a quarantine of unusable lines; read the history back."""
    work = new_work_dir(spark, "sales_history")
    # Whether a line is usable depends on its content, so Spark sorts lines out before it looks for
    # copies: the few unusable ones cost another scan, but no second copy of the whole table.
    checked = history.checked_lines(_documents(spark, base_dir))
    history.unusable_lines(checked).write.parquet(f"{work}/quarantine")
    history.usable_lines(checked).write.parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.usable_lines(history.checked_lines(_documents(spark, base_dir)))


def upload_price_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each price in uploaded sheets beside the price in force for that product at that time."""
    lines = sheets.conform_lines(_sheet_rows(spark, base_dir))
    checked = history.checked_lines(_documents(spark, base_dir), product_days=True)
    return uploads.upload_price_check(lines, history.usable_lines(checked, "day"))


def country_price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that two countries bought at different prices at the same time."""
    checked = history.checked_lines(_documents(spark, base_dir), product_days=True)
    return price_gaps.country_price_gaps(history.usable_lines(checked, "day"))


def purchase_sequences(spark: SparkSession, base_dir: str, min_share: float = 0.2) -> DataFrame:
    """The orders in which at least ``min_share`` of the known customers take up products."""
    # Only each customer's first purchases count, which copies of a line can't change.
    checked = history.checked_lines(_documents(spark, base_dir), in_place=True)
    return sequences.purchase_sequences(history.usable_lines(checked), min_share)


def rolling_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store daily summaries of customers and prices, and answer the ranges of 1 to 364 days that end on each day."""
    work = new_work_dir(spark, "rolling_activity")
    activity.summarise_days(_history(spark, base_dir)).write.parquet(f"{work}/days")
    days = spark.read.parquet(f"{work}/days")
    activity.summarise_blocks(days).write.parquet(f"{work}/blocks")
    return activity.activity(spark.read.parquet(f"{work}/blocks"), activity.rolling_ranges(days, [1, 7, 28, 91, 364]))


def shop_product_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web shop products that are wholesale products, found by their descriptions."""
    shop = products.product_descriptions(spark.read.parquet(f"{base_dir}/shop_lines.parquet"))
    return catalogues.matching_descriptions(shop, products.product_descriptions(_lines(spark, base_dir)))


def uploads_to_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import, clean and report the sales of all uploaded workbooks per month and country."""
    return sales_report.uploads_to_sales_report(_workbook_files(spark, base_dir), new_work_dir(spark, "sales_report"))


def invoice_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one JSON document per invoice, with its lines inside, and read them back."""
    target = new_work_dir(spark, "invoice_documents")
    checked = history.checked_lines(_documents(spark, base_dir), whole_invoices=True)
    invoices.invoice_documents(history.usable_lines(checked, "Description")).write.json(target, compression="gzip")
    return spark.read.schema(invoices.DOCUMENT_SCHEMA).json(target)
