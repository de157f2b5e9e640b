"""Data quality: repeated lines, deduplication, conflicting invoices and customers, a summary row.

Line content means the eight business columns; two nulls in one column are
equal (Spark's grouping already treats them so).  Grouping by the whole
content spreads rows by all eight columns, so no single customer or country
can concentrate the work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerframe.functions.dates import is_dayfirst_date, is_iso_date
from ledgerframe.schema import LINE_COLUMNS


def _by_content(lines: DataFrame, whole_invoices: bool = False, in_place: bool = False) -> GroupedData:
    """Lines grouped by their whole content, copies dealt to one task before any are combined.

    Most contents occur once, so combining them file by file first would only
    hold and sort whole files in memory.  Lines of an invoice travel together,
    which packs them well.  Four parts of each invoice keep a huge one out of a
    single task; with ``whole_invoices`` a later grouping by invoice needs no
    further shuffle.  ``in_place`` leaves it to Spark whether to deal them at all.
    """
    if in_place:
        return lines.groupBy(*LINE_COLUMNS)
    if whole_invoices:
        return lines.repartition("InvoiceNo").groupBy(*LINE_COLUMNS)
    part = F.pmod(F.xxhash64("StockCode"), F.lit(4)).alias("__part")
    return lines.select("*", part).repartition("InvoiceNo", "__part").groupBy(*LINE_COLUMNS, "__part")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Every content stored at least twice, with its number of copies."""
    counted = _by_content(lines).agg(F.count(F.lit(1)).alias("Copies"))
    return counted.where(F.col("Copies") >= 2).drop("__part")


def dedupe_lines(documents: DataFrame, whole_invoices: bool = False, product_days: bool = False, in_place: bool = False) -> DataFrame:
    """One document per distinct content: the earliest inserted (smallest ``_id``).

    ``whole_invoices`` keeps each invoice in one partition, for a caller that groups by invoice next.
    ``product_days`` does so with the lines of a product and day; these come judged, with their ``day`` and ``Reason``.
    ``in_place`` is for a caller that only asks for least or greatest values next: copies can't change
    these, so Spark leaves out the grouping by content, and lines needn't be dealt for it.
    """
    if product_days:
        return _dedupe_product_days(documents)
    return _by_content(documents, whole_invoices, in_place).agg(F.min("_id").alias("_id")).select("_id", *LINE_COLUMNS)


def _dedupe_product_days(judged: DataFrame) -> DataFrame:
    """Judged lines without copies, those of a product and ``day`` in one partition.

    A 64-bit hash stands for the whole content, so of the other columns only
    those that the caller reads are shuffled.  It has to tell apart only lines of
    one product, day, quantity and price.  Filters on the columns grouped by
    apply before the shuffle.
    """
    content = F.xxhash64(*LINE_COLUMNS, *(F.col(c).isNull() for c in LINE_COLUMNS))
    keys = ["StockCode", "day", "Quantity", "UnitPrice", "Reason", "__content"]
    dealt = judged.withColumn("__content", content).repartition("StockCode", "day")
    # Copies share all but their _id, so the least value of another column is the one they share.
    least = [F.min(c).alias(c) for c in judged.columns if c not in keys]
    return dealt.groupBy(*keys).agg(*least).select(*judged.columns)


def _distinct_with_null(c: str):
    """Number of distinct values of ``c`` with null counted as one more value."""
    return (F.countDistinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).cast("bigint")


def _varies(c: str):
    """True when ``c`` takes two or more values in the group, null counting as a value.

    Compares 64-bit hashes: least and greatest numbers are kept in place, where texts would need sorting.
    """
    value = F.xxhash64(F.col(c).isNull(), c)
    return F.min(value) != F.max(value)


def invoice_conflicts(lines: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, country or invoice date text.

    A first pass finds the disagreeing invoices by their least and greatest hashes, which
    combine on the map side into one row per invoice.  Exact distinct counts
    are then taken only over the lines of those invoices, instead of
    expanding every line once per counted column.
    """
    keyed = lines.where(F.col("InvoiceNo").isNotNull())
    flags = keyed.groupBy("InvoiceNo").agg(
        (_varies("CustomerID") | _varies("Country") | _varies("InvoiceDate")).alias("__conflict")
    )
    conflicting = flags.where(F.col("__conflict")).select("InvoiceNo")
    return (
        keyed.join(conflicting, "InvoiceNo", "left_semi")
        .groupBy("InvoiceNo")
        .agg(
            _distinct_with_null("CustomerID").alias("Customers"),
            _distinct_with_null("Country").alias("Countries"),
            _distinct_with_null("InvoiceDate").alias("Dates"),
        )
    )


def customer_country_conflicts(lines: DataFrame) -> DataFrame:
    """Known customers recorded under two or more exact country values."""
    per = (
        lines.where(F.col("CustomerID").isNotNull() & F.col("Country").isNotNull())
        .groupBy("CustomerID")
        .agg(F.countDistinct("Country").alias("Countries"), F.count(F.lit(1)).alias("Lines"))
    )
    return per.where(F.col("Countries") >= 2)


def lines_quality_summary(lines: DataFrame) -> DataFrame:
    """One row: nulls, signs, zero prices, date spellings and repeated rows over all lines.

    Every figure depends on the content only, so the lines are first reduced
    to distinct contents with their copy counts (one shuffle); the summary is then a weighted sum over contents.
    """
    contents = _by_content(lines).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    iso, dayfirst = is_iso_date(), is_dayfirst_date()
    return contents.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
        weighted(F.col("CustomerID").isNull()).alias("null_customer"),
        weighted(F.col("Country").isNull()).alias("null_country"),
        weighted(F.col("Quantity").isNull()).alias("null_quantity"),
        weighted(F.col("UnitPrice").isNull()).alias("null_price"),
        weighted(F.col("Quantity") < 0).alias("negative_quantity"),
        weighted(F.col("UnitPrice") == 0).alias("zero_price"),
        weighted(F.col("UnitPrice") < 0).alias("negative_price"),
        weighted(iso).alias("iso_dates"),
        weighted(dayfirst).alias("dayfirst_dates"),
        weighted(~iso & ~dayfirst).alias("other_dates"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


_CONTENT = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

DUPLICATE_LINES_SQL = (
    f"SELECT {_CONTENT}, COUNT(*) AS Copies FROM invoice_lines GROUP BY ALL HAVING COUNT(*) >= 2"
)

DEDUPE_LINES_SQL = f"SELECT MIN(_id) AS _id, {_CONTENT} FROM invoice_lines GROUP BY ALL"

INVOICE_CONFLICTS_SQL = (
    "SELECT * FROM (SELECT InvoiceNo, "
    "COUNT(DISTINCT CustomerID) + MAX(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS Customers, "
    "COUNT(DISTINCT Country) + MAX(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS Countries, "
    "COUNT(DISTINCT InvoiceDate) + MAX(CASE WHEN InvoiceDate IS NULL THEN 1 ELSE 0 END) AS Dates "
    "FROM invoice_lines WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo) t "
    "WHERE Customers > 1 OR Countries > 1 OR Dates > 1"
)

CUSTOMER_COUNTRY_CONFLICTS_SQL = (
    "SELECT CustomerID, COUNT(DISTINCT Country) AS Countries, COUNT(*) AS Lines FROM invoice_lines "
    "WHERE CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY CustomerID HAVING COUNT(DISTINCT Country) >= 2"
)

_ISO = "regexp_matches(InvoiceDate, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')"
_DAYFIRST = "regexp_matches(InvoiceDate, '^\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}$')"

LINES_QUALITY_SUMMARY_SQL = (
    "SELECT COUNT(*) AS rows, COUNT(*) - COUNT(CustomerID) AS null_customer, "
    "COUNT(*) - COUNT(Country) AS null_country, COUNT(*) - COUNT(Quantity) AS null_quantity, "
    "COUNT(*) - COUNT(UnitPrice) AS null_price, COUNT(*) FILTER (WHERE Quantity < 0) AS negative_quantity, "
    "COUNT(*) FILTER (WHERE UnitPrice = 0) AS zero_price, COUNT(*) FILTER (WHERE UnitPrice < 0) AS negative_price, "
    f"COUNT(*) FILTER (WHERE {_ISO}) AS iso_dates, COUNT(*) FILTER (WHERE {_DAYFIRST}) AS dayfirst_dates, "
    f"COUNT(*) FILTER (WHERE NOT COALESCE({_ISO}, false) AND NOT COALESCE({_DAYFIRST}, false)) AS other_dates, "
    f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {_CONTENT} FROM invoice_lines)) AS repeated_rows "
    "FROM invoice_lines"
)


def country_variants(lines: DataFrame) -> DataFrame:
    """Country names written in more than one way, differing only in case or surrounding white space.

    The key is the lower-cased, trimmed name; each key with two or more exact
    spellings gives one row with the spellings in code-point order and the
    number of lines under all of them.
    """
    named = lines.where(F.col("Country").isNotNull()).select(
        F.lower(F.regexp_replace("Country", r"^\s+|\s+$", "")).alias("country_key"), "Country"
    )
    per = named.groupBy("country_key", "Country").agg(F.count(F.lit(1)).alias("__n"))
    keys = per.groupBy("country_key").agg(
        F.array_sort(F.collect_list("Country")).alias("spellings"),
        F.sum("__n").alias("Lines"),
    )
    return keys.where(F.size("spellings") >= 2)


COUNTRY_VARIANTS_SQL = (
    "WITH per AS (SELECT lower(regexp_replace(Country, '^\\s+|\\s+$', '', 'g')) AS country_key, Country, "
    "COUNT(*) AS n FROM invoice_lines WHERE Country IS NOT NULL GROUP BY 1, 2) "
    "SELECT country_key, list_sort(list(Country)) AS spellings, CAST(SUM(n) AS BIGINT) AS Lines FROM per "
    "GROUP BY country_key HAVING COUNT(*) >= 2"
)


def customer_home_country(lines: DataFrame) -> DataFrame:
    """One home country per known customer: the exact country value on most of their lines.

    Ties go to the smallest country text in code-point order.  ``Countries``
    counts the customer's distinct non-null countries and ``HomeShare`` is the
    fraction of their country-bearing lines under the home country.  Lines
    reduce to one row per (customer, country) first, so the largest account
    is combined on the map side.
    """
    per = (
        lines.where(F.col("CustomerID").isNotNull() & F.col("Country").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    best = F.min(F.struct((-F.col("__n")).alias("neg_lines"), F.col("Country").alias("c")))
    home = per.groupBy("CustomerID").agg(
        best.alias("__best"), F.count(F.lit(1)).alias("Countries"), F.sum("__n").alias("__lines")
    )
    return home.select(
        "CustomerID",
        F.col("__best.c").alias("HomeCountry"),
        "Countries",
        (-F.col("__best.neg_lines") / F.col("__lines")).alias("HomeShare"),
    )


CUSTOMER_HOME_COUNTRY_SQL = (
    "WITH per AS (SELECT CustomerID, Country, COUNT(*) AS n FROM invoice_lines "
    "WHERE CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY n DESC, Country) AS rn, "
    "COUNT(*) OVER (PARTITION BY CustomerID) AS Countries, SUM(n) OVER (PARTITION BY CustomerID) AS total FROM per) "
    "SELECT CustomerID, Country AS HomeCountry, Countries, n / total AS HomeShare FROM r WHERE rn = 1"
)
