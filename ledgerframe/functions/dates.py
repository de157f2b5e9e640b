"""Invoice times.

``InvoiceDate`` is stored as text in two spellings: ``yyyy-MM-dd HH:mm:ss``
and ``dd/MM/yyyy HH:mm``.  Only text that reads exactly one of those gives a
time; anything else (other spellings, impossible dates, null) gives none.
Times are wall-clock values without a zone; reports cast them to timestamps only
where they return them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted spellings of InvoiceDate, as anchored regular expressions.
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
DAYFIRST_DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(c: str | Column = "InvoiceDate") -> Column:
    """True when the text has the shape ``yyyy-MM-dd HH:mm:ss``."""
    return F.coalesce(_col(c).rlike(ISO_DATE_PATTERN), F.lit(False))


def is_dayfirst_date(c: str | Column = "InvoiceDate") -> Column:
    """True when the text has the shape ``dd/MM/yyyy HH:mm``."""
    return F.coalesce(_col(c).rlike(DAYFIRST_DATE_PATTERN), F.lit(False))


def invoice_time(c: str | Column = "InvoiceDate") -> Column:
    """The invoice time as a timestamp without zone, or null when the text is not an accepted spelling.

    One anchored pattern checks the shape; the text (rearranged into ISO
    order for the day-first spelling) is then cast, which yields null for
    impossible dates and times such as 2023-02-30 or 24:00.
    """
    t = _col(c)
    dayfirst_as_iso = F.concat(
        F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2),
        F.lit(" "), F.substring(t, 12, 5), F.lit(":00"),
    )
    return F.when(is_iso_date(t), t.try_cast("timestamp_ntz")).when(
        is_dayfirst_date(t), dayfirst_as_iso.try_cast("timestamp_ntz")
    )


# DuckDB spelling of invoice_time, used by the reference SQL of time-based reports.
INVOICE_TIME_SQL = (
    "CASE WHEN regexp_matches(InvoiceDate, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') "
    "THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_matches(InvoiceDate, '^\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}$') "
    "THEN try_strptime(InvoiceDate, '%d/%m/%Y %H:%M') END"
)
