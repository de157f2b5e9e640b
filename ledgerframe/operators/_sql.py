"""Shared pieces of the reference SQL used in tests (DuckDB dialect)."""

# Lines with the price at 6 decimal places and the exact line amount.
PRICED_LINES_CTE = (
    "WITH priced AS (SELECT *, CAST(UnitPrice AS DECIMAL(18,6)) AS Price, "
    "Quantity * CAST(UnitPrice AS DECIMAL(18,6)) AS Amount FROM invoice_lines) "
)
