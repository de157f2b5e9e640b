"""Exact money arithmetic.

Unit prices are doubles in the store.  Summing ``Quantity * UnitPrice`` as
doubles makes the last digits depend on how rows are partitioned, so money is
computed in decimal: the price is taken at 6 decimal places, multiplied by the
quantity exactly, summed exactly, rounded half away from zero where a report
rounds, and only then reported as a double.  Money of 10^32 and more has no
exact decimal: such prices, amounts and totals are null and stop no report.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Wide enough for any price that a store holds by mistake; the exact products and sums keep 6 decimal places.
PRICE_TYPE = DecimalType(38, 6)
QUANTITY_TYPE = DecimalType(20, 0)


def price6(price: str | Column = "UnitPrice") -> Column:
    """The unit price at 6 decimal places (decimal(38,6)); null stays null."""
    c = F.col(price) if isinstance(price, str) else price
    return c.try_cast(PRICE_TYPE)


def line_amount(quantity: str | Column = "Quantity", price: str | Column = "UnitPrice") -> Column:
    """Exact ``Quantity x UnitPrice`` as decimal(38,6); null when a factor is null or the product is too large."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.try_multiply(q.cast(QUANTITY_TYPE), price6(price))


def money_double(amount: Column) -> Column:
    """Report an exact decimal amount as a double."""
    return amount.cast(DoubleType())


def rounded_money(amount: Column, places: int = 4) -> Column:
    """Round an exact amount half away from zero, then report it as a double."""
    return F.round(amount, places).cast(DoubleType())
