"""Column expressions shared by the operators: money, invoice times, cell typing, ranking."""

from ledgerframe.functions.money import line_amount, money_double, price6, rounded_money
from ledgerframe.functions.dates import invoice_time, is_dayfirst_date, is_iso_date

__all__ = [
    "invoice_time",
    "is_dayfirst_date",
    "is_iso_date",
    "line_amount",
    "money_double",
    "price6",
    "rounded_money",
]
