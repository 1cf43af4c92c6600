"""Retail business rules as Column expressions: cancellations, amounts, customer types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.config import MONEY_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cancellation_flag(invoice_no: Column | str, prefix: str = "C") -> Column:
    """1 when the invoice number starts with the (case-sensitive) prefix, else 0, null too."""
    return F.when(_col(invoice_no).startswith(prefix), F.lit(1)).otherwise(F.lit(0))


def gross_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, exact and signed; null when either side is null."""
    return _col(quantity) * _col(unit_price)


def fill_customer_id(customer_id: Column | str, unknown_id: int = 0) -> Column:
    return F.coalesce(_col(customer_id), F.lit(unknown_id).cast("bigint"))


def customer_type(customer_id: Column | str, unknown_id: int, unknown_label: str, registered_label: str) -> Column:
    return F.when(_col(customer_id) == unknown_id, F.lit(unknown_label)).otherwise(F.lit(registered_label))


def money(c: Column | str, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places and widen to ``decimal(38, scale)``.

    Spark rounds decimals half-up, away from zero, and never goes through binary floats.
    """
    target = MONEY_TYPE if scale == 2 else f"decimal(38,{scale})"
    return F.round(_col(c), scale).cast(target)


def sum_money(c: Column | str, scale: int = 2) -> Column:
    """Exact decimal sum of the non-null values, rounded once at the end; null if none."""
    return money(F.sum(_col(c)), scale)
