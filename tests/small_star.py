"""A small star whose fact rows a test writes out."""

import datetime as dt
from decimal import Decimal as D

from starforge.plans.tables import StarTables

FACT = ("sale_key long, invoice_no string, date_key long, time_key long, product_key long, customer_key long, "
        "quantity decimal(12,3), unit_price decimal(14,4), gross_amount decimal(27,7), is_cancelled int")


def star_of(spark, fact, days=60, products=600, customers=5):
    """A star whose customer key k has the id k - 1, product key k the code pk, and whose days start in January."""
    start = dt.date(2023, 1, 1)
    return StarTables({
        "fact_sales": spark.createDataFrame(fact, FACT),
        "dim_date": spark.createDataFrame([(i + 1, start + dt.timedelta(i)) for i in range(days)], "date_key long, sale_date date"),
        "dim_product": spark.createDataFrame([(i, f"p{i:04d}") for i in range(1, products + 1)], "product_key long, stock_code string"),
        "dim_customer": spark.createDataFrame([(i, i - 1) for i in range(1, customers + 1)], "customer_key long, customer_id long"),
    })


def line(key, day, minute, product, customer, quantity=1, cancelled=0, invoice=None, amount=None, price=1):
    return (key, invoice or f"i{key}", day, minute, product, customer, D(quantity), D(price), None if amount is None else D(amount), cancelled)
