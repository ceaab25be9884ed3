"""Small stars built in the tests.

The seven-order star covers ties, month gaps, a leap day, zero sales,
a 100 % discount and each risk flag.  All names and values are made up for
the tests.
"""

import datetime as dt
from decimal import Decimal

from salesstar.plans.quality import build_calendar
from salesstar.sources.schemas import schema_of
from salesstar.star import Star

PRODUCTS = [(1, "Alpha", "Tools", Decimal("100.00")), (2, "Beta", "Tools", Decimal("50.00")),
            (3, "Gamma", "Tools", Decimal("25.00")), (4, "Delta", "Games", Decimal("200.00")),
            (5, "Unsold", "Games", Decimal("10.00"))]

CUSTOMERS = [(1, "Sam Lee", "Consumer", "North", "Avon"), (2, "Sam Lee", "Corporate", "South", "Avon"),
             (3, "Kim Roy", "Consumer", "South", "Bray")]

# order, order date, ship days, product, customer, mode, quantity, discount %, cost
ORDERS = [
    (1, dt.date(2023, 1, 15), 1, 1, 1, "Standard", 2, 0, "120"),
    (2, dt.date(2023, 2, 28), 2, 2, 2, "Standard", 5, 20, "210"),
    (3, dt.date(2023, 4, 10), 6, 4, 3, "Express", 1, 15, "180"),
    (4, dt.date(2023, 12, 30), 7, 3, 1, "Standard", 4, 16, "60"),
    (5, dt.date(2024, 1, 15), 5, 1, 2, "Express", 1, 0, "70"),
    (6, dt.date(2024, 2, 29), 3, 2, 3, "Express", 2, 0, "100"),
    (7, dt.date(2024, 2, 29), 4, 4, 1, "Express", 1, 100, "110"),
]


def key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def fact_row(order, day, ship_days, product, customer, mode, qty, pct, cost):
    price = PRODUCTS[product - 1][3]
    discount = (price * pct / 100).quantize(Decimal("0.01"))
    sales = (price - discount) * qty
    cost = Decimal(cost)
    return (order, key(day), key(day + dt.timedelta(days=ship_days)), product, customer, mode, "COD", qty,
            price, pct, discount, sales, cost, sales - cost, ship_days)


def seven_order_star(spark, extra_fact_rows=()) -> Star:
    fact_rows = [fact_row(*o) for o in ORDERS] + list(extra_fact_rows)
    fact = spark.createDataFrame(fact_rows, schema_of("fact_sales"))
    return Star(fact=fact, date=build_calendar(spark, "2023-01-01", "2024-12-31"),
                product=spark.createDataFrame(PRODUCTS, schema_of("dim_product")),
                customer=spark.createDataFrame(CUSTOMERS, schema_of("dim_customer")),
                ship_mode=spark.createDataFrame([(1, "Express"), (2, "Standard")], schema_of("dim_ship_mode")))
