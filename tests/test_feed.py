"""Feed line validation and the feed merge.  All feed lines here are made up for the tests."""

import datetime as dt
from decimal import Decimal

from salesstar.plans import feed
from salesstar.star import Star
from salesstar.streaming.feed_stream import FEED_SCHEMA
from tests.fixtures import seven_order_star

T0 = dt.datetime(2025, 10, 1, 8, 0, 0)
GOOD = ["9001", "20251001", "20251003", "1", "2", "Ground", "Card", "2", "100.00", "10", "10.00",
        "180.00", "120.00", "60.00", "2"]


def line(file_name, line_no, received, **changes):
    values = list(GOOD)
    for name, value in changes.items():
        values[feed.FACT_NAMES.index(name)] = value
    return (*values, file_name, line_no, received)


def test_rejects_name_each_failing_field(spark):
    rows = [
        line("a.csv", 2, T0),
        line("a.csv", 3, T0, order_id=" 9002 ", quantity=" 4 ", unit_price="+99.5"),
        line("a.csv", 4, T0, order_id="", unit_price="1,299.00", quantity="two"),
        line("a.csv", 5, T0, discount_pct="256", ship_days="-1", sales_amount="1e3"),
        line("a.csv", 6, T0, product_key="99999999999999999999", unit_price="N/A", profit="NaN"),
        line("a.csv", 7, T0, ship_mode="x" * 31, payment_method="y" * 21, cost_amount="12.345"),
        line("a.csv", 7, T0, ship_mode="x" * 31, payment_method="y" * 21, cost_amount="12.345"),
        line("a.csv", 8, T0, quantity="-3", order_date_key="99999999", unit_price="12345678.99"),
        line("a.csv", 9, T0, unit_price="123456789.00", customer_key=None),
        line("a.csv", 10, T0, order_date_key="20250229", ship_date_key="+20240229", quantity="32768"),
        line("a.csv", 11, T0, order_date_key="2025101", ship_date_key="-20251003", quantity="-0"),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    got = {(r["line_no"]): r["bad_columns"] for r in feed.feed_schema_rejects(df).collect()}
    assert got == {
        4: ["order_id", "quantity", "unit_price"],
        5: ["discount_pct", "sales_amount", "ship_days"],
        6: ["product_key", "unit_price", "profit"],
        7: ["ship_mode", "payment_method", "cost_amount"],
        8: ["order_date_key", "quantity"],
        9: ["customer_key", "unit_price"],
        10: ["order_date_key", "quantity"],
        11: ["order_date_key", "ship_date_key"],
    }
    valid = {r["order_id"]: r for r in feed.valid_lines(df).collect()}
    assert valid[9002]["quantity"] == 4 and valid[9002]["unit_price"] == Decimal("99.50")


def test_merge_latest_wins_and_is_idempotent(spark):
    star = seven_order_star(spark)
    later = T0 + dt.timedelta(hours=1)
    rows = [
        line("a.csv", 2, T0, order_id="3", sales_amount="1.00"),
        line("b.csv", 2, later, order_id="3", sales_amount="2.00"),
        line("b.csv", 2, later, order_id="3", sales_amount="2.00"),
        line("a.csv", 3, later, order_id="9100", sales_amount="5.00"),
        line("b.csv", 3, later, order_id="9100", sales_amount="6.00"),
        line("b.csv", 4, later, order_id="bad"),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    merged = feed.merge_feed(star, df)
    got = {r["order_id"]: r["sales_amount"] for r in merged.collect()}
    assert got[3] == Decimal("2.00") and got[9100] == Decimal("6.00")
    assert merged.count() == 8
    again = feed.merge_feed(Star(merged, star.date, star.product, star.customer), df)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
