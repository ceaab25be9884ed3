"""Time measures at any grouping agree with the monthly queries and with
hand-computed values on the seven-order star."""

import datetime as dt
from decimal import Decimal

import pytest

from salesstar.plans import measures
from salesstar.plans.quality import build_calendar
from salesstar.star import read_star
from tests.conftest import data_dir
from tests.fixtures import seven_order_star


@pytest.fixture(scope="module")
def star(spark):
    return seven_order_star(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_growth_cards_follow_the_date_selection(star):
    assert round(one(measures.evaluate(star, ["yoy_growth_pct"]))["yoy_growth_pct"], 2) == 30.58
    assert round(one(measures.evaluate(star, ["yoy_growth_pct"], filters={"year": [2024]}))["yoy_growth_pct"],
                 2) == -69.42
    assert one(measures.evaluate(star, ["yoy_growth_pct", "total_sales"], filters={"year": [2023]})
               )["yoy_growth_pct"] == 0.0
    apr = one(measures.evaluate(star, ["yoy_growth_pct", "sales_py", "total_sales"],
                                filters={"year": [2024], "month": [4]}))
    assert apr["yoy_growth_pct"] == -100.0 and apr["total_sales"] is None


def test_month_cells(star):
    rows = {(r["year"], r["month"]): r for r in measures.evaluate(
        star, ["total_sales", "sales_pm", "mom_growth_pct", "sales_ytd", "sales_qtd", "sales_running_total"],
        by=["year", "month"]).collect()}
    assert rows[(2023, 3)]["mom_growth_pct"] == -100.0
    assert rows[(2023, 4)]["mom_growth_pct"] == 0.0
    assert rows[(2023, 4)]["sales_qtd"] == Decimal("170.00") and rows[(2023, 4)]["sales_ytd"] == Decimal("570.00")
    assert rows[(2024, 2)]["sales_running_total"] == Decimal("854.00")
    assert rows[(2024, 4)]["sales_qtd"] is None and rows[(2024, 4)]["sales_ytd"] == Decimal("200.00")


def test_year_cells_and_mixed_measures(star):
    rows = {r["year"]: r for r in measures.evaluate(
        star, ["total_sales", "sales_py", "sales_ytd", "total_orders"], by=["year"]).collect()}
    assert rows[2024]["sales_py"] == Decimal("654.00") and rows[2024]["sales_ytd"] == Decimal("200.00")
    assert rows[2023]["total_orders"] == 4 and rows[2024]["total_orders"] == 3


def test_mixed_measures_keep_groups_without_time_values(star):
    rows = {r["year"]: r for r in measures.evaluate(star, ["total_orders", "sales_py"], by=["year"]).collect()}
    assert rows[2023]["total_orders"] == 4 and rows[2023]["sales_py"] is None
    assert rows[2024]["total_orders"] == 3 and rows[2024]["sales_py"] == Decimal("654.00")


def test_total_sales_do_not_depend_on_other_measures(spark):
    star = read_star(spark, data_dir("sf0.001"))
    weekends = {"year": [2025], "is_weekday": [False]}
    for filters in (None, weekends, {"full_date": measures.Between(dt.date(2025, 1, 10), dt.date(2025, 2, 3))}):
        alone = one(measures.evaluate(star, ["total_sales"], filters=filters))["total_sales"]
        both = one(measures.evaluate(star, ["total_sales", "sales_py", "yoy_growth_pct"], filters=filters))
        assert both["total_sales"] == alone
    by_day = measures.evaluate(star, ["total_sales"], by=["full_date"], filters={"year": [2024]})
    days = {r["full_date"]: r["total_sales"] for r in by_day.collect()}
    moved = {day.replace(year=2024) for day in (dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(365))
             if day.weekday() > 4}
    got = one(measures.evaluate(star, ["sales_py"], filters=weekends))["sales_py"]
    assert got == sum(days[d] for d in moved if days.get(d))


def test_part_months_and_the_leap_day(star):
    def sales(measure, first, last):
        chosen = measures.Between(dt.date.fromisoformat(first), dt.date.fromisoformat(last))
        return one(measures.evaluate(star, [measure], filters={"full_date": chosen}))[measure]

    assert sales("total_sales", "2024-01-16", "2024-12-31") == Decimal("100.00")
    assert sales("sales_py", "2024-01-16", "2024-02-29") == Decimal("200.00")
    assert sales("sales_py", "2024-01-16", "2024-02-27") is None
    assert sales("sales_ytd", "2024-02-10", "2024-02-28") == Decimal("100.00")
    assert sales("sales_running_total", "2023-03-05", "2023-04-09") == Decimal("400.00")
    longer = seven_order_star(star.fact.sparkSession)
    longer.date = build_calendar(star.fact.sparkSession, "2023-01-01", "2025-12-31")
    for last, expected in ((dt.date(2025, 2, 28), None), (dt.date(2025, 3, 1), Decimal("100.00"))):
        chosen = {"full_date": measures.Between(dt.date(2025, 2, 10), last)}
        assert one(measures.evaluate(longer, ["sales_py"], filters=chosen))["sales_py"] == expected


def test_product_ranks_follow_the_selection(star):
    asked = ["product_sales_rank", "is_top_product", "total_sales"]
    rows = measures.evaluate(star, asked, by=["category", "product_name"]).collect()
    # Alpha and Beta both sold for 300.
    assert {r["product_name"]: r["product_sales_rank"] for r in rows} == {"Alpha": 1, "Beta": 1, "Gamma": 2, "Delta": 1}
    rows = measures.evaluate(star, asked, by=["product_name"], filters={"product_name": ["Gamma", "Delta"]}).collect()
    assert sorted(r["product_sales_rank"] for r in rows) == [1, 2] and all(r["is_top_product"] == 1 for r in rows)


def test_a_measure_rejects_a_filter_on_its_own_condition(star):
    with pytest.raises(ValueError, match="discount_pct"):
        measures.evaluate(star, ["high_discount_orders"], filters={"discount_pct": [10]})
    with pytest.raises(ValueError, match="ship_days"):
        measures.evaluate(star, ["late_shipment_pct"], by=["ship_days"])
