"""Hand-computed results on the seven-order star (see tests/fixtures.py)."""

from decimal import Decimal

import pytest

from salesstar.plans import breakdowns, measures, publish, rankings, reports
from tests.fixtures import ORDERS, fact_row, seven_order_star


@pytest.fixture(scope="module")
def star(spark):
    return seven_order_star(spark)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def test_rank_tie_rules(star):
    gaps = by(rankings.top_products_per_category(star), "product_name")
    assert (gaps["Alpha"]["revenue_rank"], gaps["Beta"]["revenue_rank"], gaps["Gamma"]["revenue_rank"]) == (1, 1, 3)
    dense = by(rankings.product_sales_rank(star), "product_name")
    assert (dense["Alpha"]["sales_rank"], dense["Beta"]["sales_rank"], dense["Gamma"]["sales_rank"]) == (1, 1, 2)
    assert "Unsold" not in dense
    top1 = by(rankings.top_n_sales(star, n=1), "category")
    assert top1["Tools"]["top_n_sales"] == Decimal("600.00")


def test_region_vs_average(star):
    rows = by(breakdowns.region_vs_average(star), "region")
    assert rows["South"]["region_sales"] == Decimal("570.00") and rows["South"]["vs_national_avg_pct"] == 33.49
    assert rows["North"]["vs_national_avg_pct"] == -33.49 and rows["North"]["nat_avg_sales"] == 427.0
    assert rows["North"]["performance_status"] == "Below Average"


def test_segment_rollup_grand_total(star):
    rows = by(breakdowns.segment_rollup(star), "grouping_level", "segment", "region")
    assert len(rows) == 6
    total = rows[(2, None, None)]
    assert (total["orders"], total["unique_customers"]) == (7, 3)
    assert total["profit_margin_pct"] == 0.47 and total["revenue_per_customer"] == 284.67


def test_yearly_pivot_and_shipping(star):
    pivot = by(breakdowns.yearly_category_pivot(star, years=(2023, 2024)), "category")
    assert pivot["Tools"]["sales_2023"] == Decimal("484.00") and pivot["Tools"]["yoy_growth_23_24_pct"] == -58.7
    assert pivot["Games"]["sales_2024"] == Decimal("0.00") and pivot["Games"]["yoy_growth_23_24_pct"] == -100.0
    ship = by(breakdowns.shipping_performance(star), "ship_mode", "ship_speed_bucket")
    fast = ship[("Standard", "Fast  (1-2 days)")]
    assert (fast["order_count"], fast["avg_ship_days"], fast["pct_of_mode"]) == (2, 1, 66.67)


def test_shares(star):
    intensity = by(breakdowns.sales_intensity(star), "region", "category")
    assert round(intensity[("North", "Tools")]["sales_intensity"], 4) == 0.4152
    mix = by(breakdowns.category_mix_by_region(star), "region", "category")
    assert round(mix[("South", "Games")]["category_mix_pct"], 2) == 29.82
    assert round(mix[("South", "Tools")]["category_mix_pct"], 2) == 70.18


def test_core_measures_and_risk_counts(star):
    core = measures.evaluate(star, measures.CORE_MEASURES).collect()[0]
    assert core["total_sales"] == Decimal("854.00") and core["total_profit"] == Decimal("4.00")
    assert (core["total_orders"], core["total_units_sold"], core["total_customers"]) == (7, 16, 3)
    assert core["avg_order_value"] == 122.0 and round(core["profit_margin_pct"], 4) == 0.4684
    assert round(core["avg_discount_pct"], 4) == 21.5714 and core["avg_ship_days"] == 4.0
    risk = reports.risk_kpis(star).collect()[0]
    assert (risk["high_discount_orders"], risk["late_shipments"], risk["loss_orders"]) == (3, 2, 3)
    flags = by(publish.risk_distribution(star), "risk_flag")
    assert {k: v["order_count"] for k, v in flags.items()} == {
        "High Discount Risk": 2, "Loss Order": 1, "Late Shipment Risk": 1, "Normal": 3}


def test_zero_sales_margin_differs_between_views(star):
    risk = by(publish.sales_risk_flags(star), "order_id")
    wide = by(publish.executive_summary(star), "order_id")
    assert risk[7]["profit_margin_pct"] == 0.0 and wide[7]["profit_margin_pct"] is None
    assert risk[4]["risk_flag"] == "Late Shipment Risk" and risk[2]["risk_flag"] == "High Discount Risk"


def test_executive_kpis_and_text(star):
    k = reports.executive_kpis(star, year=2024).collect()[0]
    assert k["total_sales"] == Decimal("200.00") and k["sales_py"] == Decimal("654.00")
    assert round(k["yoy_growth_pct"], 2) == -69.42 and k["growth_negative"] is True
    import datetime as dt
    text = reports.executive_summary_text(star, year=2024, as_of=dt.date(2024, 3, 5)).collect()[0][0]
    assert text == ("As of Mar 2024, total sales stand at ₹200 across 3 orders. "
                    "Profit margin is -40.0%. YoY growth is -69.4%.")


def test_report_header(star):
    assert reports.report_header(star, ["North"]).collect()[0]["title"] == "Regional Analysis: North"
    assert reports.report_header(star, []).collect()[0]["title"] == "Regional Analysis: All Regions"


def test_evaluate_with_filters(star):
    rows = by(measures.evaluate(star, ["total_sales", "total_orders"], by=["category"],
                                filters={"region": ["North"], "year": [2023]}), "category")
    assert rows == {"Tools": {"category": "Tools", "total_sales": Decimal("284.00"), "total_orders": 2}}


def test_city_category_matrix_matches_grouped_sales(spark):
    from salesstar.plans.breakdowns import city_category_matrix
    from salesstar.star import read_star
    from tests.conftest import data_dir
    from pyspark.sql import functions as F
    odd = read_star(spark, data_dir("odd"))
    matrix = city_category_matrix(odd, "North")
    cells = {}
    for r in matrix.collect():
        for cat in matrix.columns[1:]:
            if r[cat] is not None:
                cells[(r["city"], cat)] = r[cat]
    f = odd.fact.alias("f")
    c = odd.customer.where(F.trim("region") == "North").select("customer_key", F.trim("city").alias("city"))
    p = odd.product.select("product_key", F.trim("category").alias("category"))
    brute = (f.join(c, "customer_key").join(p, "product_key", "left")
             .groupBy("city", "category").agg(F.sum("sales_amount").alias("s")))
    expected = {(r["city"], r["category"] or "No category"): r["s"] for r in brute.collect() if r["s"] is not None}
    assert cells == expected


def test_share_measures_in_evaluate(star):
    rows = by(measures.evaluate(star, ["total_sales", "sales_intensity", "category_mix_pct"],
                                by=["region", "category"]), "region", "category")
    assert round(rows[("North", "Tools")]["sales_intensity"], 4) == 0.4152
    assert round(rows[("South", "Games")]["category_mix_pct"], 2) == 29.82
    whole = measures.evaluate(star, ["category_mix_pct"], by=["category"]).collect()
    assert abs(sum(r["category_mix_pct"] for r in whole) - 100) < 1e-9


def test_ship_date_role_filters_by_ship_date(star):
    by_ship = measures.evaluate(star, ["total_sales"], filters={"year": [2024]}, date_role="ship").collect()[0]
    by_order = measures.evaluate(star, ["total_sales"], filters={"year": [2024]}).collect()[0]
    assert by_ship["total_sales"] == Decimal("284.00") and by_order["total_sales"] == Decimal("200.00")


def test_share_denominator_ignores_its_own_slicer(star):
    plain = by(measures.evaluate(star, ["sales_intensity"], by=["region", "category"]), "region", "category")
    north = by(measures.evaluate(star, ["sales_intensity"], by=["region", "category"],
                                 filters={"region": ["North"]}), "region", "category")
    assert {region for region, _ in north} == {"North"}
    assert round(north[("North", "Tools")]["sales_intensity"], 4) == 0.4152
    assert north[("North", "Tools")]["sales_intensity"] == plain[("North", "Tools")]["sales_intensity"]
    mix = by(measures.evaluate(star, ["category_mix_pct"], by=["region", "category"],
                               filters={"category": ["Games"]}), "region", "category")
    assert round(mix[("South", "Games")]["category_mix_pct"], 2) == 29.82


def test_top_n_sales_measure_ignores_name_filter(star):
    overall = {n: one["top_n_sales"] for n in (1, 2, 3)
               for one in measures.evaluate(star, ["top_n_sales"], top_n=n).collect()}
    assert overall == {1: Decimal("600.00"), 2: Decimal("600.00"), 3: Decimal("770.00")}
    named = measures.evaluate(star, ["top_n_sales", "total_sales"], by=["category"],
                              filters={"product_name": ["Gamma"]}, top_n=1).collect()
    assert {r["category"]: (r["top_n_sales"], r["total_sales"]) for r in named} == {
        "Tools": (Decimal("600.00"), Decimal("84.00"))}


def test_previews_join_only_lines_they_can_show(spark):
    made = [fact_row(*o) for o in ORDERS]
    # A first order of an unknown customer, a repeated one, and orders without id.
    unknown, twice, no_id = (0, *made[0][1:4], 99, *made[0][5:]), made[1], (None, *made[2][1:])
    star = seven_order_star(spark, [unknown, twice, no_id])
    ids = lambda df: [row["order_id"] for row in df.collect()]
    assert ids(publish.summary_preview(star, 4)) == [1, 2, 2, 3]
    assert ids(publish.summary_preview(star, 20)) == [1, 2, 2, 3, 4, 5, 6, 7, None]
    assert ids(publish.risk_preview(star, 3)) == [2, 2, 7]
    for preview in (publish.summary_preview, publish.risk_preview):
        assert "LeftSemi" in preview(star)._jdf.queryExecution().optimizedPlan().toString()
