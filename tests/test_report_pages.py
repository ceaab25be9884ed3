"""Report pages for one selection, forecasts, and stars without order lines."""

import datetime as dt

from pyspark.sql import functions as F

from salesstar import jobs
from salesstar.plans import breakdowns, feed, loading, refresh, report_cells
from salesstar.plans.quality import extended_calendar
from salesstar.sources.schemas import schema_of
from salesstar.sources.store import current_fact, read_stored_star, replace_fact, write_star, write_table
from salesstar.star import read_star
from tests.conftest import data_dir
from tests.fixtures import fact_row, seven_order_star


def test_cards_and_charts_add_up(spark):
    for dataset in ("sf0.001", "odd"):
        rows = jobs.report_totals_check(spark, data_dir(dataset)).collect()
        assert len(rows) == 8 and all(r["agrees"] for r in rows), rows
        assert {r["dataset_rows"] for r in rows if r["dataset"] == "cards"} == {1}


def test_pages_of_an_empty_selection(spark, scratch):
    rows = refresh.report_totals_check(spark, seven_order_star(spark), scratch, {"year": [1999]}, "North").collect()
    assert len(rows) == 8 and all(r["agrees"] and r["total_sales"] is None for r in rows), rows


def test_datasets_follow_the_selection(spark):
    star = seven_order_star(spark)
    data = refresh.report_datasets(star, 2024, selection={"segment": ["Consumer"]})
    shown = data["executive_kpis"].first()["total_sales"]
    for name in ("monthly_sales_profit", "sales_by_category", "sales_by_region"):
        assert data[name].agg(F.sum("total_sales")).first()[0] == shown


def test_one_pass_gives_the_same_datasets(spark, scratch):
    cases = [(read_star(spark, data_dir("sf0.001")), 2025, {}),
             (read_star(spark, data_dir("odd")), 2024, {"month": [2, 3], "category": ["Audio", "Garden"]}),
             # Order 6 has a second line, in another city.
             (seven_order_star(spark, [fact_row(6, dt.date(2024, 1, 3), 9, 4, 1, "Express", 1, 30, "150")]), 2024, {"month": [2]}),
             (seven_order_star(spark), 1999, {})]
    for i, (star, year, slicers) in enumerate(cases):
        refresh.refresh_report_datasets(spark, star, f"{scratch}/{i}", year, "North", slicers)
        for name, want in refresh.report_datasets(star, year, "North", slicers).items():
            found = spark.read.parquet(f"{scratch}/{i}/reports/{name}")
            assert found.dtypes == want.dtypes, name
            order = lambda rows: sorted(map(repr, rows))
            assert order(found.collect()) == order(want.collect()), (i, name)


def test_report_pages_read_the_fact_twice(spark, scratch):
    star = read_star(spark, data_dir("sf0.001"))
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("payment_method")
    cells = report_cells.report_cells(star, 2025, {})
    stored = spark.read.parquet(write_table(cells, scratch, "report_cells"))
    cut = report_cells.cut_datasets(star, stored, 2025, "North", {})
    assert scans(cells) == 1 and {name for name, df in cut.items() if scans(df)} == {"risk_exceptions"}
    assert scans(cut["risk_exceptions"]) == 1


def test_replaced_fact_is_read_whole(spark, scratch):
    fact = seven_order_star(spark).fact
    replace_fact(fact, scratch)
    before = current_fact(spark, scratch)
    replace_fact(fact.where("order_id > 2"), scratch)
    assert current_fact(spark, scratch).count() == 5 and before.count() == 7
    # A stop before the new version is listed leaves the last one in place.
    fact.limit(1).write.parquet(f"{scratch}/versions/stopped/fact_sales")
    assert current_fact(spark, scratch).count() == 5
    changed = {r["order_date"]: r["lines_after"] - r["lines_before"] for r in
               feed.changed_days(before, current_fact(spark, scratch)).collect()}
    assert changed == {dt.date(2023, 1, 15): -1, dt.date(2023, 2, 28): -1}


def test_star_without_order_lines(spark, scratch):
    star = seven_order_star(spark)
    empty = star.with_fact(spark.createDataFrame([], schema_of("fact_sales")))
    total = breakdowns.segment_rollup(empty).collect()
    assert [(r["grouping_level"], r["orders"], r["unique_customers"], r["total_sales"]) for r in total] == [(2, 0, 0, None)]
    write_star(empty, scratch)
    assert read_stored_star(spark, scratch).fact.count() == 0
    for name in ("dim_product", "dim_customer", "dim_date", "dim_ship_mode"):
        spark.read.parquet(f"{scratch}/{name}").write.parquet(f"{scratch}/delivered/{name}.parquet")
    empty.fact.write.parquet(f"{scratch}/delivered/fact_sales.parquet")
    counts = {r["table_name"]: r["loaded_rows"] for r in
              loading.load_star(spark, f"{scratch}/delivered", f"{scratch}/loaded").collect()}
    assert counts["fact_sales"] == 0 and counts["dim_product"] == 5
    assert jobs.deduplicate_fact(spark, f"{scratch}/delivered").count() == 0


def test_error_dates_stay_out_of_the_extended_calendar(spark):
    # Made-up order lines just after and far after the calendar.
    late = [fact_row(8, dt.date(2025, 1, 20), 1, 1, 1, "Standard", 1, 0, "1"),
            fact_row(9, dt.date(2099, 12, 30), 1, 1, 1, "Standard", 1, 0, "1")]
    star = seven_order_star(spark, late)
    last = {n: extended_calendar(star, n).agg(F.max("full_date")).first()[0] for n in (None, 366)}
    assert last == {None: dt.date(2099, 12, 31), 366: dt.date(2025, 1, 21)}
