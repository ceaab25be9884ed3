"""Storing and reading the star: Parquet folders, catalog tables and views."""

import datetime as dt
import os

from pyspark.sql import functions as F

from salesstar.plans import publish
from salesstar.sources.store import read_star_tables, read_stored_star, write_star_tables
from salesstar.star import read_star
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_catalog_tables_and_views(spark, scratch):
    star = read_star(spark, data_dir("sf0.001"))
    names = write_star_tables(spark, star, "salesstar_test", location=os.path.join(scratch, "db"))
    assert len(names) == 5
    stored = read_star_tables(spark, "salesstar_test")
    assert stored.fact.count() == star.fact.count()
    publish.register_views(stored)
    flagged = spark.sql("SELECT risk_flag, count(order_id) AS n FROM v_sales_risk_flags GROUP BY risk_flag")
    assert rows(flagged) == rows(publish.risk_distribution(star).select("risk_flag", F.col("order_count")))
    assert spark.sql("SELECT count(*) FROM v_executive_summary").collect()[0][0] == \
        publish.executive_summary(star).count()


def test_full_refresh_merges_feed_and_dedupes(spark, scratch):
    from salesstar.plans import feed as feed_plans, loading
    from salesstar.plans.refresh import full_refresh
    from salesstar.star import read_feed
    folder = data_dir("sf0.001")
    manifest = {r["dataset"]: r["rows"] for r in
                full_refresh(spark, folder, scratch, feed=read_feed(spark, folder)).collect()}
    star = read_star(spark, folder)
    loaded, _ = loading.split_valid(star.fact, "fact_sales")
    merged = feed_plans.merge_feed(star.with_fact(loaded), read_feed(spark, folder))
    kept, _ = loading.deduplicate_fact(star.with_fact(merged))
    assert manifest["star/fact_sales"] == kept.count()
    assert manifest["reports/risk_kpis"] == 1 and manifest["data_quality_checks"] == 16
    stored = spark.read.parquet(os.path.join(scratch, "star", "fact_sales")).drop("order_year")
    assert stored.exceptAll(kept).count() == 0


def test_report_datasets_are_written_whole(spark, scratch):
    from salesstar.plans.refresh import refresh_report_datasets, report_datasets
    star = read_star(spark, data_dir("odd"))
    manifest = {r["dataset"]: r["rows"] for r in refresh_report_datasets(spark, star, scratch).collect()}
    expected = report_datasets(star)
    assert set(manifest) == set(expected)
    for name, df in expected.items():
        stored = spark.read.parquet(os.path.join(scratch, "reports", name))
        assert manifest[name] == df.count()
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0, name


def test_full_refresh_joins_the_lines_once(spark, scratch):
    from salesstar.plans.refresh import full_refresh, refresh_report_datasets
    from tests.fixtures import fact_row, seven_order_star
    # Made-up orders: number 6 comes twice; in the second case a customer is listed twice, in two cities.
    star = seven_order_star(spark, [fact_row(6, dt.date(2024, 1, 3), 9, 4, 1, "Express", 1, 30, "150"),
                                    (8, 20240301, 20240302, 99, *fact_row(8, dt.date(2024, 3, 1), 1, 1, 1, "Express", 1, 0, "10")[4:])])
    moved = spark.createDataFrame([(3, "Kim Roy", "Consumer", "South", "Avon")], star.customer.schema)
    for case, customer in (("once", star.customer), ("twice", star.customer.union(moved))):
        source, target = f"{scratch}/{case}/source", f"{scratch}/{case}/target"
        for name, table in (("dim_product", star.product), ("dim_customer", customer), ("dim_date", star.date),
                            ("dim_ship_mode", star.ship_mode), ("fact_sales", star.fact)):
            table.write.parquet(f"{source}/{name}.parquet")
        full_refresh(spark, source, target, 2024, "South").collect()
        stored = read_stored_star(spark, f"{target}/star")
        assert stored.fact.count() == 8
        expected = {"sales_risk_flags": publish.sales_risk_flags(stored), "executive_summary": publish.executive_summary(stored),
                    "daily_category_region_sales": publish.daily_category_region_sales(stored),
                    **{f"reports/{r['dataset']}": spark.read.parquet(f"{scratch}/{case}/reports/{r['dataset']}") for r in
                       refresh_report_datasets(spark, stored, f"{scratch}/{case}", 2024, "South").collect()}}
        for name, df in expected.items():
            found = spark.read.parquet(f"{target}/{name}")
            assert found.dtypes == df.dtypes and rows(found) == rows(df), (case, name)
        lines = spark.read.parquet(f"{target}/order_lines")
        plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan(publish.sales_risk_flags(stored, lines=lines))
        assert "order_id" not in plan(publish.daily_category_region_sales(stored, lines, True)).split("Aggregate")[1].split("],")[0]
