"""Entry points: each job takes ``(spark, star_path)``.

``star_path`` is a folder holding the delivered tables as
``{name}.parquet``: ``fact_sales``, ``dim_date``, ``dim_product``,
``dim_customer``, ``dim_ship_mode`` and ``fact_sales_feed``.  Jobs that write
tables place them under a fresh folder in the session's shared checkpoint
root (``spark.checkpoint.dir``); the returned DataFrame is the job's report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesstar.plans import (approximate, breakdowns, cube, customers, feed, loading, measures, publish, quality, rankings,
                             refresh, reports, trends, upkeep)
from salesstar.session import run_folder
from salesstar.sources.store import (current_fact, current_table, publish_view, read_fact, read_stored_star, replace_fact,
                                     replace_table, write_fact, write_table)
from salesstar.star import read_feed, read_star


def monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return trends.monthly_trend(read_star(spark, path))


def category_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return trends.category_monthly_trend(read_star(spark, path))


def quarterly_category_growth(spark: SparkSession, path: str) -> DataFrame:
    return trends.quarterly_category_growth(read_star(spark, path))


def sales_by_ship_date(spark: SparkSession, path: str) -> DataFrame:
    return trends.sales_by_ship_date(read_star(spark, path))


def monthly_sales_profit(spark: SparkSession, path: str) -> DataFrame:
    return trends.monthly_sales_profit(read_star(spark, path))


def prior_year_sales_by_month(spark: SparkSession, path: str) -> DataFrame:
    return trends.prior_year_sales_by_month(read_star(spark, path))


def prior_month_sales_by_month(spark: SparkSession, path: str) -> DataFrame:
    return trends.prior_month_sales_by_month(read_star(spark, path))


def sales_ytd_qtd_by_month(spark: SparkSession, path: str) -> DataFrame:
    return trends.sales_ytd_qtd_by_month(read_star(spark, path))


def running_total_by_category_month(spark: SparkSession, path: str) -> DataFrame:
    return trends.running_total_by_category_month(read_star(spark, path))


def weekday_weekend_sales(spark: SparkSession, path: str) -> DataFrame:
    return trends.weekday_weekend_sales(read_star(spark, path))


def core_measures_by_year(spark: SparkSession, path: str) -> DataFrame:
    return measures.core_measures_by_year(read_star(spark, path))


def core_measures_by_category_region(spark: SparkSession, path: str) -> DataFrame:
    return measures.core_measures_by_category_region(read_star(spark, path))


def risk_measures_by_region(spark: SparkSession, path: str) -> DataFrame:
    return measures.risk_measures_by_region(read_star(spark, path))


def evaluate_measures(spark: SparkSession, path: str) -> DataFrame:
    return measures.evaluate_measures(read_star(spark, path))


def region_vs_average(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.region_vs_average(read_star(spark, path))


def segment_rollup(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.segment_rollup(read_star(spark, path))


def shipping_performance(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.shipping_performance(read_star(spark, path))


def yearly_category_pivot(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.yearly_category_pivot(read_star(spark, path))


def sales_intensity(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.sales_intensity(read_star(spark, path))


def category_mix_by_region(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.category_mix_by_region(read_star(spark, path))


def late_shipment_rate_by_mode_region(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.late_shipment_rate_by_mode_region(read_star(spark, path))


def sales_by_region(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.sales_by_region(read_star(spark, path))


def sales_by_category(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.sales_by_category(read_star(spark, path))


def payment_method_mix_by_year(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.payment_method_mix_by_year(read_star(spark, path))


def discount_band_profitability(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.discount_band_profitability(read_star(spark, path))


def customer_sales_summary(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.customer_sales_summary(read_star(spark, path))


def top_products_per_category(spark: SparkSession, path: str) -> DataFrame:
    return rankings.top_products_per_category(read_star(spark, path))


def product_sales_rank(spark: SparkSession, path: str) -> DataFrame:
    return rankings.product_sales_rank(read_star(spark, path))


def top_n_sales(spark: SparkSession, path: str) -> DataFrame:
    return rankings.top_n_sales(read_star(spark, path))


def top_products(spark: SparkSession, path: str) -> DataFrame:
    return rankings.top_products(read_star(spark, path))


def customer_concentration(spark: SparkSession, path: str) -> DataFrame:
    return rankings.customer_concentration(read_star(spark, path))


def profit_status_by_product(spark: SparkSession, path: str) -> DataFrame:
    return rankings.profit_status_by_product(read_star(spark, path))


def fact_null_profile(spark: SparkSession, path: str) -> DataFrame:
    return quality.fact_null_profile(read_star(spark, path))


def duplicate_order_ids(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_order_ids(read_star(spark, path))


def fact_anomaly_counts(spark: SparkSession, path: str) -> DataFrame:
    return quality.fact_anomaly_counts(read_star(spark, path))


def orphan_product_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_product_keys(read_star(spark, path))


def orphan_customer_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_customer_keys(read_star(spark, path))


def foreign_key_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.foreign_key_violations(read_star(spark, path))



def line_amount_check(spark: SparkSession, path: str) -> DataFrame:
    return quality.line_amount_check(read_star(spark, path))


def ship_date_key_check(spark: SparkSession, path: str) -> DataFrame:
    return quality.ship_date_key_check(read_star(spark, path))


def product_price_drift(spark: SparkSession, path: str) -> DataFrame:
    return quality.product_price_drift(read_star(spark, path))





def risk_preview(spark: SparkSession, path: str) -> DataFrame:
    return publish.risk_preview(read_star(spark, path))


def summary_preview(spark: SparkSession, path: str) -> DataFrame:
    return publish.summary_preview(read_star(spark, path))


def risk_exceptions(spark: SparkSession, path: str) -> DataFrame:
    return publish.risk_exceptions(read_star(spark, path))


def risk_distribution(spark: SparkSession, path: str) -> DataFrame:
    return publish.risk_distribution(read_star(spark, path))


def filtered_fact_slice(spark: SparkSession, path: str) -> DataFrame:
    return publish.filtered_fact_slice(read_star(spark, path))



def executive_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.executive_kpis(read_star(spark, path))


def regional_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.regional_kpis(read_star(spark, path))


def monthly_category_sales(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_category_sales(read_star(spark, path))


def city_performance(spark: SparkSession, path: str) -> DataFrame:
    return reports.city_performance(read_star(spark, path))


def risk_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.risk_kpis(read_star(spark, path))


def report_header(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_header(read_star(spark, path))


def executive_summary_text(spark: SparkSession, path: str) -> DataFrame:
    return reports.executive_summary_text(read_star(spark, path))


def approx_monthly_customers(spark: SparkSession, path: str) -> DataFrame:
    return approximate.approx_monthly_customers(read_star(spark, path))


def approx_sales_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return approximate.approx_sales_percentiles(read_star(spark, path))


def approx_frequent_products(spark: SparkSession, path: str) -> DataFrame:
    return approximate.approx_frequent_products(read_star(spark, path))


def category_yoy_growth_by_year(spark: SparkSession, path: str) -> DataFrame:
    return measures.category_yoy_growth_by_year(read_star(spark, path))


def sales_by_ship_mode_month(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.sales_by_ship_mode_month(read_star(spark, path))


def region_vs_average_window(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.region_vs_average_window(read_star(spark, path))


def city_category_matrix(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.city_category_matrix(read_star(spark, path))


def customer_retention_by_cohort(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_retention_by_cohort(read_star(spark, path))


def customer_rfm_scores(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_rfm_scores(read_star(spark, path))


def cross_sell_pairs(spark: SparkSession, path: str) -> DataFrame:
    return customers.cross_sell_pairs(read_star(spark, path))


def date_range_vs_prior_year(spark: SparkSession, path: str) -> DataFrame:
    return measures.date_range_vs_prior_year(read_star(spark, path))


def time_measures_by_region_quarter(spark: SparkSession, path: str) -> DataFrame:
    return measures.time_measures_by_region_quarter(read_star(spark, path))


def sales_intensity_with_region_slicer(spark: SparkSession, path: str) -> DataFrame:
    return measures.sales_intensity_with_region_slicer(read_star(spark, path))


def product_rank_movement(spark: SparkSession, path: str) -> DataFrame:
    return rankings.product_rank_movement(read_star(spark, path))


def top_n_sales_ignoring_name_filter(spark: SparkSession, path: str) -> DataFrame:
    return rankings.top_n_sales_ignoring_name_filter(read_star(spark, path))


def forecast_category_sales(spark: SparkSession, path: str) -> DataFrame:
    return trends.forecast_category_sales(read_star(spark, path))


# ------------------------------------------------------------ writing jobs

def load_star(spark: SparkSession, path: str) -> DataFrame:
    """Validate the five delivered sources and write the star; returns load counts."""
    return loading.load_star(spark, path, run_folder(spark, "load_star"))


def cleanse_customer_dim(spark: SparkSession, path: str) -> DataFrame:
    out = write_table(loading.cleanse_customer_dim(read_star(spark, path)), run_folder(spark, "cleanse"),
                      "dim_customer")
    return spark.read.parquet(out)


def cleanse_product_dim(spark: SparkSession, path: str) -> DataFrame:
    out = write_table(loading.cleanse_product_dim(read_star(spark, path)), run_folder(spark, "cleanse"),
                      "dim_product")
    return spark.read.parquet(out)


def build_ship_mode_dim(spark: SparkSession, path: str) -> DataFrame:
    out = write_table(loading.build_ship_mode_dim(read_star(spark, path)), run_folder(spark, "ship_mode"),
                      "dim_ship_mode")
    return spark.read.parquet(out)


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return loading.table_row_counts(read_star(spark, path))


def deduplicate_fact(spark: SparkSession, path: str) -> DataFrame:
    """Write the deduplicated fact and quarantine null order ids; returns the stored fact."""
    root = run_folder(spark, "deduplicate_fact")
    kept, null_ids = loading.deduplicate_fact(read_star(spark, path))
    write_table(null_ids, f"{root}/{loading.QUARANTINE}", "fact_sales_null_order_id")
    write_fact(kept, root)
    return read_fact(spark, root)


def calendar_check(spark: SparkSession, path: str) -> DataFrame:
    """Write the calendar extended to every missing or uncovered date; returns the issues."""
    star = read_star(spark, path)
    write_table(quality.extended_calendar(star), run_folder(spark, "calendar"), "dim_date")
    return quality.calendar_check(star)


def data_quality_checks(spark: SparkSession, path: str) -> DataFrame:
    out = write_table(quality.data_quality_checks(read_star(spark, path)), run_folder(spark, "quality"),
                      "data_quality_checks")
    return spark.read.parquet(out)


def sales_risk_flags(spark: SparkSession, path: str) -> DataFrame:
    """Write the risk view as a table, register ``v_sales_risk_flags``; returns it."""
    return publish_view(spark, publish.sales_risk_flags(read_star(spark, path)), run_folder(spark, "publish"),
                        "sales_risk_flags", "v_sales_risk_flags")


def executive_summary(spark: SparkSession, path: str) -> DataFrame:
    """Write the wide view as a table, register ``v_executive_summary``; returns it."""
    return publish_view(spark, publish.executive_summary(read_star(spark, path)), run_folder(spark, "publish"),
                        "executive_summary", "v_executive_summary")


def daily_category_region_sales(spark: SparkSession, path: str) -> DataFrame:
    out = write_table(publish.daily_category_region_sales(read_star(spark, path)), run_folder(spark, "daily"),
                      "daily_category_region_sales")
    return spark.read.parquet(out)


def feed_schema_rejects(spark: SparkSession, path: str) -> DataFrame:
    return feed.feed_schema_rejects(read_feed(spark, path))


def _merged_fact(spark: SparkSession, path: str, root: str, fact: DataFrame) -> DataFrame:
    """``fact`` merged with the order feed; rejected feed lines are quarantined under ``root``."""
    staged = spark.read.parquet(write_table(feed.staged_feed(read_feed(spark, path)), f"{root}/_staging",
                                            "fact_sales_feed"))
    write_table(feed.rejects_from_staged(staged), f"{root}/{loading.QUARANTINE}", "fact_sales_feed")
    valid = staged.where("size(bad_columns) = 0").drop("bad_columns")
    return feed.merge_valid_lines(read_star(spark, path).with_fact(fact), valid)


def ingest_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine rejected feed lines and put the merged fact in place of the stored one; returns it."""
    root = run_folder(spark, "ingest_sales_feed")
    replace_fact(_merged_fact(spark, path, root, read_star(spark, path).fact), root)
    return current_fact(spark, root)


def restate_sales_from_feed(spark: SparkSession, path: str) -> DataFrame:
    """Put the fact merged with the order feed in place of the stored one;
    returns the order days whose totals this changed."""
    root = run_folder(spark, "restate_sales_from_feed")
    replace_fact(read_star(spark, path).fact, root)
    before = current_fact(spark, root)
    replace_fact(_merged_fact(spark, path, root, before), root)
    return feed.changed_days(before, current_fact(spark, root))


def report_totals_check(spark: SparkSession, path: str) -> DataFrame:
    """Write both pages' datasets for one selection; returns each one's total against its page's cards."""
    selection = {"year": [2025], "region": ["North", "East"], "segment": ["Consumer", "Corporate"],
                 "category": ["Audio", "Garden", "Kitchen"]}
    return refresh.report_totals_check(spark, read_star(spark, path), run_folder(spark, "report_totals"), selection,
                                       region="North")


def refresh_report_datasets(spark: SparkSession, path: str) -> DataFrame:
    return refresh.refresh_report_datasets(spark, read_star(spark, path), run_folder(spark, "reports"))


def full_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the star from the delivered tables and the order feed, then
    the views, quality report and report datasets; returns the manifest."""
    return refresh.full_refresh(spark, path, run_folder(spark, "full_refresh"), feed=read_feed(spark, path))


def measures_from_cube(spark: SparkSession, path: str) -> DataFrame:
    """Store the daily cube and answer a report request from it."""
    return cube.measures_from_cube(read_star(spark, path), run_folder(spark, "cube"))


def repair_line_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Put the fact with repaired amounts in place of the stored one; returns it."""
    root = run_folder(spark, "repair_line_amounts")
    replace_fact(read_star(spark, path).fact, root)
    replace_fact(upkeep.repair_line_amounts(current_fact(spark, root)), root)
    return current_fact(spark, root)


def extend_ship_mode_dim(spark: SparkSession, path: str) -> DataFrame:
    """Put the ship-mode table with the modes that newly occur in orders in place of the old one; returns it."""
    root, star = run_folder(spark, "extend_ship_mode_dim"), read_star(spark, path)
    replace_table(star.ship_mode, root, "dim_ship_mode")
    used = star.fact.select("ship_mode").union(feed.valid_lines(read_feed(spark, path)).select("ship_mode"))
    known = current_table(spark, root, "dim_ship_mode")
    replace_table(upkeep.extend_lookup_dim(known, used, "ship_mode", "ship_mode_key"), root, "dim_ship_mode")
    return current_table(spark, root, "dim_ship_mode")


def store_fact_for_selections(spark: SparkSession, path: str) -> DataFrame:
    """Store the fact by order year, region and category; returns what a selection of each has to read."""
    root = run_folder(spark, "fact_for_selections")
    stored = write_table(upkeep.laid_out(read_star(spark, path)), root, "fact_sales", list(upkeep.SELECTED))
    added = "order_year smallint, region string, category string"
    return upkeep.rows_read_per_selection(spark.read.schema(added).parquet(stored))


def summary_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the star from comma-separated files ``{table}.csv`` in ``path``, quarantine invalid rows
    and publish the wide order-line view of the loaded tables; returns it."""
    root = run_folder(spark, "star_from_csv")
    loading.load_star(spark, path, f"{root}/star", "csv", line_breaks=True).collect()
    return publish_view(spark, publish.executive_summary(read_stored_star(spark, f"{root}/star")), root,
                        "executive_summary", "v_executive_summary")
