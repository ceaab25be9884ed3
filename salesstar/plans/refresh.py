"""End-to-end refreshes: the whole star, its published views and the
datasets behind the report pages."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesstar.plans import breakdowns, loading, measures, publish, quality, rankings, report_cells, reports, trends
from salesstar.sources.store import publish_view, read_fact, write_fact, write_table
from salesstar.star import Star

# Products are sent to every task up to this number, some 200 MB; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def selected_star(star: Star, selection: dict | None) -> Star:
    """``star`` with the fact rows inside a slicer selection."""
    return star.with_fact(measures.select_fact(star, selection))


def report_datasets(star: Star, year: int = 2025, region: str = "North", selection: dict | None = None) -> dict:
    """Every dataset behind the executive, regional and risk pages.

    All of them show ``year`` under the other slicers of ``selection``
    (category, segment, region, ...); the regional page is narrowed to ``region``.
    """
    slicers = {k: v for k, v in (selection or {}).items() if k != "year"}
    chosen = selected_star(star, {**slicers, "year": [year]})
    # The cards compare the year with the one before, so they see all years.
    all_years = selected_star(star, {k: v for k, v in slicers.items() if k not in measures.DATE_ATTRS})
    return {
        "executive_kpis": reports.executive_kpis(all_years, year),
        "executive_summary_text": reports.executive_summary_text(all_years, year),
        "monthly_sales_profit": trends.monthly_sales_profit(chosen),
        "sales_by_category": breakdowns.sales_by_category(chosen),
        "sales_by_region": breakdowns.sales_by_region(chosen),
        "top_products": rankings.top_products(chosen),
        "report_header": reports.report_header(star, [region]),
        "regional_kpis": reports.regional_kpis(chosen, region),
        "monthly_category_sales": reports.monthly_category_sales(chosen, region),
        "city_performance": reports.city_performance(chosen, region),
        "city_category_matrix": breakdowns.city_category_matrix(chosen, region),
        "sales_intensity": breakdowns.sales_intensity(chosen),
        "category_mix_by_region": breakdowns.category_mix_by_region(chosen),
        "risk_kpis": reports.risk_kpis(chosen),
        "risk_distribution": publish.risk_distribution(chosen),
        "risk_exceptions": publish.risk_exceptions(chosen),
    }


# Pages of the totals check: dataset name and the page's dataset that it stands for.
CHECKED = {"executive": {"cards": "cards", "months": "monthly_sales_profit", "categories": "sales_by_category",
                         "regions": "sales_by_region"},
           "regional": {"cards": "regional_kpis", "months": "monthly_category_sales", "cities": "city_performance",
                        "city matrix": "city_category_matrix"}}


def report_totals_check(spark: SparkSession, star: Star, target: str, selection: dict, region: str) -> DataFrame:
    """Write the datasets of the executive and regional pages for one
    ``selection`` and compare the sales that each adds up to with its page's cards.

    The selected fact rows are written once and read by all datasets.
    """
    root = target.rstrip("/")
    write_fact(measures.select_fact(star, selection), root)
    chosen = star.with_fact(read_fact(spark, root))
    datasets = {
        "cards": measures.evaluate(chosen, measures.CORE_MEASURES),
        "monthly_sales_profit": trends.monthly_sales_profit(chosen),
        "sales_by_category": breakdowns.sales_by_category(chosen),
        "sales_by_region": breakdowns.sales_by_region(chosen),
        "regional_kpis": reports.regional_kpis(chosen, region),
        "monthly_category_sales": reports.monthly_category_sales(chosen, region),
        "city_performance": reports.city_performance(chosen, region),
        "city_category_matrix": breakdowns.city_category_matrix(chosen, region),
    }
    sums = []
    for page, names in CHECKED.items():
        for dataset, name in names.items():
            stored = spark.read.parquet(write_table(datasets[name], f"{root}/reports", name))
            if name == "city_category_matrix":
                cells = F.array(*[F.col(f"`{c}`") for c in stored.columns if c != "city"]).cast("array<decimal(22,2)>")
                # A city's row is its cells' sum; one without any amount adds nothing.
                row = F.aggregate(cells, F.lit(None).cast("decimal(22,2)"), lambda total, cell: F.coalesce(
                    total + cell, total, cell).cast("decimal(22,2)"))
                stored = stored.select(row.alias("total_sales"))
            sums.append(stored.agg(F.count("*").alias("dataset_rows"),
                                   F.sum("total_sales").cast("decimal(22,2)").alias("total_sales"))
                        .select(F.lit(page).alias("page"), F.lit(dataset).alias("dataset"), "dataset_rows", "total_sales"))
    every = reduce(DataFrame.union, sums)
    # Eight rows: a window per page holds four.
    cards = F.max(F.when(F.col("dataset") == "cards", F.col("total_sales"))).over(Window.partitionBy("page"))
    return every.withColumn("agrees", F.col("total_sales").eqNullSafe(cards))


def _manifest(spark: SparkSession, written: dict) -> DataFrame:
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("dataset"), "rows") for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_report_datasets(spark: SparkSession, star: Star, target: str, year: int = 2025,
                            region: str = "North", selection: dict | None = None) -> DataFrame:
    """Write every report dataset under ``target/reports``; returns the
    manifest of datasets and their row counts.

    The rows are those of :func:`report_datasets`, but the fact is read only
    twice: for the cells that the datasets are cut from, stored as
    ``target/report_cells``, and for the list of risky lines.
    """
    return _manifest(spark, _write_reports(spark, star, target.rstrip("/"), year, region, selection))


def _write_reports(spark: SparkSession, star: Star, base: str, year: int, region: str, selection: dict | None = None,
                   lines: DataFrame | None = None, one_line_per_order: bool = False) -> dict:
    slicers = {k: v for k, v in (selection or {}).items() if k != "year"}
    cells = spark.read.parquet(write_table(report_cells.report_cells(star, year, slicers, lines, one_line_per_order), base,
                                           "report_cells"))
    return {name: write_table(df, f"{base}/reports", name)
            for name, df in report_cells.cut_datasets(star, cells, year, region, slicers, lines).items()}


def full_refresh(spark: SparkSession, source: str, target: str, year: int = 2025,
                 region: str = "North", feed: DataFrame | None = None) -> DataFrame:
    """Rebuild everything from the delivered sources, in order: the clean
    star (with the order ``feed`` merged, if given), the quality report, the
    published views (also registered as ``v_sales_risk_flags`` and
    ``v_executive_summary``), the daily aggregate and the report datasets.
    Returns a manifest of written tables.

    The order lines meet their products and customers once; the stored result,
    ``order_lines``, serves the views, the aggregate and the datasets."""
    base = target.rstrip("/")
    star = loading.refresh_star(spark, source, base, feed=feed)
    written = {f"star/{t}": f"{base}/star/{t}" for t in
               ("dim_product", "dim_customer", "dim_date", "dim_ship_mode", "fact_sales")}
    written["data_quality_checks"] = write_table(quality.data_quality_checks(star), base, "data_quality_checks")
    few = {"product"} if star.product.count() <= BROADCAST_ROWS else set()
    joined = publish.order_lines(replace(star, small_dimensions=star.small_dimensions | few))
    lines = spark.read.schema(joined.schema).parquet(write_table(joined, base, "order_lines"))
    # The fact has one line per order; dimensions that repeat a key would multiply lines.
    single = (lines.count() == star.fact.count()
              and star.date.count() == star.date.select("date_key").distinct().count())
    publish_view(spark, publish.sales_risk_flags(star, lines=lines), base, "sales_risk_flags", "v_sales_risk_flags")
    written["sales_risk_flags"] = f"{base}/sales_risk_flags"
    publish_view(spark, publish.executive_summary(star, lines), base, "executive_summary", "v_executive_summary")
    written["executive_summary"] = f"{base}/executive_summary"
    written["daily_category_region_sales"] = write_table(
        publish.daily_category_region_sales(star, lines, single), base, "daily_category_region_sales")
    written |= {f"reports/{name}": path for name, path in _write_reports(
        spark, star, base, year, region, lines=lines, one_line_per_order=single).items()}
    return _manifest(spark, written)
