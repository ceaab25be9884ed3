"""All datasets of the report pages from one pass over the order lines.

The pass adds the lines up by several groupings at once: by month, place and
category, by product name, and by order, so that an order with several lines
counts once in a total, a region or a city.  The resulting cells are few
however many lines there are, and each dataset is cut from them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.functions import risk_flag
from salesstar.operators.aggregates import resum
from salesstar.operators.dimensions import with_customer, with_product
from salesstar.plans import breakdowns, measures, publish, rankings, reports
from salesstar.star import Star

# The groupings, by name.  ``placed_order`` is the order id of lines in the shown year.
GROUPINGS = {"place": ["year", "month", "month_name", "region", "city", "category", "risk_flag"],
             "product": ["product_name", "category"],
             "order": ["placed_order"],
             "region": ["placed_order", "region"],
             "city": ["placed_order", "region", "city"]}
KEYS = list(dict.fromkeys(key for keys in GROUPINGS.values() for key in keys))
# Orders with a line for which the condition holds.
ORDERS = {"total_orders": "true", "high_discount_orders": "discount_pct > 15", "loss_orders": "profit < 0",
          "late_shipments": "ship_days > 5"}


def report_cells(star: Star, year: int, slicers: dict, lines: DataFrame | None = None,
                 one_line_per_order: bool = False) -> DataFrame:
    """Sums and distinct orders of ``year`` and the year before, by every grouping of ``GROUPINGS``.

    ``total_sales``, ``total_profit`` and the counts cover the days that the slicers
    select in ``year``; ``all_sales`` and ``all_profit`` cover both years whole.
    ``lines``: stored :func:`publish.order_lines`, to spare the joins; if they are known to have
    ``one_line_per_order``, orders are counted without grouping lines by order.
    """
    on_days = [measures.chosen_values(F.col(name), values) for name, values in slicers.items()
               if name in measures.DATE_ATTRS and values]
    shown = F.coalesce(reduce(and_, on_days, F.col("year") == year), F.lit(False))
    days = star.date.select(F.col("date_key").alias("order_date_key"), "year", "month", "month_name", shown.alias("shown"))
    others = {name: values for name, values in slicers.items() if name not in measures.DATE_ATTRS}
    fact = measures.select_fact(star if lines is None else star.with_fact(lines), {**others, "year": [year - 1, year]})
    attributes = [("category", "product_name", "has_product"), ("region", "city", "has_customer")]
    fact = fact.select("order_date_key", "product_key", "customer_key", "order_id", "sales_amount", "profit", "discount_pct",
                       "ship_days", *(() if lines is None else chain(*attributes)))
    joined, lines = lines is not None, fact.join(star.small("date", days), "order_date_key")
    if not joined:
        known = replace(star, product=star.product.withColumn("has_product", F.lit(True)),
                        customer=star.customer.withColumn("has_customer", F.lit(True)))
        lines = with_customer(known, with_product(known, lines, attributes[0], how="left"), attributes[1], how="left")
    # The risk view has no lines of unknown products or customers.
    lines = (lines.withColumn("risk_flag", F.when(F.col("has_product") & F.col("has_customer"), risk_flag()))
             .withColumn("placed_order", F.when(F.col("year") == year, F.col("order_id"))))

    when_shown = lambda column: F.when(F.col("shown"), F.col(column))
    sums = [F.sum(when_shown("sales_amount")).alias("total_sales"), F.sum(when_shown("profit")).alias("total_profit"),
            F.sum("sales_amount").alias("all_sales"), F.sum("profit").alias("all_profit"), F.count_if("shown").alias("lines"),
            F.count(when_shown("order_id")).alias("lines_with_order")]
    holds = {name: F.coalesce(F.col("shown") & F.expr(condition), F.lit(False)) for name, condition in ORDERS.items()}
    is_order, shared = F.col("placed_order").isNotNull(), [key for key in KEYS if key != "placed_order"]
    if one_line_per_order:
        cells = _grouped(lines, shared, *sums, F.count("placed_order").alias("all_orders"),
                         *(F.count_if(is_order & holds[name]).alias(name) for name in ORDERS))
        by_order = F.col("grouping").isin([name for name, keys in GROUPINGS.items() if "placed_order" in keys])
        return cells.select("grouping", *shared, *(c for c in cells.columns[len(KEYS):] if c not in ("all_orders", *ORDERS)),
                            *(F.when(by_order, F.col(name)).otherwise(0).alias(name) for name in ("all_orders", *ORDERS)))
    per_order = _grouped(lines, KEYS, *sums, *(F.max(holds[name].cast("int")).alias(name) for name in ORDERS))
    return per_order.groupBy("grouping", *shared).agg(
        *(resum(name) for name in ("total_sales", "total_profit", "all_sales", "all_profit")),
        F.sum("lines").alias("lines"), F.sum("lines_with_order").alias("lines_with_order"),
        F.count("placed_order").alias("all_orders"),
        *(F.coalesce(F.sum(F.when(is_order, F.col(name))), F.lit(0)).alias(name) for name in ORDERS))


def _grouped(lines: DataFrame, among: list[str], *columns: Column) -> DataFrame:
    """``columns`` by every grouping of ``GROUPINGS``, each cut to its keys ``among`` those given; ``grouping`` names it."""
    grouping = F.lit(None)
    for name, keys in GROUPINGS.items():
        is_own = reduce(and_, [F.grouping(key) == int(key not in keys) for key in among])
        grouping = F.when(is_own, name).otherwise(grouping)
    sets = [[F.col(key) for key in keys if key in among] for keys in GROUPINGS.values()]
    return lines.groupingSets(sets, *among).agg(grouping.alias("grouping"), *columns)


def cut_datasets(star: Star, cells: DataFrame, year: int, region: str, slicers: dict,
                 lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every dataset of the report pages from stored :func:`report_cells`.

    Only the list of risky lines reads the fact again, or the stored ``lines`` if given.
    """
    shown = cells.where("lines > 0")
    places = shown.where("grouping = 'place'")
    in_region = F.col("region") == region

    def sales(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(resum("total_sales"))

    def orders(name: str, of: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("grouping") == of, F.col(name))), F.lit(0)).alias(name)

    of_year = lambda y, name: F.sum(F.when((F.col("grouping") == "place") & (F.col("year") == y), F.col(name))).cast("decimal(22,2)")
    cards = reports.executive_cards(cells.agg(
        of_year(year, "all_sales").alias("total_sales"), of_year(year, "all_profit").alias("total_profit"),
        orders("all_orders", "order").alias("total_orders"), of_year(year - 1, "all_sales").alias("sales_py")))
    regional = shown.where(in_region & (F.col("grouping") == "region")).agg(
        resum("total_sales"), resum("total_profit"), orders("total_orders", "region"), orders("late_shipments", "region"))
    chosen = measures.select_fact(star if lines is None else star.with_fact(lines), {**slicers, "year": [year]})
    by_region_category = sales(places, "region", "category")
    return {
        "executive_kpis": cards,
        "executive_summary_text": reports.summary_sentence(cards),
        "monthly_sales_profit": places.groupBy("year", "month").agg(resum("total_sales"), resum("total_profit")),
        "sales_by_category": breakdowns.category_shares(sales(places, "category")),
        "sales_by_region": breakdowns.largest_first(sales(places, "region"), "region"),
        "top_products": rankings.best_products(shown.where("grouping = 'product'")),
        "report_header": reports.report_header(star, [region]),
        "regional_kpis": reports.regional_cards(regional, region),
        "monthly_category_sales": reports.by_month(sales(places.where(in_region), "month", "month_name", "category")),
        "city_performance": shown.where(in_region & (F.col("grouping") == "city"))
                                 .select("city", "total_sales", "total_profit", "total_orders"),
        "city_category_matrix": breakdowns.city_matrix(
            sales(places.where(in_region).fillna("No category", ["category"]), "city", "category")),
        "sales_intensity": breakdowns.intensity(by_region_category),
        "category_mix_by_region": breakdowns.category_mix(by_region_category),
        "risk_kpis": reports.risk_cards(shown.agg(*(orders(name, "order") for name in ORDERS))),
        "risk_distribution": (places.where("risk_flag IS NOT NULL").groupBy("risk_flag")
                              .agg(F.sum("lines_with_order").alias("order_count"))),
        "risk_exceptions": publish.risk_exceptions(star.with_fact(chosen), lines=None if lines is None else chosen),
    }
