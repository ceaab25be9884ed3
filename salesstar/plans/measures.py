"""The report's named measures, evaluated at any grouping and selection.

A report visual asks for some measures, grouped by some attributes, under
the current slicer selection.  :func:`evaluate` answers that with one plan:
the dimensions the grouping needs are joined (left joins, so fact rows with
an unmatched key stay under a blank member, as report measures sum the fact
directly), the selection becomes left-semi joins against the filtered
dimensions, one ``groupBy(...).agg(...)`` computes every base aggregate in a
single pass with partial aggregation, and ratio measures are derived from
the aggregated columns.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.functions import canonical_segment, keys_in_years, safe_ratio, strip_spaces
from salesstar.operators.aggregates import distinct_count, join_on_keys, order_level_aggregate
from salesstar.operators.dimensions import semi_join, with_customer, with_date, with_product
from salesstar.operators.ranking import dense_rank_by
from salesstar.star import Star

DATE_ATTRS = ("year", "quarter", "month", "month_name", "day_name", "is_weekday", "full_date", "date_key")
PRODUCT_ATTRS = ("category", "product_name")
CUSTOMER_ATTRS = ("segment", "region", "city", "customer_name")
FACT_ATTRS = ("ship_mode", "payment_method", "discount_pct", "ship_days", "order_date_key",
              "ship_date_key", "product_key", "customer_key")


@dataclass(frozen=True)
class Between:
    """A from-to selection with both ends included, as a date slicer sets it."""
    first: object
    last: object


def chosen_values(column: Column, values) -> Column:
    """``column`` lies in a selection: a list of values or a :class:`Between`."""
    return column.between(values.first, values.last) if isinstance(values, Between) else column.isin(list(values))


@dataclass(frozen=True)
class Measure:
    """A named measure: base aggregates it needs and the column computing it."""
    name: str
    needs: tuple          # names of base aggregates
    value: object         # callable () -> Column over the aggregated row
    description: str


def _base_aggregates(high_discount_above=15, late_above=5) -> dict:
    return {
        "total_sales": F.sum("sales_amount"),
        "total_profit": F.sum("profit"),
        "total_orders": F.count_distinct("order_id"),
        "total_units_sold": F.sum("quantity"),
        "total_customers": F.count_distinct("customer_key"),
        "avg_discount_pct": F.avg(F.col("discount_pct").cast("double")),
        "avg_ship_days": F.avg(F.col("ship_days").cast("double")),
        "high_discount_orders": F.count_distinct(F.when(F.col("discount_pct") > high_discount_above, F.col("order_id"))),
        "late_shipments": F.count_distinct(F.when(F.col("ship_days") > late_above, F.col("order_id"))),
        "loss_orders": F.count_distinct(F.when(F.col("profit") < 0, F.col("order_id"))),
    }


# Base aggregates that count distinct orders (under a condition).
ORDER_COUNTS = ("total_orders", "high_discount_orders", "late_shipments", "loss_orders")


# Base aggregates that add up across any split of the rows.
ADDITIVE = ("total_sales", "total_profit", "total_units_sold", "avg_discount_pct", "avg_ship_days")


def _additive(star: Star, fact: DataFrame, by, needed, date_role: str) -> DataFrame:
    """Additive base aggregates, summed per join key before the dimension
    joins: the fact is collapsed to one row per (keys the grouping needs)
    and task, so a dimension too large to broadcast is joined to partial
    sums instead of fact rows."""
    date_key = "order_date_key" if date_role == "order" else "ship_date_key"
    keys = [b for b in by if b in FACT_ATTRS]
    if any(b in DATE_ATTRS for b in by):
        keys.append(date_key)
    if any(b in PRODUCT_ATTRS for b in by):
        keys.append("product_key")
    if any(b in CUSTOMER_ATTRS for b in by):
        keys.append("customer_key")
    keys = list(dict.fromkeys(keys))
    partial = fact.groupBy(*keys).agg(
        F.sum("sales_amount").alias("_sales"), F.sum("profit").alias("_profit"), F.sum("quantity").alias("_units"),
        F.sum("discount_pct").alias("_disc"), F.count("discount_pct").alias("_disc_n"),
        F.sum("ship_days").alias("_ship"), F.count("ship_days").alias("_ship_n"))
    joined = attach_attributes(star, partial, [b for b in by if b not in FACT_ATTRS], date_role)
    agg = joined.groupBy(*by).agg(
        F.sum("_sales").cast("decimal(22,2)").alias("total_sales"),
        F.sum("_profit").cast("decimal(22,2)").alias("total_profit"),
        F.sum("_units").cast("long").alias("total_units_sold"),
        (F.sum("_disc").cast("double") / F.nullif(F.sum("_disc_n"), F.lit(0))).alias("avg_discount_pct"),
        (F.sum("_ship").cast("double") / F.nullif(F.sum("_ship_n"), F.lit(0))).alias("avg_ship_days"))
    return agg.select(*by, *needed)


def _order_level(fact: DataFrame, by, needed, high_discount_above, late_above, rows: int) -> DataFrame:
    """The base aggregates in two levels (orders, then groups), for requests
    with several distinct order counts; see ``operators.aggregates``."""
    flags = {"high_discount_orders": F.col("discount_pct") > high_discount_above,
             "late_shipments": F.col("ship_days") > late_above,
             "loss_orders": F.col("profit") < 0}
    sums = {"total_sales": F.col("sales_amount"), "total_profit": F.col("profit"),
            "total_units_sold": F.col("quantity"), "_disc": F.col("discount_pct"), "_ship": F.col("ship_days")}
    counts = {"_disc_n": F.col("discount_pct"), "_ship_n": F.col("ship_days")}
    grouped = order_level_aggregate(fact, by, {k: v for k, v in flags.items() if k in needed}, sums, counts, rows=rows)
    grouped = (grouped
               .withColumn("avg_discount_pct", F.col("_disc").cast("double") / F.nullif(F.col("_disc_n"), F.lit(0)))
               .withColumn("avg_ship_days", F.col("_ship").cast("double") / F.nullif(F.col("_ship_n"), F.lit(0))))
    if "total_customers" in needed:
        grouped = join_on_keys(grouped, distinct_count(fact, by, "customer_key", "total_customers"), by)
        # A group whose customer keys are all null has no customer row: 0.
        grouped = grouped.withColumn("total_customers", F.coalesce("total_customers", F.lit(0)).cast("long"))
    return grouped


def _col(name: str) -> Column:
    return F.col(name)


MEASURES = {m.name: m for m in [
    Measure("total_sales", ("total_sales",), lambda: _col("total_sales"), "Sum of line sales."),
    Measure("total_profit", ("total_profit",), lambda: _col("total_profit"), "Sum of line profit."),
    Measure("total_orders", ("total_orders",), lambda: _col("total_orders"), "Distinct order ids."),
    Measure("total_units_sold", ("total_units_sold",), lambda: _col("total_units_sold"), "Sum of quantity."),
    Measure("total_customers", ("total_customers",), lambda: _col("total_customers"),
            "Distinct buying customers (fact keys, not dimension rows)."),
    Measure("avg_order_value", ("total_sales", "total_orders"),
            lambda: safe_ratio(_col("total_sales"), _col("total_orders")), "Sales per distinct order, 0 on none."),
    Measure("profit_margin_pct", ("total_profit", "total_sales"),
            lambda: safe_ratio(_col("total_profit"), _col("total_sales"), scale=100.0),
            "Profit over sales in percent, 0 on no sales."),
    Measure("avg_discount_pct", ("avg_discount_pct",), lambda: _col("avg_discount_pct"), "Mean discount percent."),
    Measure("avg_ship_days", ("avg_ship_days",), lambda: _col("avg_ship_days"), "Mean shipping days."),
    Measure("profit_status", ("total_profit",),
            lambda: F.when(F.coalesce(_col("total_profit"), F.lit(0)) >= 0, "Profitable").otherwise("Loss"),
            "Profitable unless total profit is negative."),
    Measure("high_discount_orders", ("high_discount_orders",), lambda: _col("high_discount_orders"),
            "Distinct orders with a line discounted above 15 percent."),
    Measure("late_shipments", ("late_shipments",), lambda: _col("late_shipments"),
            "Distinct orders with a line shipping in more than 5 days."),
    Measure("late_shipment_pct", ("late_shipments", "total_orders"),
            lambda: safe_ratio(_col("late_shipments"), _col("total_orders"), scale=100.0),
            "Late orders over all orders in percent."),
    Measure("loss_orders", ("loss_orders",), lambda: _col("loss_orders"), "Distinct orders with a losing line."),
    Measure("loss_order_pct", ("loss_orders", "total_orders"),
            lambda: safe_ratio(_col("loss_orders"), _col("total_orders"), scale=100.0),
            "Loss orders over all orders in percent."),
]}

# The nine measures of the report's core KPI set, in report order.
CORE_MEASURES = ("total_sales", "total_profit", "total_orders", "total_units_sold", "total_customers",
                 "avg_order_value", "profit_margin_pct", "avg_discount_pct", "avg_ship_days")

# Share measures computed over the grouped result with one attribute removed.
SHARE_MEASURES = {"sales_intensity": ("region", 1.0), "category_mix_pct": ("category", 100.0)}


# Measures of a product name's place among the selected names of its cell.
RANK_MEASURES = ("product_sales_rank", "is_top_product")

# The column whose values a measure's own condition chooses.
CONDITION_COLUMNS = {"high_discount_orders": "discount_pct", "late_shipments": "ship_days",
                     "late_shipment_pct": "ship_days"}


def select_fact(star: Star, filters: dict | None = None, date_key: str = "order_date_key") -> DataFrame:
    """Fact rows inside a slicer selection ``{attribute: [values]}``.

    Values of one attribute are alternatives, attributes must all hold, an
    empty list does not filter; :class:`Between` selects a range.  Dimension text is compared cleansed; a fact
    row with a null or unmatched key fails every non-empty filter on that
    dimension.  Date attributes select through ``date_key`` (the order date
    by default, or ``ship_date_key``).  Filters become left-semi joins, so
    the fact keeps its columns.
    """
    fact = star.fact
    # All conditions on one dimension meet in one semi-join, so that adaptive
    # execution can still split a hot key of that join.
    chosen: dict[str, list] = {"date": [], "product": [], "customer": []}
    for attr, values in (filters or {}).items():
        if not values:
            continue
        if attr in DATE_ATTRS:
            if attr == "year" and not isinstance(values, Between):
                # A range test on the key lets the scan skip row groups; a
                # stored fact partitioned by order year reads only those years.
                fact = fact.where(keys_in_years(date_key, values))
                if date_key == "order_date_key" and "order_year" in fact.columns:
                    fact = fact.where(F.col("order_year").isin(list(values)))
            chosen["date"].append(chosen_values(F.col(attr), values))
        elif attr in PRODUCT_ATTRS:
            chosen["product"].append(chosen_values(strip_spaces(attr), values))
        elif attr in CUSTOMER_ATTRS:
            c = canonical_segment(attr) if attr == "segment" else strip_spaces(attr)
            chosen["customer"].append(chosen_values(c, values))
        elif attr in FACT_ATTRS:
            fact = fact.where(chosen_values(F.col(attr), values))
        else:
            raise ValueError(f"unknown filter attribute {attr!r}")
    keys = {"date": (date_key, "date_key"), "product": ("product_key",) * 2, "customer": ("customer_key",) * 2}
    for dimension, conditions in chosen.items():
        if conditions:
            fact = semi_join(star, fact, dimension, *keys[dimension], reduce(and_, conditions))
    return fact


def drill_through(star: Star, region: str, filters: dict | None = None) -> DataFrame:
    """Fact rows of the current selection narrowed to one customer region,
    as the regional drill-through page sees them."""
    narrowed = dict(filters or {})
    narrowed["region"] = [region]
    return select_fact(star, narrowed)


def attach_attributes(star: Star, fact: DataFrame, by, date_role: str = "order", how: str = "left") -> DataFrame:
    """Join the dimensions holding the ``by`` attributes (and only those)."""
    date_attrs = [a for a in by if a in DATE_ATTRS]
    product_attrs = [a for a in by if a in PRODUCT_ATTRS]
    customer_attrs = [a for a in by if a in CUSTOMER_ATTRS]
    unknown = [a for a in by if a not in DATE_ATTRS + PRODUCT_ATTRS + CUSTOMER_ATTRS + FACT_ATTRS]
    if unknown:
        raise ValueError(f"unknown grouping attributes {unknown}")
    if date_attrs:
        key = "order_date_key" if date_role == "order" else "ship_date_key"
        fact = with_date(star, fact, date_attrs, how=how, key=key)
    if product_attrs:
        fact = with_product(star, fact, product_attrs, how=how)
    if customer_attrs:
        fact = with_customer(star, fact, customer_attrs, how=how)
    return fact


def _top_n_sales(star: Star, cell, filters, date_role, n) -> DataFrame:
    """Per cell, combined sales of its n best product names (ties at the cut
    included), ranked with every selection except one on product names."""
    from pyspark.sql import Window
    loose = {k: v for k, v in (filters or {}).items() if k != "product_name"}
    date_key = "order_date_key" if date_role == "order" else "ship_date_key"
    rows = attach_attributes(star, select_fact(star, loose, date_key), [*cell, "product_name"], date_role,
                             how="inner")
    names = rows.groupBy(*cell, "product_name").agg(F.sum("sales_amount").alias("_s"))
    w = (Window.partitionBy(*cell) if cell else Window.partitionBy()).orderBy(F.desc_nulls_last("_s"))
    best = names.withColumn("_r", F.rank().over(w)).where(F.col("_r") <= n)
    return best.groupBy(*cell).agg(F.sum("_s").alias("top_n_sales")) if cell \
        else best.agg(F.sum("_s").alias("top_n_sales"))


def evaluate(star: Star, measures, by=(), filters: dict | None = None, date_role: str = "order",
             high_discount_above: int = 15, late_above: int = 5, top_n: int = 10) -> DataFrame:
    """Evaluate named ``measures`` grouped by ``by`` under ``filters``.

    ``date_role="ship"`` places rows by ship date instead of order date.
    Share measures (``sales_intensity``, ``category_mix_pct``) divide a
    cell's sales by the sum over the grouping without region (respectively
    category); that sum keeps every selection except one on region
    (respectively category) itself.  ``top_n_sales`` is the combined sales
    of the cell's ``top_n`` best product names, ties at the cut included,
    ranked regardless of a product-name selection.  Time measures (prior
    year / month, year / quarter to date, running total and growth) are
    computed by :mod:`salesstar.plans.time_measures` and joined on the
    grouping keys.  ``product_sales_rank`` is the dense rank of a product
    name's sales among the selected names of the same cell, and
    ``is_top_product`` is 1 for the first five ranks; both need
    ``product_name`` in ``by``.  A measure that chooses its orders by a column
    cannot be filtered or grouped by that column.
    """
    from salesstar.plans.time_measures import GROWTH, TIME_MEASURES, time_measures
    by = list(by)
    measures = list(measures)
    for m in measures:
        if m not in MEASURES and m not in SHARE_MEASURES and m not in TIME_MEASURES and m != "top_n_sales" \
                and m not in RANK_MEASURES:
            raise ValueError(f"unknown measure {m!r}")
        own = CONDITION_COLUMNS.get(m)
        if own in by or (filters or {}).get(own):
            raise ValueError(f"{m} sets its own condition on {own}")
    if any(m in RANK_MEASURES for m in measures):
        if "product_name" not in by:
            raise ValueError("product ranks are taken by product_name")
        others = list(dict.fromkeys(["total_sales", *(m for m in measures if m not in RANK_MEASURES)]))
        rest = evaluate(star, others, by, filters, date_role, high_discount_above, late_above, top_n)
        ranked = dense_rank_by(rest, [b for b in by if b != "product_name"], "total_sales", "product_sales_rank")
        top = (F.col("product_sales_rank") <= 5).cast("int")
        return ranked.withColumn("is_top_product", top).select(*by, *measures)
    if "top_n_sales" in measures:
        others = [m for m in measures if m != "top_n_sales"]
        cell = [b for b in by if b != "product_name"]
        top = _top_n_sales(star, cell, filters, date_role, top_n)
        if not others:
            return top.select(*cell, "top_n_sales") if cell == by else \
                join_on_keys(evaluate(star, ["total_sales"], by, filters, date_role).select(*by), top, cell) \
                .select(*by, "top_n_sales")
        rest = evaluate(star, others, by, filters, date_role, high_discount_above, late_above, top_n)
        return join_on_keys(rest, top, cell).select(*by, *measures)
    timed = [m for m in measures if m in TIME_MEASURES]
    if timed:
        compared = time_measures(star, timed, by, filters, date_role)
        others = [m for m in measures if m not in timed]
        if not others:
            return compared.select(*by, *measures)
        rest = evaluate(star, others, by, filters, date_role, high_discount_above, late_above)
        if by:
            # A group stays if it has an ordinary value or a time value.
            rest = rest.where(reduce(or_, [F.col(m).isNotNull() for m in others]))
        both = join_on_keys(compared, rest, by, how="full")
        growth = {m: F.coalesce(m, F.lit(0.0)) for m in timed if m in GROWTH}
        return both.select(*by, *[growth[m].alias(m) if m in growth else m for m in measures])
    base = _base_aggregates(high_discount_above, late_above)
    needed = []
    for m in measures:
        for n in (MEASURES[m].needs if m in MEASURES else ("total_sales",)):
            if n not in needed:
                needed.append(n)
    date_key = "order_date_key" if date_role == "order" else "ship_date_key"
    fact = attach_attributes(star, select_fact(star, filters, date_key), by, date_role)
    order_counts = [n for n in needed if n in ORDER_COUNTS]
    if all(n in ADDITIVE for n in needed) and any(b not in FACT_ATTRS for b in by):
        grouped = _additive(star, select_fact(star, filters, date_key), by, needed, date_role)
    elif len(order_counts) >= 2 or (order_counts and "total_customers" in needed):
        # Several distinct counts: orders in two levels, customers counted
        # separately, instead of one row copy per distinct expression.
        grouped = _order_level(fact, by, needed, high_discount_above, late_above, star.fact.count())
    else:
        aggs = [base[n].alias(n) for n in needed]
        grouped = fact.groupBy(*by).agg(*aggs) if by else fact.agg(*aggs)
    out = [F.col(b) for b in by]
    for m in measures:
        if m in MEASURES:
            out.append(MEASURES[m].value().alias(m))
        else:
            # The share's denominator: sales of the same cell with one attribute
            # removed, aggregated separately and joined back by the remaining
            # keys (a window would hold each such group in one task).
            removed, scale = SHARE_MEASURES[m]
            part = [b for b in by if b != removed]
            if (filters or {}).get(removed):
                # The share ignores a selection on the attribute it spans:
                # its denominator is summed without that filter.
                loose = {k: v for k, v in filters.items() if k != removed}
                wide = attach_attributes(star, select_fact(star, loose, date_key), part, date_role)
                totals = wide.groupBy(*part).agg(F.sum("sales_amount").alias(f"_whole_{m}")) if part \
                    else wide.agg(F.sum("sales_amount").alias(f"_whole_{m}"))
            else:
                totals = grouped.groupBy(*part).agg(F.sum("total_sales").alias(f"_whole_{m}")) if part \
                    else grouped.agg(F.sum("total_sales").alias(f"_whole_{m}"))
            grouped = join_on_keys(grouped, totals, part)
            out.append(safe_ratio(F.col("total_sales"), F.col(f"_whole_{m}"), scale=scale).alias(m))
    return grouped.select(*out)


def core_measures_by_year(star: Star) -> DataFrame:
    """The nine core measures per order year; unplaced rows under a null year."""
    return evaluate(star, CORE_MEASURES, by=["year"])


def core_measures_by_category_region(star: Star) -> DataFrame:
    """The nine core measures per product category and customer region, with
    unmatched facts under blank members."""
    return evaluate(star, CORE_MEASURES, by=["category", "region"])


_CORE_SELECT = """
  sum(f.sales_amount) AS total_sales, sum(f.profit) AS total_profit,
  count(DISTINCT f.order_id) AS total_orders, sum(f.quantity) AS total_units_sold,
  count(DISTINCT f.customer_key) AS total_customers,
  CASE WHEN coalesce(count(DISTINCT f.order_id), 0) = 0 THEN 0.0
       ELSE sum(f.sales_amount) / count(DISTINCT f.order_id) END AS avg_order_value,
  CASE WHEN coalesce(sum(f.sales_amount), 0) = 0 THEN 0.0
       ELSE sum(f.profit) / sum(f.sales_amount) * 100 END AS profit_margin_pct,
  avg(f.discount_pct) AS avg_discount_pct, avg(f.ship_days) AS avg_ship_days
"""

CORE_MEASURES_BY_YEAR_SQL = f"""
SELECT d.year, {_CORE_SELECT}
FROM fact_sales f LEFT JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year
"""

CORE_MEASURES_BY_CATEGORY_REGION_SQL = f"""
SELECT trim(p.category, ' ') AS category, trim(c.region, ' ') AS region, {_CORE_SELECT}
FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""


def risk_measures_by_region(star: Star) -> DataFrame:
    """Per customer region: distinct orders, and those with a high discount,
    a late shipment or a loss, with late and loss shares in percent."""
    return evaluate(star, ["total_orders", "high_discount_orders", "late_shipments", "late_shipment_pct",
                           "loss_orders", "loss_order_pct"], by=["region"])


RISK_MEASURES_BY_REGION_SQL = """
SELECT trim(c.region, ' ') AS region, count(DISTINCT f.order_id) AS total_orders,
  count(DISTINCT CASE WHEN f.discount_pct > 15 THEN f.order_id END) AS high_discount_orders,
  count(DISTINCT CASE WHEN f.ship_days > 5 THEN f.order_id END) AS late_shipments,
  CASE WHEN count(DISTINCT f.order_id) = 0 THEN 0.0 ELSE
    count(DISTINCT CASE WHEN f.ship_days > 5 THEN f.order_id END) * 100.0 / count(DISTINCT f.order_id) END AS late_shipment_pct,
  count(DISTINCT CASE WHEN f.profit < 0 THEN f.order_id END) AS loss_orders,
  CASE WHEN count(DISTINCT f.order_id) = 0 THEN 0.0 ELSE
    count(DISTINCT CASE WHEN f.profit < 0 THEN f.order_id END) * 100.0 / count(DISTINCT f.order_id) END AS loss_order_pct
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY 1
"""


def evaluate_measures(star: Star, measures=CORE_MEASURES + ("profit_status", "late_shipment_pct",
                                                          "loss_order_pct", "sales_intensity"),
                      by=("region", "category"), filters: dict | None = None) -> DataFrame:
    """A report visual's request: the given measures by ``by`` under ``filters``."""
    return evaluate(star, measures, by=by, filters=filters)


def category_yoy_growth_by_year(star: Star) -> DataFrame:
    """Per product category and order year: sales, the prior year's sales and
    year-over-year growth (unrounded; 0 on a missing or zero base, -100 when
    only the prior year sold).  Unmatched products fall under a null category;
    sales without a calendar day are left out."""
    return evaluate(star, ["total_sales", "sales_py", "yoy_growth_pct"],
                    by=["category", "year"]).where(F.col("year").isNotNull())


def time_measures_by_region_quarter(star: Star, segments=("Consumer",)) -> DataFrame:
    """Per customer region and calendar quarter, for customers of ``segments``:
    sales, those of the same quarter a year earlier, to date within the quarter
    and since the beginning.  From a region's first sales on, every quarter has a row."""
    return evaluate(star, ["total_sales", "sales_py", "sales_qtd", "sales_running_total"],
                    by=["region", "year", "quarter"], filters={"segment": list(segments)}
                    ).where(F.col("year").isNotNull())


TIME_MEASURES_BY_REGION_QUARTER_SQL = """
WITH r AS (SELECT trim(c.region, ' ') AS region, d.year * 4 + d.quarter - 1 AS q, f.sales_amount
           FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
           JOIN dim_customer c ON f.customer_key = c.customer_key
           WHERE upper(trim(c.segment, ' ')) = 'CONSUMER'),
cal AS (SELECT DISTINCT year, quarter, year * 4 + quarter - 1 AS q FROM dim_date),
g AS (SELECT region, cal.* FROM (SELECT DISTINCT region FROM r), cal)
SELECT * FROM (
  SELECT g.region, g.year, g.quarter,
         sum(r.sales_amount) FILTER (WHERE r.q = g.q) AS total_sales,
         sum(r.sales_amount) FILTER (WHERE r.q = g.q - 4) AS sales_py,
         sum(r.sales_amount) FILTER (WHERE r.q = g.q) AS sales_qtd,
         sum(r.sales_amount) AS sales_running_total
  FROM g JOIN r ON r.region IS NOT DISTINCT FROM g.region AND r.q <= g.q GROUP BY ALL)
WHERE sales_running_total IS NOT NULL
"""


def date_range_vs_prior_year(star: Star, first: dt.date = dt.date(2025, 2, 10),
                             last: dt.date = dt.date(2025, 3, 15)) -> DataFrame:
    """Per product category: sales from ``first`` through ``last``, those of the
    same days a year earlier with the growth over them, and sales from the
    start of the year through ``last``."""
    return evaluate(star, ["total_sales", "sales_py", "yoy_growth_pct", "sales_ytd"], by=["category"],
                    filters={"full_date": Between(first, last)})


DATE_RANGE_VS_PRIOR_YEAR_SQL = """
SELECT category, total_sales, sales_py,
       CASE WHEN coalesce(sales_py, 0) = 0 THEN 0.0
            ELSE (coalesce(total_sales, 0) - sales_py) / sales_py * 100 END AS yoy_growth_pct, sales_ytd
FROM (SELECT trim(p.category, ' ') AS category,
             sum(f.sales_amount) FILTER (WHERE d.full_date BETWEEN '2025-02-10' AND '2025-03-15') AS total_sales,
             sum(f.sales_amount) FILTER (WHERE d.full_date BETWEEN '2024-02-10' AND '2024-03-15') AS sales_py,
             sum(f.sales_amount) FILTER (WHERE d.full_date BETWEEN '2025-01-01' AND '2025-03-15') AS sales_ytd
      FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
      LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1)
WHERE total_sales IS NOT NULL OR sales_py IS NOT NULL OR sales_ytd IS NOT NULL
"""


def sales_intensity_with_region_slicer(star: Star, year: int = 2025, regions=("North", "East")) -> DataFrame:
    """Each selected region's part of a category's sales in all regions of one
    year: the region slicer chooses the rows shown, not what they are compared with."""
    return evaluate(star, ["total_sales", "sales_intensity"], by=["region", "category"],
                    filters={"year": [year], "region": list(regions)})


SALES_INTENSITY_WITH_REGION_SLICER_SQL = """
WITH s AS (SELECT trim(c.region, ' ') AS region, trim(p.category, ' ') AS category, sum(f.sales_amount) AS total_sales
           FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
           LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
           LEFT JOIN dim_product p ON f.product_key = p.product_key WHERE d.year = 2025 GROUP BY 1, 2),
w AS (SELECT category, sum(total_sales) AS whole FROM s GROUP BY 1)
SELECT s.region, s.category, s.total_sales,
       CASE WHEN coalesce(w.whole, 0) = 0 THEN 0.0 ELSE s.total_sales / w.whole END AS sales_intensity
FROM s JOIN w ON s.category IS NOT DISTINCT FROM w.category WHERE s.region IN ('North', 'East')
"""


CATEGORY_YOY_GROWTH_BY_YEAR_SQL = """
WITH s AS (SELECT trim(p.category, ' ') AS category, d.year, sum(f.sales_amount) AS total
           FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
           LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
firsts AS (SELECT category, min(year) AS first_year FROM s GROUP BY 1),
grid AS (SELECT k.category, y.year FROM firsts k JOIN (SELECT DISTINCT year FROM dim_date) y
         ON y.year >= k.first_year)
SELECT g.category, g.year, a.total AS total_sales, b.total AS sales_py,
       CASE WHEN coalesce(b.total, 0) = 0 THEN 0.0 ELSE (coalesce(a.total, 0) - b.total) / b.total * 100 END
         AS yoy_growth_pct
FROM grid g LEFT JOIN s a ON a.category IS NOT DISTINCT FROM g.category AND a.year = g.year
LEFT JOIN s b ON b.category IS NOT DISTINCT FROM g.category AND b.year = g.year - 1
WHERE a.total IS NOT NULL OR b.total IS NOT NULL
"""
