"""Analytical queries and report datasets over the star.

Every function takes a :class:`~salesstar.star.Star` (plus parameters) and
returns a lazy DataFrame.  Modules:

* ``trends``        month / quarter trends and calendar time comparisons
* ``customers``     retention, customer scores and products bought together
* ``rankings``      product and customer rankings, top-N tables
* ``breakdowns``    sales by region, segment, category, ship mode, payment, discount
* ``measures``      the report's named measures at any grouping and selection
* ``time_measures`` prior-period, to-date and running-total measures at any grouping
* ``quality``       data-quality checks of the loaded star, calendar checks
* ``publish``       published row-level views and their previews
* ``reports``       datasets behind the report pages (KPI cards, charts, titles)
* ``refresh``       full refresh of the star, views and report datasets
* ``loading``       loading, cleansing, deduplicating and refreshing the star
* ``feed``          validating and merging the raw text order feed
* ``approximate``   approximate distinct counts, percentiles and heavy hitters

Each query that has an exact statement of its result carries it as DuckDB
SQL in a module constant named after the query (``..._SQL``); the tests run
both and compare.
"""
