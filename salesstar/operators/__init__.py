"""Reusable relational building blocks over the star.

* ``dimensions`` joining cleansed dimension attributes, semi-join selections
* ``aggregates`` two-level distinct order counts, per-key pre-aggregation
* ``calendar``   calendar month spine and one-row totals
* ``ranking``    exact dense ranks over groups of any size
"""
