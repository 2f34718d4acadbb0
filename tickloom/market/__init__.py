"""Analytics on ticks, quotes, daily prices and company reports.

This package handles two kinds of data. A *daily series* has one row per ``symbol`` and
``trade_date``. Its length is bounded by the number of dates, so windows partitioned by symbol are
safe at any table size. Ticks per symbol and stocks per date are unbounded, so they are processed
with aggregations or the sliced operators in ``tickloom.operators``.
"""
