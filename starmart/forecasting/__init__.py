"""Monthly revenue time series and forecasting.

A *series* is a DataFrame with the `by` grouping columns, `year_month` and `revenue`, with at most
one row per group and month, as returned by `revenue_by_month`. Each series spans its own first to
last month, and missing months are treated as zero. A single query plan handles any number of
series. Series length is bounded by the date range, regardless of the number of order lines.

Functions that accept `through` use it as the cutoff month for every series: later months are
ignored, and series that end earlier are padded with zeros.
"""
