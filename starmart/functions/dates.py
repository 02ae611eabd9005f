"""Calendar expressions. They operate on dates, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(date: Column) -> dict[str, Column]:
    """Return the `year`, `month` and `day` of a date as a mapping for `DataFrame.withColumns`."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def month_number(date: Column) -> Column:
    """Return the number of months since year 0, for computing differences in months."""
    return F.year(date) * 12 + F.month(date) - 1
