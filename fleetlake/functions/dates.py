"""Day keys: the day of an uploaded file and the date of a partition folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_day(source_file: Column) -> Column:
    """The upload day that begins a raw file's name (``yyyy-MM-dd-...json``)."""
    name = F.regexp_extract(source_file, r"([^/]*)$", 1)
    return F.try_to_date(F.substring(name, 1, 10), "yyyy-MM-dd")


def date_key(day: Column) -> Column:
    """Zero-padded ``yyyyMMdd`` text of a date; sorts like the date."""
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
    )


def partition_date(year: Column, month: Column, day: Column) -> Column:
    """Date named by year, month and day partition values, padded or not.

    Accepts strings or integers; a combination that is not a valid date is
    null rather than an error.
    """
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    return F.try_to_date(text, "y-M-d")
