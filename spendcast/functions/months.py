"""Month parameters given as 'YYYY-MM' text.

Month arithmetic on parameters happens on the driver: the results are
literals, so Catalyst folds them and pushes cut-offs into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt


def parse_month(year_month: str) -> dt.date:
    """First day of the month named by 'YYYY-MM'."""
    year, month = year_month.split("-")
    return dt.date(int(year), int(month), 1)


def format_month(day: dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


def shift_month(year_month: str, months: int) -> str:
    """The month `months` later (negative for earlier)."""
    day = parse_month(year_month)
    index = day.year * 12 + (day.month - 1) + months
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Every month from `first` to `last`, both included."""
    start, end = parse_month(first), parse_month(last)
    if end < start:
        raise ValueError(f"first month {first} is after last month {last}")
    count = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(first, i) for i in range(count)]
