"""Calendar columns and observed US federal holidays, for any year."""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.columns import ColumnOrName

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)

# US federal holidays on a fixed date: month, day, first year.
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, None),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, None),
    "Veterans Day": (11, 11, None),
    "Christmas Day": (12, 25, None),
}

# US federal holidays on the first given weekday on or after a date: month, day, weekday, first year.
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY, 1986),
    "Washington's Birthday": (2, 15, MONDAY, None),
    "Memorial Day": (5, 25, MONDAY, None),
    "Labor Day": (9, 1, MONDAY, None),
    "Columbus Day": (10, 8, MONDAY, None),
    "Thanksgiving Day": (11, 22, THURSDAY, None),
}


def _observed_holiday_rules() -> Iterator[tuple[date, int, int | None]]:
    """Yield (date, weekday, first year) for each month, day and weekday combination that is an observed holiday."""
    reference_year = 2001
    for month, day, first_year in FIXED_HOLIDAYS.values():
        holiday_date = date(reference_year, month, day)
        yield holiday_date - timedelta(days=1), FRIDAY, first_year
        yield holiday_date + timedelta(days=1), MONDAY, first_year
        for weekday in range(MONDAY, SATURDAY):
            yield holiday_date, weekday, first_year
    for month, day, weekday, first_year in FLOATING_HOLIDAYS.values():
        for day_offset in range(7):
            yield date(reference_year, month, day + day_offset), weekday, first_year


def holiday_flag(ts: ColumnOrName) -> Column:
    """Return 1 on an observed holiday, else 0. Saturday holidays are observed on Friday, Sunday ones on Monday.

    The rules are keyed by month, day and weekday, so a literal map replaces a join to a holiday table.
    """
    entries = (
        f"{day:%m%d}{weekday}, {first_year or 0}"
        for day, weekday, first_year in _observed_holiday_rules()
    )
    first_year_map = F.expr(f"map({', '.join(entries)})")
    first_year = F.try_element_at(
        first_year_map, F.month(ts) * 1000 + F.dayofmonth(ts) * 10 + F.weekday(ts)
    )
    return F.when(F.year(ts) >= first_year, 1).otherwise(0)


def week_hour(ts: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    return F.weekday(ts) * 24 + F.hour(ts)


def calendar_columns(ts: ColumnOrName) -> dict[str, Column]:
    """Return the calendar features, keyed by column name. Monday is day 0 and weeks are ISO weeks."""
    return {
        "hour_of_day": F.hour(ts),
        "day_of_week": F.weekday(ts),
        "month": F.month(ts),
        "day_of_year": F.dayofyear(ts),
        "week_of_year": F.weekofyear(ts),
        "is_weekend": (F.weekday(ts) >= SATURDAY).cast("int"),
        "is_holiday": holiday_flag(ts),
    }
