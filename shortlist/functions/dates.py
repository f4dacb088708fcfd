"""Date parsing and calendar helpers for the daily schedule."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.schemas import HISTORY_DAYS

# A run's recommendations are served on the day after its logical date.
SERVING_DELAY_DAYS = 1

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

DayLike = date | datetime | str


def as_day(value: DayLike) -> date:
    """Convert a date, datetime, or ISO date or timestamp string to a date."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    return value.date() if isinstance(value, datetime) else value


def serving_day(logical_date: DayLike) -> date:
    """Return the serving date of the run for ``logical_date``."""
    return as_day(logical_date) + timedelta(SERVING_DELAY_DAYS)


def date_or_today(day: DayLike | None) -> Column:
    """Return ``day`` as a date column, defaulting to the session's current date."""
    return F.current_date() if day is None else F.lit(as_day(day))


def history_start(today: Column, days: int = HISTORY_DAYS) -> Column:
    """Return the start date of the history window relative to ``today``."""
    return F.date_sub(today, days)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date, returning null if invalid.

    The string is trimmed and then truncated at the first space or ``T``, so a time or time zone
    never shifts the date.
    """
    date_str = F.substring_index(F.substring_index(F.trim(text), " ", 1), "T", 1)
    return F.coalesce(
        parse_iso_date(date_str),
        parse_iso_date(F.regexp_replace(date_str, _US_DATE_PATTERN, "$3-$1-$2")),
    )


@dataclass(frozen=True)
class DateSpan:
    """An inclusive range of dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the span starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def ending(cls, end_date: date, num_days: int) -> DateSpan:
        """Create a range of ``num_days`` days ending on ``end_date``, inclusive."""
        return cls(end_date - timedelta(num_days - 1), end_date)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        """Return all dates in the range in ascending order."""
        return [self.first + timedelta(offset) for offset in range(len(self))]

    def shifted(self, days: int) -> DateSpan:
        """Return the range shifted by the given number of days."""
        return DateSpan(self.first + timedelta(days), self.last + timedelta(days))

    def previous(self) -> DateSpan:
        """Return the immediately preceding range of the same length."""
        return self.shifted(-len(self))

    def contains(self, column: str = "date") -> Column:
        """Return a predicate testing whether the date column falls within the range."""
        return F.col(column).between(self.first, self.last)

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per date in the range."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))
