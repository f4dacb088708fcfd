"""Measure time in days with log coverage, so an outage is not mistaken for a drop in traffic."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.operators.activity import filter_active
from shortlist.operators.merges import sum_by

# Days below this fraction of typical daily volume are considered unlogged; their rows are noise.
_MIN_VOLUME_SHARE = 0.02
# Gaps are skipped only within this many recent logged days. Older rows have negligible weight.
_RECENT_DAYS = 60


@dataclass(frozen=True)
class LoggedDays:
    """The days before ``cut_off`` that a log covers, newest first."""

    cut_off: date
    days: list[date]

    @classmethod
    def of(
        cls, events: DataFrame, advertisers: DataFrame, measure: str, cut_off: date
    ) -> "LoggedDays":
        """Find the days on which active advertisers' total ``measure`` meets the volume threshold."""
        past_events = events.filter((F.col("date") < cut_off) & (F.col(measure) > 0))
        daily_totals = filter_active(
            sum_by(past_events, ["advertiser_id", "date"], [measure]), advertisers
        )
        volumes = dict(sum_by(daily_totals, ["date"], [measure]).collect())
        # Use the volume-weighted mean of daily volumes, which is robust to near-empty days.
        typical_volume = sum(volume**2 for volume in volumes.values()) / max(
            1, sum(volumes.values())
        )
        logged = (
            day
            for day, volume in volumes.items()
            if volume >= _MIN_VOLUME_SHARE * typical_volume
        )
        return cls(cut_off, sorted(logged, reverse=True))

    def age(self) -> Column:
        """Return each row's age in logged days: 1 for the latest, 2 for the one before, and so on.

        Rows from unlogged days are kept and take the age of the preceding logged day. From the
        cutoff onwards, ages are 0, -1, ... in calendar days.
        """
        age = F.datediff(F.lit(self.cut_off), "date")
        for later, earlier in pairwise([self.cut_off, *self.days[:_RECENT_DAYS]]):
            if gap := (later - earlier).days - 1:
                days_between = F.greatest(
                    F.datediff(F.lit(later), "date") - 1, F.lit(0)
                )
                age -= F.least(days_between, F.lit(gap))
        return age
