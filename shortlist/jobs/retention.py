"""Store retention: archive date partitions that no endpoint serves anymore."""

from datetime import date, timedelta

from shortlist.functions.dates import DayLike, as_day
from shortlist.schemas import HISTORY_DAYS
from shortlist.sources.store import RecommendationStore
from shortlist.sources.tables import READER_GRACE_PERIOD


def archive_old_dates(
    store: RecommendationStore,
    archive: RecommendationStore,
    today: DayLike,
    retention_days: int = HISTORY_DAYS,
    grace: timedelta = READER_GRACE_PERIOD,
) -> list[date]:
    """Archive the dates before ``today`` minus ``retention_days`` and return them.

    Rows are upserted into the archive before they are deleted from the store. An interruption
    between the two leaves them in both tables, and a rerun completes the move without creating
    duplicates. The store is then purged, with a ``grace`` period for readers of older versions.
    """
    if archive.location == store.location:
        raise ValueError(
            f"the archive must be another table than the store at {store.location}"
        )
    cutoff = as_day(today) - timedelta(retention_days)
    expired_dates = [day for day in store.dates() if day < cutoff]
    if expired_dates:
        store.table.hand_over(
            expired_dates, lambda df: archive.adopt(df, expired_dates)
        )
    store.table.purge(grace)
    return expired_dates
