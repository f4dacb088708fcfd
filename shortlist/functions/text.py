"""Predicates for ids and other strings. Values are never trimmed, case-folded or normalized."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.schemas import CLICK, MAX_ID_LENGTH


def all_non_empty(*columns: str) -> Column:
    """Return true if all columns are non-null and non-empty. Never returns null."""
    return reduce(
        and_, (F.col(name).isNotNull() & (F.col(name) != "") for name in columns)
    )


def too_long(*columns: str) -> Column:
    """Return true if any column exceeds the store's limit in code points. Never returns null."""

    def is_too_long(name: str) -> Column:
        # Check byte length first: it needs no string scan and short-circuits almost every case.
        exceeds_in_bytes = F.col(name).isNotNull() & (
            F.octet_length(name) > MAX_ID_LENGTH
        )
        return exceeds_in_bytes & (F.length(name) > MAX_ID_LENGTH)

    return reduce(or_, map(is_too_long, columns))


def is_click(event_type_col: str = "type") -> Column:
    """Return true if the event type is exactly ``click``, and false otherwise, including for null."""
    return F.col(event_type_col).eqNullSafe(CLICK)
