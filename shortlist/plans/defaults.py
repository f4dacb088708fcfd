"""Default date ranges and parameters for the named queries."""

from datetime import date

from shortlist.functions.dates import SERVING_DELAY_DAYS, DateSpan

# The logical dates of the daily schedule, and the days on which their lists are served.
SCHEDULE = DateSpan(date(2024, 11, 20), date(2024, 12, 19))
SERVING_SPAN = SCHEDULE.shifted(SERVING_DELAY_DAYS)
LAST_WEEK = DateSpan.ending(SCHEDULE.last, 7)

TODAY = date(2024, 12, 16)
RERUN_DAY = "2024-11-26 00:00:00"
ADVERTISER_ID = "H7QK2M9XW4RT6ZB3NV8D"
