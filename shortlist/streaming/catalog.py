"""Registry of streaming jobs, keyed by name."""

from shortlist.streaming.job import StreamJob
from shortlist.streaming.lists import LiveDailyTopProducts, LiveTopCtr
from shortlist.streaming.logs import ActiveAds, FileIngest
from shortlist.streaming.monitors import DailyFunnel, LookupMonitor, SlidingClickRates
from shortlist.streaming.publish import LivePublisher

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "active-ads": ActiveAds,
    "top-ctr": LiveTopCtr,
    "daily-top-products": LiveDailyTopProducts,
    "sliding-click-rates": SlidingClickRates,
    "daily-funnel": DailyFunnel,
    "file-ingest": FileIngest,
    "publish": LivePublisher,
    "lookup-monitor": LookupMonitor,
}
