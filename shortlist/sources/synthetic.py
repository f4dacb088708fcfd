"""Synthetic inputs of any size, for load tests and for demos that must not expose real traffic.

Values are derived from a hash of the seed and the row ID, so generation needs no joins or
shuffles and is deterministic regardless of partitioning or retries.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan
from shortlist.schemas import CLICK, IMPRESSION

# Advertiser IDs are 20 characters from [A-Z0-9]; product IDs are 6 characters from [a-z0-9].
ADVERTISER_ID_LENGTH = 20
PRODUCT_ID_LENGTH = 6

_RADIX = 36
_DIGITS_PER_HASH = 10
_FRACTION_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class SyntheticLogs:
    """A configurable dataset generator. Traffic is uniform over advertisers, products and days."""

    active_advertisers: int = 20
    inactive_advertisers: int = 5
    products_per_advertiser: int = 100
    days: DateSpan = DateSpan(date(2024, 11, 20), date(2024, 12, 19))
    view_rows: int = 100_000
    ad_rows: int = 100_000
    click_share: float = 0.01
    seed: int = 4

    @property
    def all_advertisers(self) -> int:
        """The number of advertisers with traffic."""
        return self.active_advertisers + self.inactive_advertisers

    def advertisers(self, spark: SparkSession) -> DataFrame:
        """Generate all advertisers with an ``is_active`` flag."""
        index = F.col("id")
        return spark.range(self.all_advertisers).select(
            self._advertiser_id(index),
            (index < self.active_advertisers).alias("is_active"),
        )

    def advertiser_ids(self, spark: SparkSession) -> DataFrame:
        """Generate the IDs of the active advertisers."""
        return self.advertisers(spark).filter("is_active").select("advertiser_id")

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Generate the product catalog for all advertisers."""
        advertiser_index = F.call_function(
            "div", F.col("id"), F.lit(self.products_per_advertiser)
        )
        product_index = F.col("id") - advertiser_index * self.products_per_advertiser
        return spark.range(self.all_advertisers * self.products_per_advertiser).select(
            self._advertiser_id(advertiser_index),
            product_index.alias("product_index"),
            self._product_id(advertiser_index, product_index),
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Generate one row for each date covered by the logs."""
        return spark.range(1).select(self.days.each_day().alias("date"))

    def product_views(self, spark: SparkSession) -> DataFrame:
        """Generate the site log of product views."""
        return spark.range(self.view_rows).select(self._event("view"))

    def ads_views(self, spark: SparkSession) -> DataFrame:
        """Generate the ad log of impressions and clicks."""
        advertiser_id, product_id, event_date = self._event("ad")
        is_click = (
            self._draw(_FRACTION_RESOLUTION, "click", F.col("id"))
            < self.click_share * _FRACTION_RESOLUTION
        )
        event_type = F.when(is_click, CLICK).otherwise(IMPRESSION).alias("type")
        return spark.range(self.ad_rows).select(
            advertiser_id, product_id, event_type, event_date
        )

    def _event(self, log_name: str) -> list[Column]:
        row_id = F.col("id")
        advertiser_index = self._draw(
            self.all_advertisers, f"{log_name} advertiser", row_id
        )
        product_index = self._draw(
            self.products_per_advertiser, f"{log_name} product", row_id
        )
        day_offset = self._draw(len(self.days), f"{log_name} day", row_id).cast("int")
        return [
            self._advertiser_id(advertiser_index),
            self._product_id(advertiser_index, product_index),
            F.date_add(F.lit(self.days.first), day_offset).alias("date"),
        ]

    def _advertiser_id(self, index: Column) -> Column:
        return self._digits(ADVERTISER_ID_LENGTH, "advertiser", index).alias(
            "advertiser_id"
        )

    def _product_id(self, advertiser_index: Column, product_index: Column) -> Column:
        digits = self._digits(
            PRODUCT_ID_LENGTH, "product", advertiser_index, product_index
        )
        return F.lower(digits).alias("product_id")

    def _digits(self, length: int, salt: str, *cols: Column) -> Column:
        """Generate ``length`` uniformly distributed base-36 digits, using one hash per chunk."""
        chunks = []
        for start in range(0, length, _DIGITS_PER_HASH):
            width = min(_DIGITS_PER_HASH, length - start)
            value = self._draw(_RADIX**width, f"{salt} {start}", *cols)
            chunks.append(F.lpad(F.conv(value.cast("string"), 10, _RADIX), width, "0"))
        return F.concat(*chunks)

    def _draw(self, upper_bound: int, salt: str, *cols: Column) -> Column:
        """Hash the seed, ``salt`` and ``cols`` to a uniform integer in ``[0, upper_bound)``."""
        return F.pmod(
            F.xxhash64(F.lit(self.seed), F.lit(salt), *cols), F.lit(upper_bound)
        )
