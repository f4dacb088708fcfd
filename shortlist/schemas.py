"""Declared schemas, keys and limits shared by all jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Stored model names, maximum products per list, decimal places of a stored metric,
# maximum length of a stored ID or model name, and the history lookback in days.
TOP_CTR = "top_ctr"
TOP_PRODUCT = "top_product"
LIST_SIZE = 20
METRIC_DECIMALS = 5
MAX_ID_LENGTH = 20
HISTORY_DAYS = 7

# Event types in the ad log.
CLICK = "click"
IMPRESSION = "impression"

PRODUCT_KEY = ["advertiser_id", "product_id"]
LIST_KEY = ["advertiser_id", "model", "date"]
TEXT_KEY = ["advertiser_id", "product_id", "model"]
STORE_KEY = [*TEXT_KEY, "date"]

ADVERTISER_IDS = build_schema(advertiser_id=TEXT)
ADVERTISER_LISTS = build_schema(advertiser_id=TEXT, list_date=DATE)
ADS_VIEWS = build_schema(advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=DATE)
PRODUCT_VIEWS = build_schema(advertiser_id=TEXT, product_id=TEXT, date=DATE)
RECOMMENDATIONS = build_schema(
    advertiser_id=TEXT, product_id=TEXT, metric=DOUBLE, date=DATE, model=TEXT
)
CTR_RESULT = build_schema(
    advertiser_id=TEXT, product_id=TEXT, ctr=DOUBLE, date=DATE, model=TEXT
)
VIEWS_RESULT = build_schema(
    advertiser_id=TEXT, product_id=TEXT, view_count=LONG, date=DATE, model=TEXT
)
LOG_FILES = build_schema(file_key=TEXT, dataset=TEXT, landed_at=TIMESTAMP, body=TEXT)
API_REQUESTS = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    endpoint=TEXT,
    advertiser_id=TEXT,
    model=TEXT,
)


def _build_staging_schema(result_schema: StructType) -> StructType:
    """Build the staging schema for model results: line and batch IDs plus all fields as strings."""
    return build_schema(
        line_id=LONG, batch_id=LONG, **dict.fromkeys(result_schema.names, TEXT)
    )


LOGS = {"ads_views": ADS_VIEWS, "product_views": PRODUCT_VIEWS}
TABLES = {
    **LOGS,
    "advertiser_ids": ADVERTISER_IDS,
    "advertiser_lists": ADVERTISER_LISTS,
    "log_files": LOG_FILES,
    "recommendations": RECOMMENDATIONS,
    "staged_ctr": _build_staging_schema(CTR_RESULT),
    "staged_views": _build_staging_schema(VIEWS_RESULT),
    "api_requests": API_REQUESTS,
}
