"""Generate a folder of synthetic inputs for trying the library without real logs."""

from pyspark.sql import SparkSession

from shortlist.jobs.exports import export_log
from shortlist.schemas import LOGS
from shortlist.sources.csv_files import write_csv
from shortlist.sources.files import Folder
from shortlist.sources.inputs import Inputs
from shortlist.sources.synthetic import SyntheticLogs


def write_inputs(spark: SparkSession, logs: SyntheticLogs, folder: str) -> Inputs:
    """Write the three inputs of a daily run as CSV, with the logs sorted by date.

    Raises ``FileExistsError`` if any of them already exists, since it may contain real data.
    """
    root = Folder(spark, folder)
    filenames = [
        f"{name}.{ext}"
        for name in ("advertiser_ids", *LOGS)
        for ext in ("csv", "parquet")
    ]
    if existing := list(filter(root.has, filenames)):
        raise FileExistsError(f"{folder} already has {', '.join(existing)}")
    write_csv(logs.advertiser_ids(spark), f"{folder}/advertiser_ids.csv", replace=False)
    export_log(logs.product_views(spark), f"{folder}/product_views.csv", replace=False)
    export_log(logs.ads_views(spark), f"{folder}/ads_views.csv", replace=False)
    return Inputs(spark, folder, "csv")
