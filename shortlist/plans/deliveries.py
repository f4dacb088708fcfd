"""Ingestion and auditing of raw CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from shortlist.jobs.ingest import LogWarehouse
from shortlist.operators import deliveries
from shortlist.plans.common_sql import DELIVERED_LINES_CTES
from shortlist.sources.inputs import Inputs
from shortlist.sources.scratch import create_scratch_dir, write_and_reread


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV deliveries into one typed table per log, and return their records.

    Schemas vary by producer, so columns are mapped using each file's header, and ids are kept
    as unmodified strings. Each record keeps its source file and line number, malformed input is
    quarantined, and loading is idempotent.
    """
    warehouse = LogWarehouse(spark, create_scratch_dir(spark, "warehouse"))
    warehouse.load(Inputs(spark, data_dir).log_files)
    return warehouse.records()


DELIVERED_RECORDS_SQL = (
    f"WITH {DELIVERED_LINES_CTES} SELECT * EXCLUDE (landed_at) FROM records"
)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed files and lines, and return the rows read back from the quarantine.

    Each row has the location, raw text and rejection reason so the producer can fix it:
    ``bad_header`` for a whole file, ``bad_quoting`` or ``too_many_fields`` for a line.
    """
    rejected = deliveries.read_rejected_lines(Inputs(spark, data_dir).log_files)
    return write_and_reread(
        rejected, f"{create_scratch_dir(spark, 'report')}/quarantine"
    )


REJECTED_LINES_SQL = f"""
WITH {DELIVERED_LINES_CTES}
SELECT file_key, 1 AS line_no, dataset, 'bad_header' AS reason, header AS line_text
FROM headers WHERE NOT accepted
UNION ALL
SELECT file_key, line_no, dataset, if(fields IS NULL, 'bad_quoting', 'too_many_fields'), line_text
FROM data_lines WHERE accepted AND (fields IS NULL OR len(fields) > len(names))"""


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check deliveries for missing or extra columns, empty files and duplicate files.

    A file redelivered under a new name would be double-counted, so ``copy_of`` identifies the
    earliest file in the same log with identical content. Run this before loading.
    """
    return deliveries.audit_files(Inputs(spark, data_dir).log_files)


FILE_AUDIT_SQL = f"""
WITH {DELIVERED_LINES_CTES}
SELECT file_key, dataset,
       len([n FOR n IN needed IF NOT list_contains(names, n)])::INTEGER AS missing_columns,
       len([n FOR n IN names IF NOT list_contains(needed, n)])::INTEGER AS extra_columns,
       (SELECT count(*) FROM data_lines d WHERE d.file_key = h.file_key) AS data_lines,
       nullif(first(file_key) OVER (PARTITION BY dataset, body ORDER BY landed_at, file_key),
              file_key) AS copy_of
FROM headers h"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and files by log, landing date and delay in days.

    A run only includes records that have already landed, so this shows how much late-arriving
    data each run missed. Records without a valid date have a null delay.
    """
    return deliveries.compute_delivery_delays(Inputs(spark, data_dir).log_files)


DELIVERY_DELAYS_SQL = f"""
WITH {DELIVERED_LINES_CTES}
SELECT dataset, landed_at::DATE AS landing_date, (landed_at::DATE - date)::INTEGER AS delay_days,
       count(*) AS record_count, count(DISTINCT file_key) AS file_count
FROM records GROUP BY ALL"""
