"""Common table expressions and SQL helpers shared by the DuckDB reference queries."""


def round_sql(expr: str) -> str:
    """Return SQL that rounds the exact binary value of ``expr`` to five decimal places."""
    return f"printf('%.5f', ({expr})::DOUBLE)::DOUBLE"


def calendar_sql(start_date: str, end_date: str) -> str:
    """Return SQL for a date spine with one ``day`` per date from ``start_date`` to ``end_date``."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT generate_series::DATE AS day FROM {series})"


def rank_sql(score: str, partition_by: str = "advertiser_id") -> str:
    """Return SQL for a product's rank within its list."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {score} DESC, product_id)::INTEGER"


EVENT_COUNTS_CTES = """
active AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id <> ''),
ads AS (
    SELECT advertiser_id, product_id, date, (type IS NOT DISTINCT FROM 'click')::INTEGER AS click
    FROM ads_views SEMI JOIN active USING (advertiser_id) WHERE product_id <> ''),
views AS (
    SELECT advertiser_id, product_id, date
    FROM product_views SEMI JOIN active USING (advertiser_id) WHERE product_id <> ''),
ad_counts AS (
    SELECT advertiser_id, product_id, count(*) AS ad_rows, sum(click)::BIGINT AS click_count,
           sum(click) / count(*) AS ctr
    FROM ads GROUP BY ALL),
view_counts AS (SELECT advertiser_id, product_id, count(*) AS view_count FROM views GROUP BY ALL)"""

MODEL_LISTS_CTES = f"""{EVENT_COUNTS_CTES},
scores AS (
    SELECT advertiser_id, product_id, 'top_ctr' AS model, ctr AS score FROM ad_counts
    UNION ALL
    SELECT advertiser_id, product_id, 'top_product', view_count FROM view_counts),
lists AS (
    SELECT *, {round_sql("score")} AS metric, {rank_sql("score", "advertiser_id, model")} AS place
    FROM scores QUALIFY place <= 20),
storable_lists AS (
    SELECT * FROM lists WHERE NOT EXISTS (
        SELECT 1 FROM lists WHERE length(advertiser_id) > 20 OR length(product_id) > 20))"""

DELIVERED_LINES_CTES = r"""
files AS (
    SELECT *, CASE dataset WHEN 'ads_views' THEN ['advertiser_id', 'product_id', 'type', 'date']
                           ELSE ['advertiser_id', 'product_id', 'date'] END AS needed,
           regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM log_files WHERE dataset IN ('ads_views', 'product_views')),
raw_lines AS (
    SELECT file_key, generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS line_text
    FROM files),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM raw_lines),
headers AS (
    SELECT file_key, dataset, landed_at, body, needed, line_text AS header,
           CASE WHEN line_text = '' OR fields IS NULL THEN [] ELSE fields END AS names,
           list_has_all(names, needed) AS accepted
    FROM files JOIN lines USING (file_key) WHERE line_no = 1),
data_lines AS (
    SELECT * EXCLUDE (body) FROM headers JOIN lines USING (file_key)
    WHERE line_no > 1 AND line_text <> ''),
records AS (
    SELECT file_key, line_no, dataset, landed_at,
           nullif(fields[list_position(names, 'advertiser_id')], '') AS advertiser_id,
           nullif(fields[list_position(names, 'product_id')], '') AS product_id,
           CASE WHEN dataset = 'ads_views'
                THEN nullif(fields[list_position(names, 'type')], '') END AS type,
           CASE WHEN regexp_full_match(fields[list_position(names, 'date')], '\d{4}-\d\d-\d\d')
                 AND fields[list_position(names, 'date')] >= '0001'
                THEN try_cast(fields[list_position(names, 'date')] AS DATE) END AS date
    FROM data_lines WHERE accepted AND len(fields) <= len(names))"""

STAGED_LINES_CTES = rf"""
staged AS (
    SELECT 'staged_ctr' AS source, line_id, batch_id, advertiser_id, product_id,
           ctr AS score_text, date AS date_text, model
    FROM staged_ctr
    UNION ALL
    SELECT 'staged_views', line_id, batch_id, advertiser_id, product_id, view_count, date, model
    FROM staged_views),
trimmed AS (
    SELECT *, trim(score_text, ' ') AS number,
           regexp_extract(trim(date_text, ' '), '^[^ T]*') AS day
    FROM staged),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(number AS DOUBLE))
                THEN try_cast(number AS DOUBLE) END AS score,
           CASE WHEN contains(day, '0000') THEN NULL
                WHEN regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') THEN try_cast(day AS DATE)
                WHEN regexp_full_match(day, '\d\d/\d\d/\d\d\d\d')
                THEN try_strptime(day, '%m/%d/%Y')::DATE END AS date
    FROM trimmed),
checked AS (
    SELECT *, {round_sql("score")} AS metric, CASE
        WHEN NOT coalesce(advertiser_id <> '' AND product_id <> '' AND model <> '', false)
            THEN 'missing_key'
        WHEN score IS NULL THEN 'bad_metric'
        WHEN date IS NULL THEN 'bad_date'
        WHEN greatest(length(advertiser_id), length(product_id), length(model)) > 20
            THEN 'too_long' END AS reason
    FROM parsed),
valid AS (SELECT * FROM checked WHERE reason IS NULL OR reason = 'too_long'),
committed_rows AS (
    SELECT * FROM valid
    WHERE batch_id NOT IN (SELECT batch_id FROM valid WHERE reason IS NOT NULL))"""


def latest_rows_sql(source: str) -> str:
    """Return SQL that deduplicates the validated rows in ``source``, keeping the latest per key."""
    return f"""
    SELECT advertiser_id, product_id, metric, date, model FROM {source}
    QUALIFY row_number() OVER (PARTITION BY advertiser_id, product_id, model, date
                               ORDER BY batch_id DESC, source = 'staged_ctr', line_id DESC) = 1"""


def upsert_sql(source: str) -> str:
    """Return SQL for the contents of the store after upserting the ``source`` table."""
    return f"""
    SELECT * FROM {source}
    UNION ALL BY NAME
    SELECT * FROM recommendations ANTI JOIN {source} USING (advertiser_id, product_id, model, date)"""


API_CALLS_CTES = """
calls AS (SELECT DISTINCT *, requested_at::DATE AS day FROM api_requests),
lookups AS (SELECT * FROM calls WHERE endpoint = 'recommendations')"""
