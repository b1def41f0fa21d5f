"""DuckDB reference SQL for the data quality queries."""

from filingpulse.queries.layers_sql import BRONZE_DOCUMENTS, TIMED_FILINGS
from filingpulse.schemas import RAW_FIELDS

COMPACTION_BY_MONTH = f"""WITH {BRONZE_DOCUMENTS}
SELECT strftime(modified_at, '%Y-%m') AS saved_month, count(*) AS files_read,
    count(*) FILTER (root_type = 'OBJECT') AS lines_written,
    files_read - lines_written AS files_set_aside, sum(strlen(content))::BIGINT AS source_bytes
FROM documents GROUP BY saved_month"""

BRONZE_STREAM_RECONCILIATION = f"""WITH {BRONZE_DOCUMENTS}, in_files AS (
    SELECT filing_id, count(*) AS files,
        list_sort(list(DISTINCT if(event_json_type = 'STRING', event_type, 'UNKNOWN'))) AS types
    FROM judged WHERE id_type = 'STRING' AND filing_id <> '' GROUP BY filing_id
), in_stream AS (
    SELECT filing_id, count(DISTINCT record_id) AS records,
        list_sort(list(DISTINCT coalesce(event_type, 'UNKNOWN'))) AS types
    FROM filings WHERE filing_id <> '' GROUP BY filing_id
)
SELECT filing_id, coalesce(files, 0) AS file_count, coalesce(records, 0) AS record_count,
    CASE WHEN records IS NULL THEN 'BRONZE_ONLY' WHEN files IS NULL THEN 'STREAM_ONLY'
        WHEN in_files.types = in_stream.types THEN 'MATCH' ELSE 'CONFLICT' END AS status
FROM in_files FULL JOIN in_stream USING (filing_id)"""

SCHEMA_DRIFT = f"""WITH {BRONZE_DOCUMENTS}
SELECT json_key, json_type, count(*) AS file_count, min(modified_at) AS first_seen,
    max(modified_at) AS last_seen, json_type = 'STRING' AND json_key IN {RAW_FIELDS} AS is_expected
FROM members GROUP BY json_key, json_type"""

RECORD_VIOLATIONS = """
WITH records AS (
    SELECT DISTINCT *,
        try_strptime(regexp_extract(filed_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), '%Y-%m-%d') AS day
    FROM filings
)
SELECT record_id, 'BAD_FILING_ID' AS violation FROM records
WHERE NOT regexp_full_match(coalesce(filing_id, ''), '[0-9a-f]{32}')
UNION ALL SELECT record_id, 'BAD_CIK' FROM records
WHERE NOT regexp_full_match(coalesce(cik, ''), '[0-9]{10}')
UNION ALL SELECT record_id, 'BAD_DATE' FROM records WHERE day IS NULL
UNION ALL SELECT record_id, 'UNLISTED_EVENT' FROM records
ANTI JOIN event_taxonomy USING (event_type)
UNION ALL SELECT record_id, 'FUTURE_DATE' FROM records WHERE day > arrived_at::DATE
UNION ALL SELECT record_id, 'NO_COMPANY' FROM records
WHERE trim(coalesce(company_name, ''), ' ') = ''
UNION ALL SELECT record_id, 'NOT_8K' FROM records WHERE form_type NOT IN ('8-K', '8-K/A')"""

DETECTION_LATENCY = f"""WITH {TIMED_FILINGS}, days AS (
    SELECT arrived_at::DATE AS arrival_day, count(*) AS n,
        list_sort(list(floor((epoch_us(arrived_at) - epoch_us(published_at)) / 1e6)::BIGINT)) AS s
    FROM kept GROUP BY arrival_day
)
SELECT arrival_day, n AS filing_count, s[(n + 1) // 2] AS p50_seconds,
    s[(19 * n + 19) // 20] AS p95_seconds, s[n] AS max_seconds,
    len([x FOR x IN s IF x BETWEEN 0 AND 600]) AS on_time_count
FROM days"""

_RESENT_FIELDS = [name for name in RAW_FIELDS if name not in ("cik", "filing_id")]
_CHANGES_PER_FIELD = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, count(*) AS resent_count,
        count(*) FILTER (a.{name} IS DISTINCT FROM z.{name}) AS changed_count
    FROM (FROM versions WHERE version = 1 AND total > 1) a
    JOIN (FROM versions WHERE version = total) z USING (cik, filing_id)"""
    for name in _RESENT_FIELDS
)

RESEND_CHANGES = f"""WITH versions AS (
    SELECT *, count(*) OVER (PARTITION BY cik, filing_id) AS total,
        row_number() OVER (PARTITION BY cik, filing_id ORDER BY arrived_at, record_id) AS version
    FROM (SELECT DISTINCT * FROM filings) WHERE cik <> '' AND filing_id <> ''
)
SELECT *, changed_count / nullif(resent_count, 0) AS changed_share FROM ({_CHANGES_PER_FIELD})"""
