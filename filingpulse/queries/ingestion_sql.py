"""DuckDB SQL reference implementations of the ingestion queries that need no XML parsing."""

ITEM_CODE_EVENT_TYPES = """
WITH derived AS (
    SELECT DISTINCT record_id, f.item_code, f.event_type AS given_event_type,
        CASE WHEN coalesce(trim(f.item_code, ' '), '') IN ('', 'UNKNOWN') THEN 'UNKNOWN'
            ELSE coalesce(c.event_type, 'OTHER') END AS event_type
    FROM filings f LEFT JOIN item_codes c ON c.item_code = trim(f.item_code, ' ')
)
SELECT *, given_event_type IS DISTINCT FROM event_type AS differs FROM derived"""

RECORD_FINGERPRINTS = """
WITH keyed AS (
    SELECT DISTINCT record_id, arrived_at,
        md5(trim(cik, ' ') || '|' || trim(accession_number, ' ')) AS fingerprint
    FROM filings WHERE trim(cik, ' ') <> '' AND trim(accession_number, ' ') <> ''
)
SELECT record_id, fingerprint,
    row_number() OVER (PARTITION BY fingerprint ORDER BY arrived_at, record_id) = 1 AS is_first
FROM keyed"""

UNSEEN_FILINGS = """
SELECT filing_id, record_id, company_name, cik, form_type, filed_date, filed_datetime,
    accession_number, filing_url, item_code, event_type, ingested_at
FROM filings ANTI JOIN seen_filings USING (filing_id)
WHERE filing_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY filing_id ORDER BY nullif(ingested_at, '') NULLS LAST, record_id) = 1"""
