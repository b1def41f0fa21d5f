"""DuckDB reference SQL for the batch pipeline queries."""

from filingpulse import schemas
from filingpulse.queries.layers_sql import (
    ACTION_EXPR,
    BRONZE_DOCUMENTS,
    EVENT_TEXTS,
    GOLD,
    GOLD_FROM_FILES,
    SIGNAL_EXPR,
    build_lexicon_score_ctes,
)

SILVER_FROM_FILES = f"""WITH {GOLD_FROM_FILES}
SELECT {", ".join(schemas.SILVER.names)} FROM (SELECT *, 'glue-etl-v1' AS etl_version FROM gold)"""

BRONZE_REJECTS = f"""WITH {BRONZE_DOCUMENTS}
SELECT file_path, reason, content FROM judged WHERE reason IS NOT NULL"""

STAGE_COUNTS = f"""WITH {GOLD_FROM_FILES}
SELECT (SELECT count(*) FROM bronze_files) AS files_listed,
    (SELECT count(*) FROM documents) AS files_read,
    (SELECT count(reason) FROM judged) AS files_rejected,
    count(*) AS silver_rows, count(*) AS gold_rows,
    count(*) FILTER (NOT fell_back) AS classified_rows, count(*) FILTER (fell_back) AS fallback_rows
FROM gold"""

GOLD_FROM_REPLIES = f"WITH {GOLD} SELECT {', '.join(schemas.GOLD.names)} FROM gold"

GOLD_FROM_LEXICON = f"""WITH {EVENT_TEXTS}, unscored AS (
    SELECT * EXCLUDE (sentiment_label, sentiment_confidence) FROM event_texts WHERE period <> ''
), {build_lexicon_score_ctes("unscored", "left(whole_text, 4800)")}
SELECT filing_id, company_name, cik, event_type, filed_date, severity_score, sentiment_label,
    sentiment_confidence, {SIGNAL_EXPR} AS trading_signal, {ACTION_EXPR} AS recommended_action
FROM scored"""

SIGNAL_SUMMARY_FROM_FILES = f"""WITH {GOLD_FROM_FILES}
SELECT trading_signal, recommended_action, count(*) AS filing_count,
    avg(confidence_pct) AS avg_confidence_pct, avg(severity_score) AS avg_severity
FROM gold GROUP BY ALL"""

LATEST_GOLD_PER_FILING = f"""WITH {GOLD}
SELECT filing_id, record_id,
    count(DISTINCT record_id) OVER (PARTITION BY filing_id) AS version_count, company_name, cik,
    event_type, severity_score, trading_signal, recommended_action, filing_year, filing_month
FROM gold WHERE filing_id <> ''
QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY arrived_at DESC, record_id DESC) = 1"""

MONTHS_AFTER_REFRESH = f"""WITH {GOLD}
SELECT filing_year, filing_month, count(*) FILTER (arrived_at < '2026-07-01') AS stored_rows,
    count(*) FILTER (arrived_at >= '2026-07-01') AS new_rows,
    count(*) FILTER (is_high_severity) AS high_severity_rows, new_rows > 0 AS rewritten
FROM gold GROUP BY filing_year, filing_month"""
