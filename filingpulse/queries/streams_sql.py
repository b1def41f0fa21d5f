"""DuckDB reference SQL for the streaming query results after all input is processed."""

from filingpulse.queries.layers_sql import (
    CONFIDENCE_EXPR,
    EVENT_TEXTS,
    GOLD,
    SIGNAL_EXPR,
    TIMED_FILINGS,
    build_lexicon_score_ctes,
)
from filingpulse.schemas import RAW_FIELDS

_IS_FIRST_RECORD = (
    "row_number() OVER (PARTITION BY filing_id ORDER BY arrived_at, record_id) = 1"
)

LANDED_RECORDS = f"""
SELECT DISTINCT record_id, arrived_at::DATE AS ingest_date, {", ".join(RAW_FIELDS)} FROM filings"""

FIRST_GOLD_PER_FILING = f"""WITH {GOLD}
SELECT filing_id, company_name, cik, event_type, filed_date, severity_score, sentiment_label,
    sentiment_confidence, trading_signal, recommended_action, filing_year, filing_month
FROM gold WHERE filing_id <> '' QUALIFY {_IS_FIRST_RECORD}"""

FIRST_RECORD_PER_FILING = f"""
SELECT filing_id, record_id, arrived_at, cik, accession_number, event_type, filed_date
FROM filings WHERE filing_id <> '' QUALIFY {_IS_FIRST_RECORD}"""

ONE_RECORD_PER_HORIZON = f"""WITH RECURSIVE records AS (
    SELECT record_id, filing_id, arrived_at, cik, event_type FROM filings WHERE filing_id <> ''
), emitted AS (
    (FROM records QUALIFY {_IS_FIRST_RECORD})
    UNION ALL
    (FROM (
        SELECT r.* FROM records r JOIN emitted e
            ON r.filing_id = e.filing_id AND r.arrived_at > e.arrived_at + INTERVAL 168 HOURS
    ) QUALIFY {_IS_FIRST_RECORD})
)
SELECT * FROM emitted"""

SIGNAL_WINDOWS = f"""WITH {TIMED_FILINGS}
SELECT time_bucket(INTERVAL 10 MINUTES, published_at) AS window_start, trading_signal,
    count(*) AS filing_count
FROM kept GROUP BY ALL"""

LIVE_SIGNAL_SUMMARY = f"""WITH {GOLD}
SELECT trading_signal, recommended_action, count(*) AS filing_count,
    avg(confidence_pct) AS avg_confidence_pct, avg(severity_score) AS avg_severity
FROM (FROM enriched WHERE filing_id <> '' QUALIFY {_IS_FIRST_RECORD}) GROUP BY ALL"""

WATCHLIST_ALERTS = f"""WITH {GOLD}
SELECT cik, filing_id, arrived_at AS alerted_at, company_name, event_type, severity_score,
    recommended_action, filing_url
FROM enriched WHERE cik <> '' AND filing_id <> '' AND is_watched
QUALIFY row_number() OVER (PARTITION BY cik, filing_id ORDER BY arrived_at, record_id) = 1"""

COMPANY_STATES = f"""WITH {GOLD}
SELECT cik, filing_id, company_name, event_type, trading_signal, filing_day AS last_day,
    max(filing_day) FILTER (trading_signal = 'BEARISH') OVER (PARTITION BY cik) AS last_bearish_day
FROM enriched WHERE cik <> '' AND filing_id <> '' AND filing_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY filing_day DESC, record_id DESC) = 1"""

RECORDS_WITH_TIMELY_REPLIES = f"""WITH joined AS (
    SELECT DISTINCT record_id, f.filing_id, replied_at,
        coalesce(label, 'NEUTRAL') AS sentiment_label,
        {CONFIDENCE_EXPR} AS sentiment_confidence, label IS NULL AS fell_back
    FROM filings f LEFT JOIN sentiment_replies r ON r.filing_id = f.filing_id
        AND replied_at BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 1 HOUR
)
SELECT * EXCLUDE (fell_back), {SIGNAL_EXPR} AS trading_signal, fell_back FROM joined"""

FILING_BURSTS = f"""WITH {GOLD}, gaps AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY cik ORDER BY arrived_at)
        + INTERVAL 72 HOURS AS is_start
    FROM enriched WHERE cik <> '' AND filing_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY cik ORDER BY arrived_at) AS burst
    FROM gaps
)
SELECT cik, min(arrived_at) AS burst_start, max(arrived_at) AS burst_end,
    count(DISTINCT filing_id) AS filing_count, max(severity_score) AS max_severity
FROM numbered GROUP BY cik, burst HAVING filing_count >= 3"""

INTAKE_RATES = f"""WITH {GOLD}
SELECT date_trunc('hour', arrived_at) AS window_start, count(*) AS record_count,
    count(*) FILTER (period = '' OR filing_id = '') AS unusable_count,
    count(*) FILTER (is_high_severity) AS high_severity_count
FROM enriched GROUP BY ALL"""

REPLIES_AFTER_SCORING = f"""WITH {EVENT_TEXTS}, unlabelled AS (
    SELECT filing_id, whole_text FROM event_texts WHERE filing_id <> '' AND fell_back
    QUALIFY {_IS_FIRST_RECORD}
), {build_lexicon_score_ctes("unlabelled", "left(whole_text, 4800)")}
SELECT filing_id, sentiment_label, (p - m) / total AS positive_score,
    (n - m) / total AS negative_score, 1 / total AS neutral_score, 2 * m / total AS mixed_score,
    true AS newly_scored
FROM scored
UNION ALL
SELECT filing_id, label, scores.positive, scores.negative, scores.neutral, scores.mixed, false
FROM sentiment_replies ANTI JOIN scored USING (filing_id)"""
