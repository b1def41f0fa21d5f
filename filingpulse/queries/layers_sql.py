"""Shared DuckDB common table expressions (CTEs) for the reference queries."""

from filingpulse.schemas import RAW_FIELDS

SIGNAL_EXPR = """
    CASE sentiment_label WHEN 'POSITIVE' THEN 'BULLISH' WHEN 'NEGATIVE' THEN 'BEARISH'
        WHEN 'MIXED' THEN 'WATCH' ELSE 'NEUTRAL' END"""

ACTION_EXPR = """
    CASE WHEN sentiment_label = 'NEGATIVE' AND severity_score >= 5 THEN 'IMMEDIATE_REVIEW'
        WHEN sentiment_label = 'NEGATIVE' AND severity_score = 4 THEN 'REVIEW'
        WHEN sentiment_label = 'POSITIVE' AND severity_score >= 4 THEN 'MONITOR_OPPORTUNITY'
        WHEN sentiment_label = 'MIXED' THEN 'MONITOR' ELSE 'ROUTINE' END"""

CONFIDENCE_EXPR = """
    coalesce(round((CASE lower(label)
        WHEN 'positive' THEN scores.positive WHEN 'negative' THEN scores.negative
        WHEN 'neutral' THEN scores.neutral WHEN 'mixed' THEN scores.mixed
    END)::VARCHAR::DECIMAL(30, 25), 4)::DOUBLE, 0.5)"""


def build_enriched_ctes(relation: str) -> str:
    """Build the ``enriched`` and ``gold`` CTEs from ``relation``.

    ``enriched`` adds defaults, taxonomy attributes and signals to every record. ``gold`` filters
    it to records with a valid filing period.
    """
    return f"""
defaulted AS (
    SELECT * REPLACE (
            coalesce(filing_id, '') AS filing_id, coalesce(company_name, '') AS company_name,
            coalesce(cik, '') AS cik, coalesce(form_type, '8-K') AS form_type,
            coalesce(filed_date, '') AS filed_date, coalesce(filed_datetime, '') AS filed_datetime,
            coalesce(accession_number, '') AS accession_number,
            coalesce(filing_url, '') AS filing_url, coalesce(item_code, 'UNKNOWN') AS item_code,
            coalesce(event_type, 'UNKNOWN') AS event_type, coalesce(ingested_at, '') AS ingested_at
        ),
        CASE WHEN r.filed_date IS NULL THEN '2026-1' WHEN length(r.filed_date) < 10 THEN '2026-7'
            ELSE regexp_extract(left(r.filed_date, 10), '^([0-9]+-[0-9]+)(-|$)', 1) END AS period,
        try_strptime(
            regexp_extract(r.filed_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), '%Y-%m-%d'
        )::DATE AS filing_day
    FROM {relation} r
), labelled AS (
    SELECT d.*,
        try_cast(split_part(period, '-', 1) AS BIGINT) AS filing_year,
        try_cast(split_part(period, '-', 2) AS BIGINT) AS filing_month,
        coalesce(t.severity_score, 1) AS severity_score,
        coalesce(t.rule_sentiment, 'NEUTRAL') AS preliminary_sentiment,
        coalesce(t.sector, 'GENERAL') AS sector_relevance,
        coalesce(label, 'NEUTRAL') AS sentiment_label, {CONFIDENCE_EXPR} AS sentiment_confidence,
        label IS NULL AS fell_back
    FROM defaulted d
    LEFT JOIN event_taxonomy t ON t.event_type = d.event_type
    LEFT JOIN sentiment_replies s ON s.filing_id = d.filing_id
), enriched AS (
    SELECT *, {SIGNAL_EXPR} AS trading_signal, {ACTION_EXPR} AS recommended_action,
        preliminary_sentiment AS rule_based_sentiment, severity_score >= 4 AS is_high_severity,
        preliminary_sentiment IN ('BEARISH', 'BULLISH', 'CRITICAL') AS is_market_moving,
        sentiment_confidence * 100 AS confidence_pct,
        sentiment_label = 'NEGATIVE' AND severity_score >= 4 AS is_watched
    FROM labelled
), gold AS (SELECT * FROM enriched WHERE period <> '')"""


GOLD = build_enriched_ctes("filings")

COMPANY_FILINGS = f"""{GOLD},
kept AS (
    SELECT * FROM enriched WHERE cik <> '' AND filing_id <> '' AND filing_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, filing_id ORDER BY arrived_at, record_id) = 1
)"""

TIMED_FILINGS = rf"""{GOLD},
timed AS (
    SELECT *, try_strptime(left(filed_datetime, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(
        CASE filed_datetime[20] WHEN 'Z' THEN 0 ELSE
            try_cast(filed_datetime[20] || '1' AS INT) * (
                try_cast(filed_datetime[21:22] AS INT) * 60 + try_cast(filed_datetime[24:25] AS INT)
            ) END) AS published_at
    FROM enriched
    WHERE regexp_full_match(filed_datetime, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
), kept AS (
    SELECT * FROM timed WHERE filing_id <> '' AND published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY arrived_at, record_id) = 1
)"""

_RAW_VALUES = ", ".join(
    f"max(text) FILTER (json_key = '{name}') AS {name}" for name in RAW_FIELDS
)

BRONZE_DOCUMENTS = rf"""
documents AS (
    SELECT *, CASE WHEN json_valid(content) THEN json_type(content) END AS root_type
    FROM bronze_files
    WHERE content <> '' AND regexp_full_match(file_path, '[^/]+/[^/_.][^/]*\.json')
), members AS (
    SELECT file_path, modified_at, m.key AS json_key, m.value ->> '$' AS text,
        CASE WHEN m.type = 'VARCHAR' THEN 'STRING'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER'
            ELSE m.type END AS json_type
    FROM documents, json_each(CASE WHEN root_type = 'OBJECT' THEN content ELSE '{{}}' END) m
    QUALIFY row_number() OVER (PARTITION BY file_path, m.key ORDER BY m.id DESC) = 1
), raw_values AS (
    SELECT file_path, {_RAW_VALUES},
        max(json_type) FILTER (json_key = 'filing_id') AS id_type,
        max(json_type) FILTER (json_key = 'filed_date') AS date_type,
        max(json_type) FILTER (json_key = 'event_type') AS event_json_type
    FROM members GROUP BY file_path
), judged AS (
    SELECT *, CASE WHEN root_type IS NULL THEN 'INVALID_JSON'
        WHEN root_type <> 'OBJECT' THEN 'NOT_AN_OBJECT'
        WHEN date_type <> 'STRING' OR length(filed_date) >= 10
            AND NOT regexp_matches(left(filed_date, 10), '^[0-9]+-[0-9]+(-|$)')
            THEN 'BAD_FILED_DATE'
        WHEN event_json_type IN ('ARRAY', 'OBJECT') THEN 'BAD_EVENT_TYPE' END AS reason
    FROM documents LEFT JOIN raw_values USING (file_path)
)"""

GOLD_FROM_FILES = (
    f"{BRONZE_DOCUMENTS}, {build_enriched_ctes('(FROM judged WHERE reason IS NULL)')}"
)

EVENT_TEXTS = f"""{GOLD},
event_texts AS (
    SELECT e.*, replace(
        coalesce(t.template, (SELECT template FROM event_taxonomy WHERE event_type = 'OTHER'), ''),
        '{{company}}', company_name) AS whole_text
    FROM enriched e LEFT JOIN event_taxonomy t ON t.event_type = e.event_type
)"""


def build_lexicon_score_ctes(relation: str, text_expr: str) -> str:
    """Build the ``scored`` CTE, adding the lexicon sentiment of ``text_expr`` to ``relation``."""
    return rf"""
vocabulary AS (
    SELECT coalesce(list(word) FILTER (polarity = 'POSITIVE'), []) AS positives,
        coalesce(list(word) FILTER (polarity = 'NEGATIVE'), []) AS negatives
    FROM sentiment_lexicon
), counted AS (
    SELECT r.*, len([w FOR w IN tokens IF lower(w) IN positives]) AS p,
        len([w FOR w IN tokens IF lower(w) IN negatives]) AS n
    FROM (SELECT *, regexp_extract_all(coalesce({text_expr}, ''), '\pL+') AS tokens FROM {relation}) r,
        vocabulary
), weighed AS (
    SELECT *, least(p, n) AS m, greatest(1, abs(p - n), 2 * least(p, n)) AS top, p + n + 1 AS total
    FROM counted
), scored AS (
    SELECT *, CASE top WHEN 1 THEN 'NEUTRAL' WHEN n - m THEN 'NEGATIVE' WHEN p - m THEN 'POSITIVE'
            ELSE 'MIXED' END AS sentiment_label,
        ((20000 * top + total) // (2 * total)) / 10000 AS sentiment_confidence
    FROM weighed
)"""
