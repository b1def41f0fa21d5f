"""DuckDB reference SQL for the exact trend queries."""

from filingpulse.queries.layers_sql import ACTION_EXPR, GOLD

DAILY_SIGNAL_TREND = f"""WITH {GOLD}, kept AS (
    SELECT * FROM enriched WHERE filing_id <> '' AND filing_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY arrived_at, record_id) = 1
), grid AS (
    SELECT filing_day, unnest(['BULLISH', 'BEARISH', 'NEUTRAL', 'WATCH']) AS trading_signal
    FROM (SELECT DISTINCT filing_day FROM kept)
), counts AS (
    SELECT filing_day, trading_signal, count(filing_id) AS filing_count
    FROM grid LEFT JOIN kept USING (filing_day, trading_signal) GROUP BY ALL
)
SELECT *, filing_count / sum(filing_count) OVER (PARTITION BY filing_day) AS day_share,
    sum(filing_count) OVER (PARTITION BY trading_signal ORDER BY filing_day
        RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS count_7d
FROM counts"""

MONTHLY_SECTOR_CHANGE = f"""WITH {GOLD}
SELECT sector_relevance, trading_signal, count(*) FILTER (filing_month = 6) AS filing_count,
    count(*) FILTER (filing_month = 5) AS previous_count,
    100 * (filing_count - previous_count) / nullif(previous_count, 0) AS change_pct
FROM gold WHERE filing_year = 2026 AND filing_month IN (5, 6)
GROUP BY sector_relevance, trading_signal"""

RULE_MODEL_AGREEMENT = f"""WITH {GOLD}
SELECT rule_based_sentiment, trading_signal, count(*) AS filing_count,
    count(*) FILTER (fell_back) AS fallback_count,
    count(*) / sum(count(*)) OVER (PARTITION BY rule_based_sentiment) AS rule_share,
    replace(rule_based_sentiment, 'CRITICAL', 'BEARISH') = trading_signal AS agrees
FROM gold GROUP BY rule_based_sentiment, trading_signal"""

TAXONOMY_CHANGE_IMPACT = f"""WITH {GOLD}, proposed AS (
    SELECT * REPLACE (CASE event_type WHEN 'EXECUTIVE_CHANGE' THEN 3
        WHEN 'MATERIAL_AGREEMENT' THEN 4 WHEN 'AUDITOR_CHANGE' THEN 5
        ELSE severity_score END AS severity_score)
    FROM gold
)
SELECT event_type, recommended_action AS old_action, {ACTION_EXPR} AS new_action,
    count(*) AS filing_count, count(DISTINCT nullif(cik, '')) AS company_count
FROM proposed WHERE old_action <> new_action GROUP BY ALL"""

HEAVY_FILERS = """
SELECT cik, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM filings WHERE cik <> '' GROUP BY cik QUALIFY 500 * estimated_count >= total_count"""
