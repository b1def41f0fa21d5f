"""DuckDB reference SQL for the report queries."""

from filingpulse.queries.layers_sql import GOLD

_FEED_COLUMNS = """company_name, event_type, filed_date, trading_signal, confidence_pct,
    severity_score, recommended_action"""

EVENT_DISTRIBUTION = f"""WITH {GOLD}
SELECT event_type, preliminary_sentiment, severity_score, count(*) AS filing_count
FROM gold GROUP BY ALL ORDER BY severity_score DESC, filing_count DESC, event_type LIMIT 20"""

TOP_HIGH_SEVERITY = f"""WITH {GOLD}
SELECT filing_id, company_name, event_type, severity_score, preliminary_sentiment, filed_date
FROM gold WHERE is_high_severity
ORDER BY severity_score DESC, filing_id, company_name, event_type, filed_date LIMIT 20"""

SENTIMENT_DISTRIBUTION = f"""WITH {GOLD}
SELECT trading_signal, sentiment_label, count(*) AS filing_count,
    ((2 * sum((sentiment_confidence * 10000)::BIGINT) + count(*)) // (2 * count(*))) / 10000
        AS avg_confidence
FROM gold GROUP BY ALL ORDER BY filing_count DESC, sentiment_label"""

TOP_BEARISH = f"""WITH {GOLD}
SELECT filing_id, company_name, event_type, severity_score, sentiment_label, sentiment_confidence,
    recommended_action
FROM gold WHERE is_watched
ORDER BY severity_score DESC, sentiment_confidence DESC, filing_id, company_name, event_type
LIMIT 20"""

TOP_BULLISH = f"""WITH {GOLD}
SELECT filing_id, company_name, event_type, sentiment_confidence, recommended_action
FROM gold WHERE sentiment_label = 'POSITIVE'
ORDER BY sentiment_confidence DESC, filing_id, company_name, event_type LIMIT 10"""

IMMEDIATE_REVIEW = f"""WITH {GOLD}
SELECT filing_id, company_name, event_type, filed_date, trading_signal, sentiment_confidence
FROM gold WHERE sentiment_label = 'NEGATIVE' AND severity_score >= 5 ORDER BY ALL LIMIT 20"""

VIEW_FILING_FEED = (
    f"WITH {GOLD} SELECT filing_id, {_FEED_COLUMNS}, filing_url FROM gold"
)

VIEW_WATCHLIST = f"{VIEW_FILING_FEED} WHERE is_watched"

VIEW_WATCHLIST_ANY = (
    f"{VIEW_FILING_FEED} WHERE trading_signal = 'BEARISH' OR severity_score >= 4"
)

VIEW_SIGNAL_SUMMARY = f"""WITH {GOLD}
SELECT trading_signal, recommended_action, count(*) AS filing_count,
    avg(confidence_pct) AS avg_confidence_pct, avg(severity_score) AS avg_severity
FROM gold GROUP BY ALL"""

VIEW_SECTOR_SIGNALS = f"""WITH {GOLD}
SELECT sector_relevance, trading_signal, count(*) AS filing_count,
    avg(severity_score) AS avg_severity, avg(confidence_pct) AS avg_confidence_pct
FROM gold GROUP BY ALL"""

FILTER_FEED = f"""WITH {GOLD}
SELECT {_FEED_COLUMNS} FROM gold WHERE trading_signal IN ('BULLISH', 'BEARISH')"""

FEED_KPIS = f"""WITH {GOLD}
SELECT count(*) AS total_filings,
    count(*) FILTER (sentiment_label = 'NEGATIVE') AS bearish_count,
    count(*) FILTER (sentiment_label = 'POSITIVE') AS bullish_count,
    count(*) FILTER (sentiment_label = 'NEGATIVE' AND severity_score >= 5) AS immediate_review_count
FROM gold"""

SIGNAL_DISTRIBUTION = f"""WITH {GOLD}
SELECT trading_signal, count(*) AS filing_count
FROM gold GROUP BY ALL ORDER BY filing_count DESC, trading_signal"""

TOP_EVENT_TYPES = f"""WITH {GOLD}
SELECT event_type, count(*) AS filing_count
FROM gold GROUP BY ALL ORDER BY filing_count DESC, event_type LIMIT 10"""

WATCHLIST_DETAIL = (
    f"WITH {GOLD} SELECT {_FEED_COLUMNS}, filing_url FROM gold WHERE is_watched"
)

WATCHLIST_KPIS = f"""WITH {GOLD}
SELECT count(*) AS watchlist_size, count(*) FILTER (severity_score >= 5) AS immediate_review_count,
    ((20 * sum(severity_score) + count(*)) // (2 * count(*))) / 10 AS avg_severity
FROM gold WHERE is_watched"""

WATCHLIST_SEVERITY_DISTRIBUTION = f"""WITH {GOLD}
SELECT severity_score, count(*) AS filing_count
FROM gold WHERE is_watched GROUP BY ALL ORDER BY severity_score"""

WATCHLIST_ACTION_DISTRIBUTION = f"""WITH {GOLD}
SELECT recommended_action, count(*) AS filing_count
FROM gold WHERE is_watched GROUP BY ALL ORDER BY filing_count DESC, recommended_action"""

SIGNAL_ACTION_ROLLUP = f"""WITH {GOLD}, levels AS (
    SELECT trading_signal, recommended_action, 2 AS depth, confidence_pct FROM gold
    UNION ALL SELECT trading_signal, 'ALL', 1, confidence_pct FROM gold
    UNION ALL SELECT 'ALL', 'ALL', 0, confidence_pct FROM gold
)
SELECT trading_signal, recommended_action, depth::BIGINT AS depth, count(*) AS filing_count,
    avg(confidence_pct) AS avg_confidence_pct
FROM levels GROUP BY ALL"""

SECTOR_TOTALS = f"""WITH {GOLD}
SELECT sector_relevance, count(*) AS filing_count
FROM gold GROUP BY ALL ORDER BY filing_count, sector_relevance"""

SECTOR_SIGNAL_MATRIX = f"""WITH {GOLD}
SELECT sector_relevance, count(*) FILTER (trading_signal = 'BULLISH') AS bullish_count,
    count(*) FILTER (trading_signal = 'BEARISH') AS bearish_count,
    count(*) FILTER (trading_signal = 'NEUTRAL') AS neutral_count,
    count(*) FILTER (trading_signal = 'WATCH') AS watch_count
FROM gold GROUP BY ALL"""

PUBLISHED_VIEW_SIZES = f"""WITH {GOLD}
SELECT 'vw_filing_intelligence' AS view_name, count(*) AS row_count, count(*) AS filing_count
FROM gold
UNION ALL SELECT 'vw_watchlist', count(*), count(*) FROM gold WHERE is_watched
UNION ALL SELECT 'vw_signal_summary', count(DISTINCT (trading_signal, recommended_action)), count(*)
FROM gold
UNION ALL
SELECT 'vw_sector_intelligence', count(DISTINCT (sector_relevance, trading_signal)), count(*)
FROM gold"""

DASHBOARD_CHART_COUNTS = f"""WITH {GOLD}, items AS (
    SELECT 'feed_signals' AS panel, trading_signal AS item FROM gold
    UNION ALL SELECT 'feed_events', event_type FROM gold
    UNION ALL SELECT 'signal_actions', trading_signal || '/' || recommended_action FROM gold
    UNION ALL SELECT 'sectors', sector_relevance FROM gold
    UNION ALL SELECT 'sector_signals', sector_relevance || '/' || trading_signal FROM gold
    UNION ALL SELECT 'watchlist_severity', severity_score::VARCHAR FROM gold WHERE is_watched
    UNION ALL SELECT 'watchlist_actions', recommended_action FROM gold WHERE is_watched
)
SELECT panel, item, count(*) AS filing_count FROM items GROUP BY panel, item
QUALIFY panel <> 'feed_events'
    OR row_number() OVER (PARTITION BY panel ORDER BY filing_count DESC, item) <= 10"""
