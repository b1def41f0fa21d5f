"""DuckDB SQL reference implementations of the company queries."""

from filingpulse.queries.layers_sql import COMPANY_FILINGS

_COFILER_LINKS = """
filers AS (
    SELECT cik, trim(accession_number, ' ') AS filing, event_type
    FROM filings WHERE regexp_full_match(cik, '[0-9]{10}')
), memberships AS (SELECT DISTINCT cik, filing FROM filers WHERE filing <> ''),
links AS (
    SELECT DISTINCT a.cik, b.cik AS partner
    FROM memberships a JOIN memberships b ON a.filing = b.filing AND a.cik <> b.cik
)"""

COMPANY_NAME_HISTORY = f"""WITH {COMPANY_FILINGS}, named AS (
    SELECT cik, filing_day, record_id, upper(replace(trim(company_name, ' '), 'ß', 'ss')) AS name
    FROM kept WHERE trim(company_name, ' ') <> ''
), changes AS (
    SELECT *, name IS DISTINCT FROM
        lag(name) OVER (PARTITION BY cik ORDER BY filing_day, record_id) AS is_change
    FROM named
), runs AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY cik ORDER BY filing_day, record_id) AS run
    FROM changes
)
SELECT cik, run::BIGINT AS name_version, name AS company_name, min(filing_day) AS valid_from,
    lead(min(filing_day)) OVER (PARTITION BY cik ORDER BY run) AS valid_to, count(*) AS filing_count
FROM runs GROUP BY cik, run, name"""

COMPANY_WATCHLIST = f"""WITH {COMPANY_FILINGS}
SELECT cik, last(company_name ORDER BY filing_day, record_id) AS company_name,
    last(event_type ORDER BY filing_day, record_id) AS latest_event_type, count(*) AS watch_count,
    count(*) FILTER (severity_score >= 5) AS immediate_review_count,
    min(filing_day) AS first_day, max(filing_day) AS last_day
FROM kept WHERE is_watched GROUP BY cik"""

COMPANY_ROLLING_RISK = f"""WITH {COMPANY_FILINGS}
SELECT DISTINCT cik, filing_day, count(*) OVER (PARTITION BY cik, filing_day) AS filing_count,
    count(*) FILTER (sentiment_label = 'NEGATIVE') OVER last_30 AS bearish_30d,
    (sum(severity_score * CASE sentiment_label WHEN 'POSITIVE' THEN 1 WHEN 'NEGATIVE' THEN -1
        ELSE 0 END) OVER last_30)::BIGINT AS net_score_30d
FROM kept
WINDOW last_30 AS (PARTITION BY cik ORDER BY filing_day RANGE INTERVAL 29 DAYS PRECEDING)"""

SIGNAL_REVERSALS = f"""WITH {COMPANY_FILINGS}
SELECT cik, filing_id, filing_day, trading_signal,
    lag(filing_id) OVER history AS previous_filing_id,
    filing_day - lag(filing_day) OVER history AS days_between
FROM kept WHERE sentiment_label IN ('POSITIVE', 'NEGATIVE')
WINDOW history AS (PARTITION BY cik ORDER BY filing_day, record_id)
QUALIFY trading_signal <> lag(trading_signal) OVER history AND days_between <= 30"""

DISTRESS_PRECURSORS = f"""WITH {COMPANY_FILINGS}, leads AS (
    SELECT k.event_type, k.trading_signal,
        if(c.filing_day - k.filing_day <= 90, c.filing_day - k.filing_day, NULL) AS lead_days
    FROM kept k ASOF LEFT JOIN (FROM kept WHERE rule_based_sentiment = 'CRITICAL') c
        ON k.cik = c.cik AND k.filing_day < c.filing_day
)
SELECT event_type, trading_signal, count(*) AS filing_count, count(lead_days) AS followed_count,
    count(lead_days) / count(*) AS followed_rate, avg(lead_days) AS avg_lead_days
FROM leads GROUP BY ALL"""

TOP_COMPANIES_PER_SECTOR = f"""WITH {COMPANY_FILINGS}, totals AS (
    SELECT strftime(filing_day, '%Y-%m') AS report_month, sector_relevance, cik,
        count(*) AS filing_count, sum(severity_score)::BIGINT AS total_severity
    FROM kept GROUP BY ALL
)
SELECT report_month, sector_relevance, row_number() OVER (
        PARTITION BY report_month, sector_relevance ORDER BY total_severity DESC, cik
    ) AS company_rank, cik, filing_count, total_severity
FROM totals QUALIFY company_rank <= 5"""

AMENDMENT_LINKS = f"""WITH {COMPANY_FILINGS}
SELECT a.cik, a.filing_id, a.event_type, a.filing_day, o.filing_id AS original_filing_id,
    a.filing_day - o.filing_day AS days_after
FROM (FROM kept WHERE form_type = '8-K/A') a LEFT JOIN (FROM kept WHERE form_type = '8-K') o
    ON o.cik = a.cik AND o.event_type = a.event_type
    AND a.filing_day - o.filing_day BETWEEN 0 AND 90
QUALIFY row_number() OVER (
    PARTITION BY a.cik, a.filing_id ORDER BY o.filing_day DESC, o.record_id DESC) = 1"""

COFILER_GROUPS = f"""WITH RECURSIVE {_COFILER_LINKS}, reach AS (
    SELECT DISTINCT cik, cik AS member FROM filers
    UNION SELECT reach.cik, partner FROM reach JOIN links ON links.cik = member
)
SELECT cik, min(member) AS group_cik, count(*) AS group_size FROM reach GROUP BY cik"""

DISTRESS_EXPOSURE = f"""WITH RECURSIVE {_COFILER_LINKS},
exposed(cik, hops, source_cik) USING KEY (cik) AS (
    SELECT DISTINCT cik, 0::BIGINT, cik
    FROM filers JOIN event_taxonomy USING (event_type) WHERE rule_sentiment = 'CRITICAL'
    UNION ALL
    SELECT partner, min(hops) + 1, min(source_cik) FROM exposed JOIN links USING (cik)
    WHERE partner NOT IN (SELECT cik FROM recurring.exposed) GROUP BY partner
)
SELECT * FROM exposed"""
