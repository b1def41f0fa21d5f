"""DuckDB reference SQL for the scoring queries."""

from filingpulse.queries.layers_sql import (
    ACTION_EXPR,
    CONFIDENCE_EXPR,
    EVENT_TEXTS,
    GOLD,
    SIGNAL_EXPR,
    build_lexicon_score_ctes,
)

_TEXT_SCORES = """
SELECT text_id, p AS positive_words, n AS negative_words, sentiment_label, sentiment_confidence,
    (p - m) / total AS positive_score, (n - m) / total AS negative_score,
    1 / total AS neutral_score, 2 * m / total AS mixed_score
FROM scored"""

_SENT_FILINGS = """
positions AS (
    SELECT *, unnest(range(1, len(filing_ids) + 1)) AS batch_position
    FROM (SELECT DISTINCT * FROM scoring_calls)
), paired AS (
    SELECT call_id, called_at, batch_position, filing_ids[batch_position] AS filing_id,
        CASE WHEN error_code IS NULL AND len(results) = len(filing_ids)
            THEN results[batch_position] END AS result
    FROM positions
), sent AS (SELECT *, result.label AS label, result.scores AS scores FROM paired)"""

RENDERED_EVENT_TEXTS = f"""WITH {EVENT_TEXTS}
SELECT DISTINCT record_id, event_type, left(whole_text, 4800) AS event_text,
    length(whole_text) > 4800 AS was_truncated
FROM event_texts"""

LEXICON_SCORES = f"WITH {build_lexicon_score_ctes('filing_texts', 'left(body, 4800)')} {_TEXT_SCORES}"

WHOLE_TEXT_SCORES = (
    f"WITH {build_lexicon_score_ctes('filing_texts', 'body')} {_TEXT_SCORES}"
)

BATCH_SCORES = f"""WITH {build_lexicon_score_ctes("filing_texts", "left(body, 4800)")}, batched AS (
    SELECT *, (row_number() OVER (ORDER BY text_id) - 1) // 25 AS batch_number FROM scored
), called AS (
    SELECT *, bool_or(coalesce(body, '') = '') OVER (PARTITION BY batch_number) AS fell_back
    FROM batched
)
SELECT text_id, batch_number, if(fell_back, 'NEUTRAL', sentiment_label) AS sentiment_label,
    if(fell_back, 0.5, sentiment_confidence) AS sentiment_confidence, fell_back
FROM called"""

UNPACKED_CALLS = f"""WITH {_SENT_FILINGS}
SELECT call_id, batch_position, filing_id, coalesce(label, 'NEUTRAL') AS sentiment_label,
    {CONFIDENCE_EXPR} AS sentiment_confidence, label IS NULL AS fell_back
FROM sent"""

RESCORED_SIGNALS = f"""WITH {_SENT_FILINGS}, candidates AS (
    SELECT filing_id, called_at AS answered_at, call_id, batch_position, label, scores FROM sent
    UNION ALL SELECT filing_id, replied_at, NULL, NULL, label, scores FROM sentiment_replies
), latest AS (
    SELECT filing_id, call_id, label AS sentiment_label, {CONFIDENCE_EXPR} AS sentiment_confidence
    FROM candidates WHERE label IS NOT NULL AND filing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filing_id
        ORDER BY answered_at DESC, call_id DESC NULLS LAST, batch_position DESC) = 1
), earlier AS (
    SELECT filing_id, {SIGNAL_EXPR} AS reply_signal
    FROM (SELECT filing_id, label AS sentiment_label FROM sentiment_replies)
)
SELECT latest.*, {SIGNAL_EXPR} AS trading_signal, coalesce(reply_signal, 'NEUTRAL') AS previous_signal,
    trading_signal <> previous_signal AS signal_changed
FROM latest LEFT JOIN earlier USING (filing_id)"""

RESCORE_BACKLOG = f"""WITH {GOLD}, {_SENT_FILINGS}, unanswered AS (
    SELECT filing_id, max(severity_score) AS max_severity, min(arrived_at) AS first_arrived_at
    FROM enriched ANTI JOIN (FROM sent WHERE label IS NOT NULL) USING (filing_id)
    WHERE filing_id <> '' AND fell_back GROUP BY filing_id
)
SELECT filing_id,
    if(filing_id IN (SELECT filing_id FROM sentiment_replies), 'FAILED', 'NO_REPLY') AS reason,
    (SELECT count(DISTINCT call_id) FROM sent WHERE sent.filing_id = u.filing_id) AS retry_count,
    max_severity, first_arrived_at
FROM unanswered u"""

RELABELLED_FEED = f"""WITH {GOLD}, relabelled AS (
    SELECT gold.* REPLACE (
        coalesce(a.sentiment_label, gold.sentiment_label) AS sentiment_label,
        coalesce(a.sentiment_confidence, gold.sentiment_confidence) * 100 AS confidence_pct)
    FROM gold LEFT JOIN ({RESCORED_SIGNALS}) a USING (filing_id)
)
SELECT filing_id, company_name, event_type, filed_date, {SIGNAL_EXPR} AS trading_signal, confidence_pct,
    severity_score, {ACTION_EXPR} AS recommended_action, filing_url
FROM relabelled"""

CLASSIFIER_CALIBRATION = f"""
SELECT label AS sentiment_label,
    least(({CONFIDENCE_EXPR} * 10000)::BIGINT // 1000, 9) / 10 AS confidence_from,
    count(*) AS text_count, count(*) FILTER (analyst_label = label) AS agreed_count,
    avg((analyst_label = label)::INT) AS agreed_share
FROM filing_texts JOIN sentiment_replies USING (filing_id)
WHERE analyst_label IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL', 'MIXED') AND label IS NOT NULL
GROUP BY ALL"""

LEXICON_GAPS = r"""
WITH judged AS (FROM filing_texts WHERE analyst_label IN ('POSITIVE', 'NEGATIVE')), counts AS (
    SELECT lower(token) AS word,
        count(DISTINCT text_id) FILTER (analyst_label = 'POSITIVE') AS positive_texts,
        count(DISTINCT text_id) FILTER (analyst_label = 'NEGATIVE') AS negative_texts
    FROM (SELECT *, unnest(regexp_extract_all(body, '\pL+')) AS token FROM judged) GROUP BY word
), weighed AS (
    SELECT *,
        (positive_texts + 1) * (SELECT count(*) + 1 FROM judged WHERE analyst_label = 'NEGATIVE') p,
        (negative_texts + 1) * (SELECT count(*) + 1 FROM judged WHERE analyst_label = 'POSITIVE') n
    FROM counts ANTI JOIN sentiment_lexicon USING (word)
)
SELECT word, if(p > n, 'POSITIVE', 'NEGATIVE') AS polarity, positive_texts, negative_texts,
    greatest(p / n, n / p) AS share_ratio
FROM weighed WHERE p >= 5 * n AND positive_texts >= 10 OR n >= 5 * p AND negative_texts >= 10"""

SIGNAL_HISTORY = f"""WITH answers AS (
    SELECT filing_id, replied_at AS instant, 0 AS is_call, 0 AS call_id, 0 AS place, label
    FROM sentiment_replies
    UNION ALL
    SELECT unnest(filing_ids), called_at, 1, call_id, generate_subscripts(filing_ids, 1),
        unnest(results).label
    FROM scoring_calls WHERE error_code IS NULL AND len(results) = len(filing_ids)
), instants AS (
    SELECT filing_id, arrived_at AS instant FROM filings
    UNION SELECT filing_id, instant FROM answers
), typed AS (
    SELECT i.*,
        last(coalesce(event_type, 'UNKNOWN') ORDER BY arrived_at, record_id) AS event_type
    FROM instants i JOIN filings f ON f.filing_id = i.filing_id AND arrived_at <= instant
    WHERE i.filing_id <> '' GROUP BY ALL
), known AS (
    SELECT t.*, coalesce(severity_score, 1) AS severity_score,
        coalesce(last(label ORDER BY a.instant, is_call, call_id, place), 'NEUTRAL')
            AS sentiment_label
    FROM typed t LEFT JOIN event_taxonomy USING (event_type)
    LEFT JOIN answers a
        ON a.filing_id = t.filing_id AND a.instant <= t.instant AND label IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, {SIGNAL_EXPR} AS trading_signal, {ACTION_EXPR} AS recommended_action,
        [event_type, trading_signal, recommended_action] AS knowledge
    FROM known
    QUALIFY knowledge IS DISTINCT FROM lag(knowledge) OVER (PARTITION BY filing_id ORDER BY instant)
)
SELECT filing_id, instant AS valid_from,
    lead(instant) OVER (PARTITION BY filing_id ORDER BY instant) AS valid_to,
    event_type, trading_signal, recommended_action
FROM changes"""
