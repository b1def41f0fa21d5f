"""Mapping from each query with an exact result to its reference SQL."""

from filingpulse.queries import (
    companies,
    companies_sql,
    ingestion,
    ingestion_sql,
    medallion,
    medallion_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
)

REFERENCE_SQL = {
    reports.event_distribution: reports_sql.EVENT_DISTRIBUTION,
    reports.top_high_severity: reports_sql.TOP_HIGH_SEVERITY,
    reports.sentiment_distribution: reports_sql.SENTIMENT_DISTRIBUTION,
    reports.top_bearish: reports_sql.TOP_BEARISH,
    reports.top_bullish: reports_sql.TOP_BULLISH,
    reports.immediate_review: reports_sql.IMMEDIATE_REVIEW,
    reports.view_filing_feed: reports_sql.VIEW_FILING_FEED,
    reports.view_watchlist: reports_sql.VIEW_WATCHLIST,
    reports.view_watchlist_any: reports_sql.VIEW_WATCHLIST_ANY,
    reports.view_signal_summary: reports_sql.VIEW_SIGNAL_SUMMARY,
    reports.view_sector_signals: reports_sql.VIEW_SECTOR_SIGNALS,
    reports.filter_feed: reports_sql.FILTER_FEED,
    reports.feed_kpis: reports_sql.FEED_KPIS,
    reports.signal_distribution: reports_sql.SIGNAL_DISTRIBUTION,
    reports.top_event_types: reports_sql.TOP_EVENT_TYPES,
    reports.watchlist_detail: reports_sql.WATCHLIST_DETAIL,
    reports.watchlist_kpis: reports_sql.WATCHLIST_KPIS,
    reports.watchlist_severity_distribution: reports_sql.WATCHLIST_SEVERITY_DISTRIBUTION,
    reports.watchlist_action_distribution: reports_sql.WATCHLIST_ACTION_DISTRIBUTION,
    reports.signal_action_rollup: reports_sql.SIGNAL_ACTION_ROLLUP,
    reports.sector_totals: reports_sql.SECTOR_TOTALS,
    reports.sector_signal_matrix: reports_sql.SECTOR_SIGNAL_MATRIX,
    reports.publish_gold_views: reports_sql.PUBLISHED_VIEW_SIZES,
    reports.refresh_dashboard: reports_sql.DASHBOARD_CHART_COUNTS,
    medallion.bronze_to_silver: medallion_sql.SILVER_FROM_FILES,
    medallion.bronze_rejects: medallion_sql.BRONZE_REJECTS,
    medallion.stage_counts: medallion_sql.STAGE_COUNTS,
    medallion.silver_to_gold: medallion_sql.GOLD_FROM_REPLIES,
    medallion.silver_to_gold_lexicon: medallion_sql.GOLD_FROM_LEXICON,
    medallion.full_refresh: medallion_sql.SIGNAL_SUMMARY_FROM_FILES,
    medallion.upsert_gold: medallion_sql.LATEST_GOLD_PER_FILING,
    medallion.refresh_late_months: medallion_sql.MONTHS_AFTER_REFRESH,
    ingestion.classify_item_codes: ingestion_sql.ITEM_CODE_EVENT_TYPES,
    ingestion.fingerprint_filings: ingestion_sql.RECORD_FINGERPRINTS,
    ingestion.drop_seen_filings: ingestion_sql.UNSEEN_FILINGS,
    scoring.render_event_text: scoring_sql.RENDERED_EVENT_TEXTS,
    scoring.score_text_lexicon: scoring_sql.LEXICON_SCORES,
    scoring.score_whole_texts: scoring_sql.WHOLE_TEXT_SCORES,
    scoring.score_in_batches: scoring_sql.BATCH_SCORES,
    scoring.unpack_scoring_calls: scoring_sql.UNPACKED_CALLS,
    scoring.merge_rescored_signals: scoring_sql.RESCORED_SIGNALS,
    scoring.relabel_gold: scoring_sql.RELABELLED_FEED,
    scoring.signal_history: scoring_sql.SIGNAL_HISTORY,
    scoring.rescore_backlog: scoring_sql.RESCORE_BACKLOG,
    scoring.classifier_calibration: scoring_sql.CLASSIFIER_CALIBRATION,
    scoring.lexicon_gaps: scoring_sql.LEXICON_GAPS,
    quality.compact_bronze: quality_sql.COMPACTION_BY_MONTH,
    quality.reconcile_bronze_with_stream: quality_sql.BRONZE_STREAM_RECONCILIATION,
    quality.bronze_schema_drift: quality_sql.SCHEMA_DRIFT,
    quality.validate_filings: quality_sql.RECORD_VIOLATIONS,
    quality.resend_changes: quality_sql.RESEND_CHANGES,
    quality.detection_latency: quality_sql.DETECTION_LATENCY,
    trends.daily_signal_trend: trends_sql.DAILY_SIGNAL_TREND,
    trends.monthly_sector_change: trends_sql.MONTHLY_SECTOR_CHANGE,
    trends.rule_model_agreement: trends_sql.RULE_MODEL_AGREEMENT,
    trends.taxonomy_change_impact: trends_sql.TAXONOMY_CHANGE_IMPACT,
    trends.approx_heavy_filers: trends_sql.HEAVY_FILERS,
    companies.company_name_history: companies_sql.COMPANY_NAME_HISTORY,
    companies.company_watchlist: companies_sql.COMPANY_WATCHLIST,
    companies.company_rolling_risk: companies_sql.COMPANY_ROLLING_RISK,
    companies.signal_reversals: companies_sql.SIGNAL_REVERSALS,
    companies.distress_precursors: companies_sql.DISTRESS_PRECURSORS,
    companies.top_companies_per_sector: companies_sql.TOP_COMPANIES_PER_SECTOR,
    companies.link_amendments: companies_sql.AMENDMENT_LINKS,
    companies.cofiler_groups: companies_sql.COFILER_GROUPS,
    companies.distress_exposure: companies_sql.DISTRESS_EXPOSURE,
    streams.land_stream_in_bronze: streams_sql.LANDED_RECORDS,
    streams.incremental_gold: streams_sql.FIRST_GOLD_PER_FILING,
    streams.stream_score_filings: streams_sql.REPLIES_AFTER_SCORING,
    streams.stream_dedup: streams_sql.FIRST_RECORD_PER_FILING,
    streams.stream_dedup_horizon: streams_sql.ONE_RECORD_PER_HORIZON,
    streams.stream_signal_windows: streams_sql.SIGNAL_WINDOWS,
    streams.stream_signal_summary: streams_sql.LIVE_SIGNAL_SUMMARY,
    streams.stream_watchlist_alerts: streams_sql.WATCHLIST_ALERTS,
    streams.stream_company_state: streams_sql.COMPANY_STATES,
    streams.stream_reply_join: streams_sql.RECORDS_WITH_TIMELY_REPLIES,
    streams.stream_filing_bursts: streams_sql.FILING_BURSTS,
    streams.stream_intake_rates: streams_sql.INTAKE_RATES,
}
