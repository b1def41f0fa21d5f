"""Rules for deriving a confidence, a trading signal and an action from a sentiment label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each sentiment label to its trading signal.
LABEL_TO_SIGNAL = {
    "POSITIVE": "BULLISH",
    "NEGATIVE": "BEARISH",
    "NEUTRAL": "NEUTRAL",
    "MIXED": "WATCH",
}
LABELS = tuple(LABEL_TO_SIGNAL)
SIGNALS = tuple(LABEL_TO_SIGNAL.values())
NON_NEUTRAL_LABELS = tuple(
    label for label, signal in LABEL_TO_SIGNAL.items() if signal != "NEUTRAL"
)

# Defaults for filings with no valid classifier result.
FALLBACK_LABEL = "NEUTRAL"
FALLBACK_CONFIDENCE = 0.5
CONFIDENCE_PLACES = 4

HIGH_SEVERITY = 4
TOP_SEVERITY = 5


def confidence(label: str = "label", scores: str = "scores") -> Column:
    """Look up the label's score case-insensitively, rounded to four decimals; default to 0.5."""
    names = map(str.lower, LABELS)
    cases = (
        rf"WHEN {label} RLIKE r'(?i)\A{name}\z' THEN {scores}.{name}" for name in names
    )
    label_score = f"CASE {' '.join(cases)} END"
    return F.expr(
        f"coalesce(round({label_score}, {CONFIDENCE_PLACES}), {FALLBACK_CONFIDENCE}D)"
    )


def to_basis_points(confidence_col: str = "sentiment_confidence") -> Column:
    """Convert a four-decimal confidence to integer basis points, so sums are exact in any order."""
    return F.expr(f"CAST(rint({confidence_col} * {10**CONFIDENCE_PLACES}) AS BIGINT)")


def trading_signal(label: str = "sentiment_label") -> Column:
    """Map a label to its trading signal by exact match, defaulting to NEUTRAL."""
    cases = (
        f"WHEN '{name}' THEN '{signal}'" for name, signal in LABEL_TO_SIGNAL.items()
    )
    return F.expr(f"CASE {label} {' '.join(cases)} ELSE 'NEUTRAL' END")


def recommended_action(
    label: str = "sentiment_label", severity: str = "severity_score"
) -> Column:
    """Return the recommended analyst action for a filing's label and severity."""
    return F.expr(f"""
        CASE WHEN {label} = 'MIXED' THEN 'MONITOR'
            WHEN {severity} < {HIGH_SEVERITY} THEN 'ROUTINE'
            WHEN {label} = 'POSITIVE' THEN 'MONITOR_OPPORTUNITY'
            WHEN {label} = 'NEGATIVE' AND {severity} < {TOP_SEVERITY} THEN 'REVIEW'
            WHEN {label} = 'NEGATIVE' THEN 'IMMEDIATE_REVIEW'
            ELSE 'ROUTINE' END""")
