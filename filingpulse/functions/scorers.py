"""Scorer interface, invocation helpers and a built-in lexicon scorer for batch scoring.

A scorer is any picklable callable that takes a list of texts and returns one ``(label, scores)``
pair per text, in order. ``scores`` maps case-insensitive label names to numbers. Use
``PerTask(factory)`` for a scorer that holds a connection or a loaded model.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence

import regex
from pyspark import cloudpickle

ScorerResult = tuple[str, Mapping[str, float]]
Scorer = Callable[[list[str | None]], Sequence[ScorerResult]]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PerTask:
    """A scorer lazily created on the executor by ``factory``, once per task that needs it."""

    def __init__(self, factory: Callable[[], Scorer]) -> None:
        self.set_up = factory


def resolve_scorer(scorer: Scorer | PerTask) -> Scorer:
    """Return the scorer for this task, initializing it if it is a ``PerTask``."""
    return scorer.set_up() if isinstance(scorer, PerTask) else scorer


def call_scorer(
    scorer: Scorer, texts: list[str | None]
) -> tuple[list[dict] | None, str | None]:
    """Call the scorer once and return ``(results, None)`` or ``(None, exception class name)``."""
    try:
        return [_to_result_dict(label, scores) for label, scores in scorer(texts)], None
    except Exception as error:
        return None, type(error).__name__


def _to_result_dict(label: str | None, scores: Mapping[str, float]) -> dict:
    scores_by_label = {
        name.lower(): float(score)
        for name, score in scores.items()
        if score is not None
    }
    return {"label": None if label is None else str(label), "scores": scores_by_label}


def make_lexicon_scorer(positive: Iterable[str], negative: Iterable[str]) -> Scorer:
    """Build a scorer based on positive and negative word counts.

    Like hosted classifiers, it rejects the whole batch if any text is null or empty.
    """
    positive, negative = frozenset(positive), frozenset(negative)
    word_pattern = regex.compile(r"\p{L}+")
    translation_table = bytes(
        code if chr(code).isalpha() else ord(" ") for code in range(256)
    ).lower()

    def tokenize(text: str) -> list[str]:
        if text.isascii():
            return text.encode().translate(translation_table).decode().split()
        return [word.lower() for word in word_pattern.findall(text)]

    def score_text(text: str) -> ScorerResult:
        words = tokenize(text)
        pos_count = sum(map(positive.__contains__, words))
        neg_count = sum(map(negative.__contains__, words))
        mixed_pairs = min(pos_count, neg_count)
        weights = {
            "NEUTRAL": 1,
            "NEGATIVE": neg_count - mixed_pairs,
            "POSITIVE": pos_count - mixed_pairs,
            "MIXED": 2 * mixed_pairs,
        }
        scores = {
            label: weight / (pos_count + neg_count + 1)
            for label, weight in weights.items()
        }
        return max(weights, key=weights.get), scores

    def score_batch(texts: list[str | None]) -> list[ScorerResult]:
        if not all(texts):
            raise ValueError("Every text must have at least one character.")
        return [score_text(text) for text in texts]

    return score_batch
