"""Text expressions for validation, fingerprinting, truncation and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of code points per text sent to a hosted sentiment classifier.
CLASSIFIER_TEXT_LIMIT = 4800


def all_non_empty(*col_names: str) -> Column:
    """Check that none of the columns is null or empty. Never returns null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} != ''" for name in col_names)
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that all of ``text`` matches; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_valid_cik(cik: Column) -> Column:
    """Check that the CIK is exactly ten ASCII digits."""
    return is_full_match(cik, "[0-9]{10}")


def fingerprint(*cols: Column) -> Column:
    """Return the lowercase hex MD5 of the pipe-delimited column values."""
    return F.md5(F.concat_ws("|", *cols))


def truncate_text(
    text: Column, max_chars: int | None = CLASSIFIER_TEXT_LIMIT
) -> Column:
    """Truncate ``text`` to ``max_chars`` code points; ``None`` disables truncation."""
    return text if max_chars is None else F.substring(text, 1, max_chars)


def words(text: Column) -> Column:
    """Tokenize ``text`` into runs of Unicode letters, returning an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), F.array())
