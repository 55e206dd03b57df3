"""Text cleaning and matching helpers."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's `trim` only removes plain spaces, and `\s` only matches ASCII whitespace.
_SPACE = r"\p{IsWhite_Space}"
_VISIBLE = r"\P{IsWhite_Space}"

# Prefix and suffix pairs that legacy exports left around titles, in match order.
LEGACY_WRAPPERS = (("b'", "'"), ('b"', '"'), ('"', '"'))


def has_content(text: Column) -> Column:
    """Check whether the text contains anything other than Unicode whitespace."""
    return text.rlike(_VISIBLE)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, f"(?s){_VISIBLE}(?:.*{_VISIBLE})?", 0)


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace into a single space."""
    return F.regexp_replace(text, f"{_SPACE}+", " ")


def unwrap(text: Column) -> Column:
    """Remove the first legacy wrapper whose prefix and suffix both match, if any."""
    candidates = [
        F.when(
            text.startswith(prefix) & text.endswith(suffix),
            F.substring(text, len(prefix) + 1, F.length(text) - len(prefix + suffix)),
        )
        for prefix, suffix in LEGACY_WRAPPERS
    ]
    return F.coalesce(*candidates, text)


def contains_any(
    text: Column | str, terms: Sequence[str], whole_word: bool = False
) -> Column:
    """Check whether the text contains any term, ignoring case. Matches substrings by default."""
    lower_text = F.lower(text)

    def contains_term(term: str) -> Column:
        if whole_word:
            return lower_text.rlike(
                rf"(?<![\p{{L}}\p{{N}}]){re.escape(term)}(?![\p{{L}}\p{{N}}])"
            )
        return lower_text.contains(term)

    return reduce(or_, (contains_term(term.lower()) for term in terms), F.lit(False))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the whole text. Unlike `$`, allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
