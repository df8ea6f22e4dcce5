"""Text helpers for posts: white-space tokens, hashtags and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character plus the four information separators
# U+001C to U+001F, as a Java regular-expression class. Splitting on runs of
# these gives the same tokens as Python's str.split().
WHITESPACE_RUN = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u0020\\u0085\\u00A0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]+"
)


def tokens(text: Column) -> Column:
    """White-space separated tokens; NULL text gives NULL."""
    return F.split(text, WHITESPACE_RUN)


def hashtags(text: Column) -> Column:
    """Hashtag tokens: start with '#', longer than one character, lower-cased.

    Trailing punctuation stays part of the tag. NULL text gives an empty array.
    """
    toks = F.filter(tokens(F.coalesce(text, F.lit(""))),
                    lambda t: t.startswith("#") & (F.length(t) > 1))
    return F.transform(toks, lambda t: F.lower(t))


def hashtag_token_count(text: Column) -> Column:
    """Tokens that start with '#', a bare '#' included; NULL for NULL text."""
    return F.when(text.isNotNull(),
                  F.size(F.filter(tokens(text), lambda t: t.startswith("#"))))


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(text)
