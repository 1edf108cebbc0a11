"""Column expressions for post text.

Tokens follow the feed's historical rule: split at every single space
U+0020, keep empty tokens produced by leading or doubled spaces, and drop
empty tokens at the end.  So ``''`` is one empty token and an all-space
text has no token.  Other white space (no-break, zero-width) does not split.
All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text) -> Column:
    """Tokens of ``text`` as ``array<string>``; null text gives null."""
    t = _col(text)
    stripped = F.rtrim(t)  # rtrim removes U+0020 only
    return F.when((t != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )


def token_count(text) -> Column:
    """Number of tokens of ``text`` as a long; null text gives null.

    Counted without building the token array: one more than the spaces left
    after dropping trailing spaces, except for an all-space text (no token).
    """
    t = _col(text)
    stripped = F.rtrim(t)
    spaces = F.length(stripped) - F.length(F.replace(stripped, F.lit(" "), F.lit("")))
    return (F.when(t.isNull(), F.lit(None)).when((t != "") & (stripped == ""), F.lit(0))
            .otherwise(spaces + 1).cast("long"))


def utf16_length(text) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2.

    ASCII text (as many bytes as characters) takes a fast path; other text
    is measured by its UTF-16 encoding.
    """
    t = _col(text)
    chars = F.length(t)
    return F.when(F.octet_length(t) == chars, chars).otherwise(
        (F.octet_length(F.encode(t, "UTF-16BE")) / 2).cast("long")).cast("long")


def utf16_length_at_least(text, n: int) -> Column:
    """True when the UTF-16 length of ``text`` is at least ``n``.

    Code points never outnumber UTF-16 units, so the cheap code-point length
    decides most tokens; only shorter ones are encoded.
    """
    t = _col(text)
    return F.when(F.length(t) >= n, F.lit(True)).otherwise(utf16_length(t) >= n)


def code_point_length(text) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text)).cast("long")


def lowercase(text) -> Column:
    """Locale-independent Unicode lower-casing, without normalisation."""
    return F.lower(_col(text))


def distinct_tokens(text) -> Column:
    """The distinct tokens of ``text``."""
    return F.array_distinct(tokenize(text))
