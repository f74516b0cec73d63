"""Name matching helpers: normalization, substrings and wildcard patterns."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Matches a literal segment of a wildcard pattern. A backslash escapes the next character.
_LITERAL_RUN = r"(?:\\.|[^%_\\])++"


@F.arrow_udf(StringType())
def _decompose_unicode(texts: pa.Array) -> pa.Array:
    """Apply canonical Unicode decomposition (NFD), which has no built-in Spark function."""
    return pc.utf8_normalize(texts, form="NFD")


def fold_name(name: Column) -> Column:
    """Normalize a name: strip accents, lowercase, and collapse and trim spaces."""
    unaccented = F.regexp_replace(_decompose_unicode(name), r"\p{Mn}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), r"[ \x{A0}]+", " "))


def digit_shape(text: Column) -> Column:
    """Replace each digit sequence with a single 9, so ``85,50`` and ``7,1`` share a format."""
    return F.regexp_replace(text, "[0-9]+", "9")


def substrings(text: Column, size: Column) -> Column:
    """Return the distinct substrings of length ``size``, or an empty array for shorter text."""
    last_start = F.length(text) - size + 1
    ngrams = F.transform(
        F.sequence(F.lit(1), last_start), lambda start: text.substr(start, size)
    )
    return F.when(last_start >= 1, F.array_distinct(ngrams)).otherwise(F.array())


def is_complete_pattern(pattern: Column) -> Column:
    """Check that the pattern does not end in an unescaped backslash."""
    return pattern.rlike(r"(?s)\A(?:\\.|[^\\])*+\z")


def has_wildcard(pattern: Column) -> Column:
    return pattern.rlike(rf"(?s)\A(?:{_LITERAL_RUN})?[%_]")


def unescape(segment: Column) -> Column:
    """Remove backslash escapes from a literal pattern segment."""
    return F.regexp_replace(segment, r"(?s)\\(.)", "$1")


def pattern_tokens(pattern: Column) -> Column:
    """Split a pattern into wildcards and literal segments, preserving order and escapes."""
    return F.regexp_extract_all(pattern, F.lit(f"(?s)[%_]|{_LITERAL_RUN}"), 0)


def literal_text(pattern: Column) -> Column:
    """Return the pattern's literal characters, which every matching name must contain."""
    return F.regexp_replace(pattern, r"(?s)\\(.)|[%_]", "$1")


def character_bitmask(text: Column) -> Column:
    """Return a 64-bit mask with a bit set for each code point in the text, modulo 64."""
    zero, one = (F.lit(number).cast("long") for number in (0, 1))
    return F.aggregate(
        F.regexp_extract_all(text, F.lit("(?s)."), 0),
        zero,
        lambda acc, char: acc.bitwiseOR(
            F.call_function("shiftleft", one, F.ascii(char))
        ),
    )


def min_match_length(pattern: Column) -> Column:
    """Return the length of the shortest name that matches the pattern."""
    return F.length(F.regexp_replace(pattern, r"(?s)\\(.)|%", "$1"))


def pattern_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regex. ``%`` matches any text and ``_`` any character.

    ``LIKE`` is unsafe for patterns that come from data: it fails the job on an invalid escape and
    backtracks exponentially on repeated ``%``. Here each ``%`` opens an atomic group instead.
    """

    def token_to_regex(token: Column) -> Column:
        escaped = F.regexp_replace(unescape(token), r"\p{Punct}", r"\\$0")
        return (
            F.when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(escaped)
        )

    body = F.array_join(F.transform(pattern_tokens(pattern), token_to_regex), "")
    return F.concat(F.lit(r"(?s)\A(?>"), body, F.lit(r"\z)"))


def sql_string_literal(text: str) -> str:
    """Quote text as a Spark SQL string literal, for statements that cannot be parameterized.

    ``$`` is escaped because Spark substitutes ``${name}`` variables even inside quotes.
    """
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", r"\u0024")
    return f"'{escaped}'"


def sql_name(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return f"`{name.replace('`', '``')}`"
