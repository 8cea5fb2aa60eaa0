"""Expressions for text normalization and tokenization."""

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{M}\p{Nd}]+"

# Latin-1 Supplement and Latin Extended letters, and their unaccented equivalents.
_ACCENTED = "".join(map(chr, range(0xC0, 0x250)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def blank_to_null(text: Column) -> Column:
    """Strip outer spaces and turn empty text into null. Tabs and no-break spaces are content."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs and a default."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def canonical_prefix(text: Column, mapping: Mapping[str, str]) -> Column:
    """Return the canonical name for the first case-insensitive prefix match, else the text."""
    lowercased = F.lower(text)
    return first_match(
        ((lowercased.startswith(key.lower()), mapping[key]) for key in mapping), text
    )


def canonical_contains(text: Column, mapping: Mapping[str, str]) -> Column:
    """Return the canonical name for the first case-insensitive substring match, else the text."""
    lowercased = F.lower(text)
    return first_match(
        ((lowercased.contains(key.lower()), mapping[key]) for key in mapping), text
    )


def without_accents(text: Column) -> Column:
    """Strip accents from Latin letters in both composed and decomposed Unicode forms."""
    return F.translate(
        F.regexp_replace(text, r"[\u0300-\u036f]", ""), _ACCENTED, _UNACCENTED
    )


def words(text: Column) -> Column:
    """Return distinct lowercase tokens of letters, combining marks and digits, in input order."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0))


def trigrams(text: Column) -> Column:
    """Return distinct code point trigrams. Text too short for a trigram becomes a single token."""
    # Each match consumes one code point and captures three, so the text is scanned only once.
    ngrams = F.regexp_extract_all(text, F.lit(r"(?s)\G(?=(...))."), 1)
    return F.when(F.length(text) < 3, F.array(text)).otherwise(F.array_distinct(ngrams))
