"""Trimming, blank handling, and case- and accent-insensitive string matching.

Strings are normalized for comparison rather than compared under an ICU collation. The result is
a plain string, so it still supports hash aggregation and can be hashed, sketched and displayed.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))
_LATIN_GREEK_CYRILLIC = range(0x00C0, 0x2000)


def _build_accent_table() -> tuple[str, str]:
    """Build ``translate`` arguments that unaccent uppercase letters and drop combining marks."""
    base_by_letter = {}
    for letter in map(chr, _LATIN_GREEK_CYRILLIC):
        base, *marks = unicodedata.normalize("NFD", letter)
        if (
            letter.isupper()
            and marks
            and all(mark in _COMBINING_ACCENTS for mark in marks)
        ):
            base_by_letter[letter] = base
    return "".join(base_by_letter) + _COMBINING_ACCENTS, "".join(
        base_by_letter.values()
    )


_ACCENTED, _UNACCENTED = _build_accent_table()


def is_blank(text: Column | str) -> Column:
    """Check for null, empty or space-only text. Never null; tabs and newlines are not blank."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def cleaned(text: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def fold(text: Column | str) -> Column:
    """Normalize text for matching: uppercase it and strip accents and trailing spaces."""
    uppercased = F.upper(text)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.rtrim(
        F.when(is_ascii, uppercased).otherwise(
            F.translate(uppercased, _ACCENTED, _UNACCENTED)
        )
    )


def label(text: Column | str, blank: str | None = None) -> Column:
    """Trim and normalize text as a report grouping label, using ``blank`` for blank values."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", fold(trimmed)).otherwise(blank)


def match_key(text_columns: Iterable[str], exact_columns: Iterable[str] = ()) -> Column:
    """Build a non-null composite string key for null-safe matching on all the given columns.

    Normalized text and numbers cast to strings contain no lowercase ASCII letters, so using
    lowercase letters for the separator and the null sentinel cannot cause key collisions.
    """
    key_parts = [fold(name) for name in text_columns]
    key_parts += [F.col(name).cast("string") for name in exact_columns]
    return F.concat_ws("x", *(F.coalesce(part, F.lit("n")) for part in key_parts))
