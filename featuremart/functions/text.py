"""Text cleansing rules, each one native column expression.

:func:`clean_text` removes invisible and mis-encoded characters and squeezes
white space; :func:`clean_underscores` tidies the ``_`` padding that the source
systems add to values; :func:`silver_text` is the two applied in that order,
which is what the silver jobs do to every string column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-encoded byte sequences and the no-break space that the source systems
# leave in names; each occurrence becomes one space.  The three markers are
# 'Ã‚' (U+00C3 U+201A), 'Ã¯Â»Â¿' (a byte-order mark read as Latin-1) and
# U+00A0 (no-break space).
MOJIBAKE_MARKERS = ["\u00c3\u201a", "\u00c3\u00af\u00c2\u00bb\u00c2\u00bf", "\u00a0"]

# Unicode general category "other": controls (tab, newline), format
# characters (zero-width space, byte-order mark), private use, unassigned.
_OTHER_CHARACTERS = r"\p{C}"
_MARKERS = "|".join(MOJIBAKE_MARKERS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column) -> Column:
    """NULL for empty text, the text otherwise."""
    return F.when(F.length(c) > 0, c)


# Text the silver string rule leaves unchanged: words free of white space,
# underscores, 'other' characters, no-break spaces and 'Ã' (the first character
# of both mis-encoded markers), joined by single spaces or single underscores,
# and not ending in '_p'.
_WORD = r"[^\s_\p{C}\u00a0\u00c3]+"
_ALREADY_CLEAN = rf"^{_WORD}(?:[ _]{_WORD})*(?<!_p)\z"


def silver_text_fast(c: Column | str) -> Column:
    """:func:`silver_text` without its final empty-to-NULL step, skipping clean values.

    Most values are already clean; one match against a pattern of clean text
    replaces the six replacements of the full rule for them.  The result is
    the same as :func:`strip_underscores` of :func:`strip_text`.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(_ALREADY_CLEAN), text).otherwise(strip_underscores(strip_text(text)))


def strip_text(c: Column | str) -> Column:
    """:func:`clean_text` without its final empty-to-NULL step."""
    text = _col(c).cast("string")
    text = F.regexp_replace(text, _OTHER_CHARACTERS, "")
    text = F.regexp_replace(text, _MARKERS, " ")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def strip_underscores(c: Column | str) -> Column:
    """:func:`clean_underscores` without its final empty-to-NULL step."""
    text = F.regexp_replace(_col(c).cast("string"), "_+", "_")
    text = F.regexp_replace(text, r"^_|_\z", "")
    return F.regexp_replace(text, r"_p\z", "")


def clean_text(c: Column | str) -> Column:
    """Delete 'other' characters, blank the markers, squeeze and trim spaces.

    ``\\s`` in Java regular expressions is ASCII white space only, so other
    Unicode spaces such as U+2003 are kept.  Empty text becomes NULL.
    """
    return empty_to_null(strip_text(c))


def clean_underscores(c: Column | str) -> Column:
    """Squeeze ``_`` runs, strip one edge ``_`` each side, drop one final ``_p``.

    Spaces are not trimmed; empty text becomes NULL.  ``\\z`` anchors at the
    true end of the text even when it ends in a line break.
    """
    return empty_to_null(strip_underscores(c))


def silver_text(c: Column | str) -> Column:
    """The silver string rule: :func:`clean_text` then :func:`clean_underscores`.

    Both map empty text to NULL and NULL to NULL, so one final empty-to-NULL
    step gives the same result as the two rules applied in turn.
    """
    return empty_to_null(silver_text_fast(c))


# The text rules in DuckDB SQL, for the reference queries of the cleansing
# reports; ``{col}`` is the text column.
CLEAN_TEXT_SQL = (
    "NULLIF(trim(regexp_replace(regexp_replace(regexp_replace({col}, '\\p{{C}}', '', 'g'), "
    "'\u00c3\u201a|\u00c3\u00af\u00c2\u00bb\u00c2\u00bf|' || chr(160), ' ', 'g'), '\\s+', ' ', 'g')), '')"
)
CLEAN_UNDERSCORES_SQL = (
    "NULLIF(regexp_replace(regexp_replace(regexp_replace({col}, '_+', '_', 'g'), "
    "'^_|_$', '', 'g'), '_p$', ''), '')"
)
SILVER_TEXT_SQL = CLEAN_UNDERSCORES_SQL.replace("{col}", CLEAN_TEXT_SQL)
