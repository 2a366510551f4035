"""Column expressions for tokenising, comparing and formatting strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column

# Token delimiters: Unicode whitespace and the four ASCII information separators.
_SEPARATORS = r"\p{IsWhite_Space}\x1c-\x1f"


def ascii_words(text: ColumnOrName, length: int | None = None) -> Column:
    """Extract the tokens of ``text`` that contain only ASCII letters, preserving order and case.

    Tokens containing punctuation, digits or accents are dropped entirely. If ``length`` is given,
    only tokens of that length are kept.
    """
    letters_pattern = "[A-Za-z]++" if length is None else f"[A-Za-z]{{{length}}}"
    token_pattern = f"(?<![^{_SEPARATORS}]){letters_pattern}(?![^{_SEPARATORS}])"
    return F.regexp_extract_all(text, F.lit(token_pattern), 0)


def equals_ignoring_case(text: ColumnOrName, value: str) -> Column:
    """Check case-insensitive equality. Whitespace is significant, and null never matches."""
    return F.upper(text).eqNullSafe(value.upper())


def label(first: ColumnOrName, last: ColumnOrName, group: ColumnOrName) -> Column:
    """Format a label as ``First Last (GROUP)``, or return null if any part is null."""
    return F.concat(first, F.lit(" "), last, F.lit(" ("), group, F.lit(")"))


def concat_matching_names(conditions: Mapping[str, ColumnOrName]) -> Column:
    """Return the names whose condition is true, comma-separated in order; empty if none match."""
    return F.concat_ws(
        ",", *[F.when(as_column(cond), name) for name, cond in conditions.items()]
    )
