"""Column expressions for cleaning and comparing legacy text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_spaces(text: ColumnOrName) -> Column:
    """Strip U+0020 from both ends. Tabs and no-break spaces are preserved so that they show up in reports."""
    return F.trim(text)


def fold_case(text: ColumnOrName) -> Column:
    """Upper-case a key for case-insensitive comparison."""
    return F.upper(text)


def location_key(location: ColumnOrName) -> Column:
    """Normalize a legacy location into its lookup key."""
    return fold_case(trim_spaces(location))


def has_text(text: ColumnOrName) -> Column:
    """Check that a string is not null, empty or all spaces."""
    return trim_spaces(null_to_empty(text)) != ""


def letters_and_digits(text: ColumnOrName) -> Column:
    """Lower-case the text and keep only Unicode letters and decimal digits. No Unicode normalization is applied."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def word_set(text: ColumnOrName) -> Column:
    """Split on spaces and return the sorted distinct words, reduced to lower-case letters and digits."""
    words = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd} ]+", ""), " ")
    return F.sort_array(F.array_distinct(F.array_remove(words, "")))


def clean_phone(phone: ColumnOrName) -> Column:
    """Keep only ASCII digits and hyphens."""
    return F.regexp_replace(phone, "[^0-9-]+", "")


def replace_literals(
    text: ColumnOrName, replacements: Iterable[tuple[str, str]]
) -> Column:
    """Apply (old, new) substring replacements in order, each to the result of the previous one."""
    result = as_column(text)
    for old, new in replacements:
        result = F.replace(result, F.lit(old), F.lit(new))
    return result


def compose_note(header: ColumnOrName, *details: ColumnOrName) -> Column:
    """Build a note from a header line and one line per detail. Skips blanks and '0' (legacy reports' 'none')."""
    lines = [
        F.when(has_text(detail) & (as_column(detail) != "0"), as_column(detail))
        for detail in details
    ]
    return F.concat_ws("\n", null_to_empty(header), *lines, F.lit(""))


def value_pattern(text: ColumnOrName) -> Column:
    """Return a value's format mask: 'A' per run of ASCII letters, '9' per digit. 'p$12.50' becomes 'A$99.99'."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "A"), "[0-8]", "9")
