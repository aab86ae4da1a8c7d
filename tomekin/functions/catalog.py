"""Column expressions for cleaning catalog fields."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split, when


def flatten_title(title: Column) -> Column:
    """Join the lines of a multi-line title (title, subtitle, ...) with colons."""
    return regexp_replace(title, r"\r?\n", ": ")


def parse_strict_date(date_str: Column) -> Column:
    """Parse a yyyy-mm-dd date, returning null for any other format or an invalid calendar date."""
    return when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_str.try_cast("date"),
    )


def split_subject_heading(subject: Column) -> Column:
    """Split a subject heading into levels. ``--`` is a delimiter only when it has whitespace on both sides."""
    return split(subject, r"\s+--\s+")
