"""Column expressions for parsing and formatting book ids in URIs, file names, listing lines and mirror paths."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

# Catalog ids are limited to 18 digits so that they always fit in a 64-bit integer.
MAX_CATALOG_ID = 10**18 - 1
# File name suffixes a book can have on a mirror, from highest to lowest priority.
MIRROR_SUFFIXES = (".txt", "-8.txt", "-0.txt")

_MIRROR_FILE_NAME = (
    rf"/([1-9][0-9]{{0,17}})({'|'.join(map(re.escape, MIRROR_SUFFIXES))})\z"
)


def id_from_uri(uri: Column) -> Column:
    """Parse the last segment of a book's URI as an id, or return null if it is not 1 to 18 digits."""
    return regexp_extract(
        substring_index(uri, "/", -1), r"\A[0-9]{1,18}\z", 0
    ).try_cast("bigint")


def id_from_file_name(name: Column) -> Column:
    """Parse the part of a file name before its last dot as an id, or return null if it is not a 64-bit integer."""
    return regexp_extract(name, r"\A([+-]?[0-9]+)\.[^.]*\z", 1).try_cast("bigint")


def id_from_listing_line(line: Column) -> Column:
    """Parse the id from a line in ``text_file_name`` format, ignoring surrounding whitespace; otherwise return null."""
    return regexp_extract(line, r"\A\s*(0|-?[1-9][0-9]*)\.txt\s*\z", 1).try_cast(
        "bigint"
    )


def id_from_path(path: Column) -> Column:
    """Parse a path's base name, without its optional extension, as an id, or return null if not 1 to 18 digits."""
    return regexp_extract(path, r"(?:\A|/)([0-9]{1,18})(?:\.[^./]*)?/*\z", 1).try_cast(
        "bigint"
    )


def text_file_name(book_id: Column) -> Column:
    """Return the file name of a book's cleaned text, which is also its entry in a listing."""
    return concat(book_id.cast("string"), lit(".txt"))


def mirror_directory(book_id: Column) -> Column:
    """Where a mirror keeps a book: 15453 lies in ``1/5/4/5/15453``, and 7 in ``0/7``."""
    leading_digits = call_function("div", book_id, lit(10)).cast("string")
    return concat(
        regexp_replace(leading_digits, "[0-9]", "$0/"), book_id.cast("string")
    )


def mirror_path(book_id: Column, suffix: Column) -> Column:
    """Return the path of a book's file with the given suffix, relative to the mirror root."""
    return concat(mirror_directory(book_id), lit("/"), book_id.cast("string"), suffix)


def id_from_mirror_path(path: Column) -> Column:
    """Parse the positive book id from a ``mirror_path``, or return null for unrecognized or misplaced files."""
    book_id = regexp_extract(path, _MIRROR_FILE_NAME, 1).try_cast("bigint")
    return when(
        path == mirror_path(book_id, regexp_extract(path, _MIRROR_FILE_NAME, 2)),
        book_id,
    )


def mirror_suffix_priority(path: Column) -> Column:
    """Return the 1-based position of a mirror path's suffix in ``MIRROR_SUFFIXES``."""
    return array_position(
        lit(list(MIRROR_SUFFIXES)), regexp_extract(path, _MIRROR_FILE_NAME, 2)
    ).cast("int")
