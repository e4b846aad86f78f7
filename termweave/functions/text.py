"""Column expressions for splitting and cleaning text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
# Every other character, vertical tab and no-break space included, belongs
# to a token.
TOKEN_SEPARATORS = " \t\n\r\f"

# A token is a maximal run of non-separator characters.
TOKEN_PATTERN = "[^ \t\n\r\f]+"

BYTE_ORDER_MARK = "\ufeff"
REPLACEMENT_CHARACTER = "\ufffd"


def token_array(text: Column) -> Column:
    """The tokens of `text` in order; empty for blank text, null for null."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def strip_leading_bom(text: Column, line_no: Column) -> Column:
    """Drop one byte-order mark at the start of a file's first line."""
    return F.when(
        (line_no == 1) & text.startswith(BYTE_ORDER_MARK),
        F.substring(text, 2, 2147483647),
    ).otherwise(text)


def drop_trailing_tabs(line: Column) -> Column:
    """Remove every tab at the end of a stored text line."""
    return F.regexp_replace(line, "\t+\\z", "")


def tab_fields(line: Column) -> Column:
    """Split a line on tab, keeping empty fields (trailing tabs are dropped first)."""
    return F.split(drop_trailing_tabs(line), "\t", -1)
