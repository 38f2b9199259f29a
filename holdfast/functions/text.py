"""Normalization of labels, e-mail addresses and SQL statements."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
    xxhash64,
)

# All repeated groups use possessive quantifiers, which Java matches iteratively rather than
# recursively, so long inputs cannot overflow the stack.
_NEXT_COMMENT_PATTERN = (
    r"(?s)\G((?:[^'/-]++|'[^']*+'?+|-(?!-)|/(?!\*))*+)(?:--[^\n]*+|/\*.*?(?:\*/|\z))"
)
_LITERAL_OR_NUMBER_PATTERN = (
    r"'(?:[^']++|'')*+'?|(?<![A-Za-z0-9_])[0-9]++(?:\.[0-9]++)?"
)
_IRREGULAR_WHITESPACE_PATTERN = r"[ \t\r\n]{2,}+|[\t\r\n]"
_PLACEHOLDER_LIST_PATTERN = r"\( ?\?(?: ?, ?\?)*+ ?\)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def normalize_text(text_col: str) -> Column:
    """Trim spaces and lowercase ASCII letters, for comparing user-entered text."""
    return ascii_lower(trim(text_col))


def safe_folder_name(label_col: str) -> Column:
    """Convert a label to a filesystem-safe folder name, with a hash suffix to avoid collisions."""
    slug = regexp_extract(regexp_replace(label_col, "[^A-Za-z0-9]+", "_"), ".{0,40}", 0)
    return concat_ws("-", slug, lower(F.hex(xxhash64(label_col))))


def mask_statement(sql_col: str) -> Column:
    """Replace SQL string and numeric literals with ``?`` and comments with a space.

    Comment matching skips string literals, so ``'--'`` is treated as a literal and the apostrophe
    in ``/* don't */`` does not start one.
    """
    sql_text = col(sql_col)
    may_have_comment = sql_text.contains("--") | sql_text.contains("/*")
    without_comments = when(
        may_have_comment, regexp_replace(sql_text, _NEXT_COMMENT_PATTERN, "$1 ")
    ).otherwise(sql_text)
    return regexp_replace(without_comments, _LITERAL_OR_NUMBER_PATTERN, "?")


def normalize_statement(masked_col: str) -> Column:
    """Lowercase a masked statement, collapse whitespace and reduce placeholder lists to ``(?)``."""
    normalized = trim(
        regexp_replace(ascii_lower(col(masked_col)), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return regexp_replace(normalized, _PLACEHOLDER_LIST_PATTERN, "(?)")
