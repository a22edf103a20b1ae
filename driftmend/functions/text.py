"""Extract ``KEY: value`` fields, bullet lists and fenced code blocks from free text.

LF is the only line terminator, keys ignore ASCII case, and null is treated as an empty string.
Patterns use possessive quantifiers to avoid backtracking and stack overflows on long responses.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
# Characters stripped from both ends of a bullet line.
BULLET_STRIP_CHARS = " \t\r-*"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def default_if_empty(text: Column, default: Column) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), default)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Plain ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def field(text: Column, key: str) -> Column:
    """Extract the value after the first ``KEY:`` that starts a line, or an empty string if absent.

    The value may be on a later line, so a key with no inline value takes the next non-blank line.
    """
    return trim_whitespace(
        F.regexp_extract(
            null_to_empty(text), rf"{_build_key_pattern(key)}{SPACE}*+([^\n]*+)", 1
        )
    )


def extract_bullets(text: Column, key: str) -> Column:
    """Extract the items of the first ``-`` or ``*`` list under ``KEY:``.

    If there is no list, the key's inline value is the only item, unless it is empty or "none".
    """
    heading_pattern = rf"{_build_key_pattern(key)}[{SPACE}&&[^\n]]*+\n"
    block = F.regexp_extract(
        null_to_empty(text), rf"{heading_pattern}((?:{SPACE}*+[-*][^\n]++)++)", 1
    )
    bullet_lines = F.filter(
        F.split(block, "\n"), lambda line: trim_whitespace(line) != ""
    )
    bullet_items = F.transform(
        bullet_lines, lambda line: F.btrim(line, F.lit(BULLET_STRIP_CHARS))
    )
    inline_value = F.regexp_replace(field(text, key), r"(?i)\Anone\z", "")
    return F.array_remove(
        F.when(block != "", bullet_items).otherwise(F.array(inline_value)), ""
    )


def extract_code_block(text: Column, language: str) -> Column:
    """Extract the trimmed body of the first closed ``language`` code fence, or an empty string."""
    return trim_whitespace(
        F.regexp_extract(
            null_to_empty(text), f"(?is)```{re.escape(language)}(.*?)```", 1
        )
    )


def extract_first_integer(text: Column) -> Column:
    """Parse the first sequence of digits; return 0 if there is none or it overflows a bigint."""
    digits = F.regexp_extract(text, "[0-9]++", 0)
    return F.coalesce(F.concat(F.lit("0"), digits).try_cast("bigint"), F.lit(0))


def scored_note(text: Column) -> Column:
    """Parse text like "8 - tidy" into ``score`` and ``note``. Other formats give a note with score 0."""
    score_pattern = rf"\A[0-9]++{SPACE}*+[-:]"
    return F.struct(
        extract_first_integer(F.regexp_extract(text, score_pattern, 0)).alias("score"),
        trim_whitespace(F.regexp_replace(text, score_pattern, "")).alias("note"),
    )


def _build_key_pattern(key: str) -> str:
    return f"(?idm)^{re.escape(key)}:"
