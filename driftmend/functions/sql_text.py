"""Find, replace and compare column names in SQL text without parsing it.

Names are passed as Column expressions so they can vary by row. Matching is literal and ignores
ASCII case, and SQL comments are treated the same as code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftmend.functions.columns import is_true
from driftmend.functions.text import ascii_lower, null_to_empty

# A stale name must not be followed by a letter or underscore; a whole-word match has no word
# character on either side. Detection uses the looser pattern to favor false positives over misses.
STALE_NAME_END = "(?![A-Za-z_])"
WORD_START = "(?<![A-Za-z0-9_])"
WORD_END = "(?![A-Za-z0-9_])"


def contains_text(sql: Column, text: Column) -> Column:
    """Return whether ``text`` occurs anywhere in ``sql``."""
    return F.regexp_like(null_to_empty(sql), _build_name_pattern(text))


def count_stale_references(sql: Column, old_name: Column) -> Column:
    """Count the remaining references to ``old_name`` in ``sql``."""
    return F.regexp_count(
        null_to_empty(sql), _build_name_pattern(old_name, after=STALE_NAME_END)
    )


def has_stale_reference(sql: Column, old_name: Column) -> Column:
    """Return whether ``sql`` still references ``old_name``."""
    return F.regexp_like(
        null_to_empty(sql), _build_name_pattern(old_name, after=STALE_NAME_END)
    )


def first_stale_line(sql: Column, old_name: Column) -> Column:
    """Return the 1-based line number of the first reference to ``old_name``, or null if none."""
    prefix = F.split(sql, _build_name_pattern(old_name, after=STALE_NAME_END), 2)[0]
    return F.when(
        has_stale_reference(sql, old_name), F.regexp_count(prefix, F.lit("\n")) + 1
    )


def is_fixed(sql: Column, old_name: Column, new_name: Column) -> Column:
    """Return whether ``sql`` contains ``new_name`` and no longer references ``old_name``."""
    return ~has_stale_reference(sql, old_name) & contains_text(sql, new_name)


def count_word(sql: Column, name: Column) -> Column:
    """Count whole-word occurrences of ``name``."""
    return F.regexp_count(
        null_to_empty(sql), _build_name_pattern(name, WORD_START, WORD_END)
    )


def replace_word(sql: Column, old_name: Column, new_name: Column) -> Column:
    """Replace whole-word occurrences of ``old_name``, leaving the rest of ``sql`` unchanged."""
    return F.regexp_replace(
        sql,
        _build_name_pattern(old_name, WORD_START, WORD_END),
        _escape_regex(new_name),
    )


def is_rename_of(
    patch: Column, original: Column, old_name: Column, new_name: Column
) -> Column:
    """Return whether ``patch`` equals ``original`` after the rename, normalizing case and whitespace."""

    def normalize(sql: Column) -> Column:
        return ascii_lower(F.trim(F.regexp_replace(sql, r"[ \t\r\n]+", " ")))

    return is_true(
        normalize(patch) == normalize(replace_word(original, old_name, new_name))
    )


def code_lines(sql: Column) -> Column:
    """Return the non-empty lines of ``sql`` with trailing whitespace removed."""
    lines = F.transform(
        F.split(null_to_empty(sql), "\n"), lambda line: F.rtrim(line, F.lit(" \t\r"))
    )
    return F.array_remove(lines, "")


def count_common(left: Column, right: Column) -> Column:
    """Return the size of the multiset intersection of two string arrays.

    A single sort groups equal items, with those from ``left`` first. Each ``right`` item is then
    paired with one unmatched ``left`` item, so no explode or shuffle is needed.
    """

    def tag_side(items: Column, is_right: bool) -> Column:
        return F.transform(
            items,
            lambda item: F.struct(
                item.alias("item"), F.lit(is_right).alias("is_right")
            ),
        )

    def build_state(item: Column, n_unmatched: Column, n_common: Column) -> Column:
        return F.struct(
            item.alias("item"), n_unmatched.alias("waiting"), n_common.alias("common")
        )

    def update_state(acc: Column, entry: Column) -> Column:
        n_unmatched = F.when(entry["item"] == acc["item"], acc["waiting"]).otherwise(0)
        return build_state(
            entry["item"],
            n_unmatched + F.when(entry["is_right"], -1).otherwise(1),
            acc["common"] + (entry["is_right"] & (n_unmatched > 0)).cast("int"),
        )

    entries = F.sort_array(F.concat(tag_side(left, False), tag_side(right, True)))
    return F.aggregate(
        entries, build_state(F.lit(""), F.lit(0), F.lit(0)), update_state
    )["common"]


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _build_name_pattern(name: Column, before: str = "", after: str = "") -> Column:
    return F.concat(F.lit(f"(?i){before}"), _escape_regex(name), F.lit(after))
