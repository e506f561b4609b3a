"""Whitespace definitions for word splitting, and SQL expression builders for text columns."""

from string import ascii_lowercase, ascii_uppercase

from tallyfield.functions.expressions import literal

# Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = " \t\n\v\f\r"
WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def split_words_sql(text: str) -> str:
    """Return SQL that splits ``text`` into an array of words; null yields an empty array."""
    return f"array_remove(split(coalesce({text}, ''), {literal(WHITESPACE + '+')}), '')"


def normalize_whitespace(text: str) -> str:
    """Return SQL that trims ``text`` and collapses each run of whitespace to a single space."""
    return f"array_join({split_words_sql(text)}, ' ')"


def ascii_lower_sql(text: str) -> str:
    """Return SQL that lowercases A-Z in ``text`` and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def count_characters(text: str, character_class: str) -> str:
    """Return SQL that counts the characters of ``text`` matching a regex character class; null yields 0."""
    stripped = f"regexp_replace({text}, {literal(character_class + '+')}, '')"
    return f"bigint(coalesce(length({text}) - length({stripped}), 0))"


def let_binding(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once even if used in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def in_fold(key: str, fold: int, n_folds: int = 5) -> str:
    """Return SQL testing whether the CRC-32 of ``key`` as a string, mod ``n_folds``, is ``fold``; false for null."""
    return f"(crc32(binary(string({key}))) % {n_folds} <=> {fold})"
