"""Document-level text statistics, computed in pure Spark SQL without a shuffle."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs_once, literal
from tallyfield.llm.text import (
    NON_WHITESPACE,
    count_characters,
    let_binding,
    split_words_sql,
)

REPEAT_WINDOW = 8


def _window_hashes_sql(words: str, window_size: int) -> str:
    """Return SQL for one hash per sliding window of words.

    Hashes are combined pairwise, up to doubling the span they cover at each step, so each word is read only once.
    """
    hashes = f"transform({words}, word -> xxhash64(word))"
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = let_binding(
            "runs",
            hashes,
            f"zip_with(runs, slice(runs, {step + 1}, size(runs)), (a, b) -> xxhash64(a, b))",
        )
        span += step
    return f"slice({hashes}, 1, size({words}) - {window_size - 1})"


def _repeated_word_count_sql(words: str, window_size: int) -> str:
    """Return SQL that counts the words covered by a window occurring more than once in the text.

    Most texts have no duplicate windows, so distinct window hashes short-circuit to 0. Otherwise, the windows are
    sorted to make duplicates adjacent.
    """
    starts = f"sequence(1, size({words}) - {window_size - 1})"
    hashes = _window_hashes_sql(words, window_size)
    sorted_windows = f"sort_array(transform({starts}, i -> struct(concat_ws(' ', slice({words}, i, {window_size})) AS w, i AS i)))"
    is_duplicate = "x.w = get(windows, k - 1).w OR x.w = get(windows, k + 1).w"
    duplicate_starts = let_binding(
        "windows",
        sorted_windows,
        f"sort_array(filter(windows, (x, k) -> {is_duplicate}).i)",
    )
    newly_covered = (
        f"transform(repeats, (i, k) -> least({window_size}, i - get(repeats, k - 1)))"
    )
    covered_count = let_binding(
        "repeats",
        duplicate_starts,
        f"aggregate({newly_covered}, 0L, (total, n) -> total + n)",
    )
    return (
        f"CASE WHEN size({words}) <= {window_size} THEN 0L "
        f"WHEN size(array_distinct({hashes})) = size({words}) - {window_size - 1} THEN 0L ELSE {covered_count} END"
    )


_LINES = f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE {literal(NON_WHITESPACE)})"

COUNTS = {
    "n_words": "bigint(size(words))",
    "n_distinct_words": "bigint(size(array_distinct(words)))",
    "word_chars": "bigint(length(concat_ws('', words)))",
    "n_symbols": count_characters("text", "[#*$%&|<>]"),
    "n_capitals": count_characters("text", r"\p{Lu}"),
    "n_digits": count_characters("text", "[0-9]"),
    "n_exclamations": count_characters("text", "[!?]"),
    "n_stops": count_characters("text", "[.,;:]"),
    "n_lines": "bigint(size(lines))",
    "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
    "n_repeat_words": _repeated_word_count_sql("words", REPEAT_WINDOW),
}

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_statistics(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the ``text`` column with the requested ``COUNTS`` and ``RATIOS``. All are 0 for a null or blank text."""
    names, passthrough_columns = list(dict.fromkeys(names)), [
        column for column in df.columns if column != "text"
    ]
    count_exprs = {
        count_name: COUNTS[count_name]
        for name in names
        for count_name in RATIOS.get(name, [name])
    }
    if not count_exprs:
        return df.drop("text")
    output_exprs = [
        (
            "{} / greatest({}, 1) AS {}".format(*RATIOS[name], name)
            if name in RATIOS
            else name
        )
        for name in names
    ]
    tokenized = df.select(
        "*", aliased_exprs_once(words=split_words_sql("text"), lines=_LINES)
    )
    return tokenized.select(
        *passthrough_columns, aliased_exprs_once(**count_exprs)
    ).selectExpr(*passthrough_columns, *output_exprs)
