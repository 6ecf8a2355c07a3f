"""Per-document counts and ratios used by quality models, as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from linkfold.llm.corpus import WHITESPACE, split_words

_REPEAT_WINDOW = 3
_POSITION_BITS = 32


def text_counts(text: Column) -> Column:
    """Return a struct of counts over an entire non-null text. All counts are 0 for an empty text.

    * ``n_words``, ``word_chars``: whitespace-delimited words, and the code points in them.
    * ``n_symbols``: characters in ``#*$%&|<>``.
    * ``n_dup_lines``: lines that duplicate an earlier line, out of ``n_lines`` non-blank lines.
    * ``n_repeat_words``: words in trigrams that occur at least twice, first occurrence included.
    * ``n_distinct_words``, ``n_upper``, ``n_marks``: distinct words, uppercase letters, and
      characters that are neither letters nor whitespace.

    The struct comes from a generator expression, so it is computed once per row however many
    filters use it. Assign it to its own column before reading its fields.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        word_chars = length(array_join(words, ""))
        fields = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_upper": _count_characters(text, r"\p{Lu}"),
            "n_marks": _count_characters(text, r"[^\p{L}\s]"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)) != ""
    )
    result = _evaluate_once(
        split_words(text),
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )
    return explode(array(result))


def text_ratios(counts: Column) -> dict[str, tuple[Column, Column]]:
    """Return each text ratio as a (numerator, denominator) pair."""
    ratio_fields = {
        "symbol_share": ("n_symbols", "word_chars"),
        "upper_share": ("n_upper", "word_chars"),
        "mark_share": ("n_marks", "word_chars"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "distinct_share": ("n_distinct_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
    }
    return {
        name: (counts[numerator], counts[denominator])
        for name, (numerator, denominator) in ratio_fields.items()
    }


def text_statistics(counts: Column) -> dict[str, Column]:
    """Return word count, mean word length and text ratios as doubles, treating 0/0 as 0."""
    ratios = {"word_length": (counts["word_chars"], counts["n_words"])} | text_ratios(
        counts
    )
    statistics = {
        name: numerator / greatest(denominator, lit(1))
        for name, (numerator, denominator) in ratios.items()
    }
    return {"n_words": counts["n_words"].cast("double")} | statistics


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated once, even if ``func`` uses it in a lambda."""
    return transform(array(value), func)[0]


def _count_characters(text: Column, character_class: str) -> Column:
    matches = regexp_extract_all(text, lit(f"{character_class}+"), 0)
    return length(array_join(matches, ""))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items that share a key with another item. Items must sort by that key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            previous_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(previous_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_duplicate)

    return _evaluate_once(sort_array(items), filter_duplicates)


def _count_repeat_words(words: Column) -> Column:
    """Count words in repeated windows. Sort hashes first so only a few need a text comparison."""

    def window_positions(start: Column) -> list[Column]:
        return [start, *(start + offset for offset in range(1, _REPEAT_WINDOW))]

    def window_words(start: Column) -> list[Column]:
        return [get(words, position) for position in window_positions(start)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*window_words(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def to_text_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window_words(start)).alias("words"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    candidates = _find_duplicates(
        transform(start_words, pack_hash_and_start),
        lambda entry: shiftright(entry, _POSITION_BITS),
    )
    repeats = _find_duplicates(
        transform(candidates, to_text_entry), lambda entry: entry["words"]
    )
    covered_positions = transform(
        repeats, lambda entry: array(*window_positions(entry["start"]))
    )
    return size(array_distinct(flatten(covered_positions)))
