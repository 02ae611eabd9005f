"""String and array column expressions with no built-in Spark equivalent."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def total(values: Column) -> Column:
    """Sum a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum.

    The stride doubles on each pass. Appending to an array instead would copy it for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    levels = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(levels, values, scan_step)


def value_counts(values: Column) -> Column:
    """Return each distinct `value` and its `count`, sorted by value. Elements must be non-null."""

    def run_length_encode(sorted_values: Column) -> Column:
        def mark_run_end(value: Column, i: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i)

        def build_runs(run_ends: Column) -> Column:
            def build_run(end: Column, i: Column) -> Column:
                count = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(sorted_values[end].alias("value"), count.alias("count"))

            return F.transform(run_ends, build_run)

        return bind_once(
            F.array_compact(F.transform(sorted_values, mark_run_end)), build_runs
        )

    return bind_once(F.sort_array(values), run_length_encode)


def count_leading_matches(
    values: Column, length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements that satisfy `predicate`, using binary search.

    `values` has at most `length` elements. Once false, `predicate` must be false for all the rest.
    """

    def advance(count: Column, step: Column) -> Column:
        return count + F.when(
            predicate(F.get(values, count + step - 1)), step
        ).otherwise(0)

    steps = [1 << bit for bit in range(length.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_groups(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_group_start(current: Column, i: Column) -> Column:
            return F.when((i == 0) | (current["start"] > F.get(max_ends, i - 1)), i)

        def build_spans(group_starts: Column) -> Column:
            def build_span(start_idx: Column, i: Column) -> Column:
                next_idx = F.coalesce(F.get(group_starts, i + 1), F.size(sorted_spans))
                return span(sorted_spans[start_idx]["start"], max_ends[next_idx - 1])

            return F.transform(group_starts, build_span)

        return bind_once(
            F.array_compact(F.transform(sorted_spans, mark_group_start)), build_spans
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge_groups(sorted_spans, max_ends),
        )

    return bind_once(F.sort_array(spans), merge_sorted)


def covered_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans, or 0 for null."""
    lengths = F.transform(spans, lambda x: x["end"] - x["start"])
    return F.coalesce(total(lengths), F.lit(0)).cast("long")


def uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)
