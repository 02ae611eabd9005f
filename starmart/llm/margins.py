"""Find repeated windows among suffixes that prefix doubling has grouped by a common core.

Each window is assigned to the suffix at its first anchor. A suffix's earliest window starts at
`first`, `lead` bytes before the anchor. `margin` is the text spanned by its windows with the core
removed, and each window contains `outside` bytes of it. Two windows with the same core are equal if
the core is at the same offset in both and their margin bytes match. In periodic text, a suffix also
represents the suffixes in the next `skipped` bytes.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import chunk_slices, map_batches

# Cores with more suffixes than this have their margins compared via a shuffle, not in one task.
GROUP_LIMIT = 5000
CORE_KEY_COLUMNS = ["round", "rank"]
MEMBER_COLUMNS = ["text_id", "first", "skipped", "lead", "margin"]


def find_repeated_spans(
    suffixes: DataFrame, length: int, group_limit: int
) -> DataFrame:
    """Return one span (`text_id`, `start`, `end`) covering each suffix's repeated windows, if any.

    `suffixes` must contain `CORE_KEY_COLUMNS`, `MEMBER_COLUMNS`, `outside` and `count`, the number
    of suffixes that share the core.
    """
    is_large_group = F.col("count") > group_limit
    repeats = _find_repeats_in_tasks(suffixes.filter(~is_large_group)).union(
        _find_repeats_by_shuffle(suffixes.filter(is_large_group))
    )
    start = F.col("first") + F.col("low")
    end = F.col("first") + F.col("high") + length + F.col("skipped")
    return repeats.select("text_id", start.alias("start"), end.alias("end"))


def _find_repeats_in_tasks(suffixes: DataFrame) -> DataFrame:
    """Return the indices of each suffix's first and last repeated window as `low` and `high`."""
    members = F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("members")
    cores = (
        suffixes.repartition(*CORE_KEY_COLUMNS)
        .groupBy(*CORE_KEY_COLUMNS, "outside")
        .agg(members)
        .drop(*CORE_KEY_COLUMNS)
    )
    return map_batches(
        cores,
        _compare_core_members,
        "text_id long, first int, skipped int, low int, high int",
    )


def _compare_core_members(cores: pa.RecordBatch) -> Iterator[list]:
    sizes = cores["members"].value_lengths().to_numpy()
    for chunk in chunk_slices(sizes, 10 * GROUP_LIMIT):
        *passthrough_columns, leads, margins = (
            cores["members"][chunk].flatten().flatten()
        )
        all_keys = zip(
            leads.to_numpy().tolist(), margins.to_numpy(zero_copy_only=False)
        )
        repeats = []
        for size, margin_bytes in zip(
            sizes[chunk], cores["outside"][chunk].to_pylist(), strict=True
        ):
            keys = list(islice(all_keys, size))
            repeats += map(
                _find_repeated_window_indices(Counter(keys), margin_bytes).get, keys
            )
        bounds = np.array(
            [(indices[0], indices[-1]) for indices in repeats if indices], np.int32
        ).reshape(-1, 2)
        has_repeats = [bool(indices) for indices in repeats]
        yield [
            *(column.filter(has_repeats) for column in passthrough_columns),
            *bounds.T,
        ]


def _find_repeated_window_indices(
    key_counts: Counter, margin_bytes: int
) -> dict[tuple, Sequence[int]]:
    """Map each (lead, margin) key of one core to the indices of its repeated windows."""
    shifts = {key: range(len(key[1]) - margin_bytes + 1) for key in key_counts}
    if min(key_counts.values()) > 1:
        return shifts
    windows = {
        (lead, margin): [
            (lead - shift, margin[shift : shift + margin_bytes]) for shift in key_shifts
        ]
        for (lead, margin), key_shifts in shifts.items()
    }
    window_counts = Counter(
        [window for key_windows in windows.values() for window in key_windows]
    )
    for key, key_windows in windows.items():
        if key_counts[key] == 1:
            shifts[key] = [
                shift
                for shift, window in enumerate(key_windows)
                if window_counts[window] > 1
            ]
    return shifts


def _find_repeats_by_shuffle(suffixes: DataFrame) -> DataFrame:
    """Find repeated windows by counting all windows and excluding the unique ones.

    Equivalent to `_find_repeats_in_tasks`, but scales to any number of suffixes per core.
    """
    shifts = F.sequence(F.lit(0), F.length("margin") - F.col("outside"))
    suffix_key_aggs = [F.min(name).alias(name) for name in ("text_id", "first")]
    margin_groups = suffixes.groupBy(*CORE_KEY_COLUMNS, "outside", "lead", "margin")
    windows = margin_groups.agg(F.count("*").alias("n"), *suffix_key_aggs).withColumn(
        "shift", F.explode(shifts)
    )
    content = F.substring("margin", F.col("shift") + 1, F.col("outside"))
    window_counts = windows.groupBy(
        *CORE_KEY_COLUMNS, F.col("lead") - F.col("shift"), content
    ).agg(F.sum("n").alias("n"), F.min("shift").alias("shift"), *suffix_key_aggs)
    unique_windows = window_counts.filter("n = 1").groupBy("text_id", "first")
    unique_windows = unique_windows.agg(F.collect_list("shift").alias("unique"))
    repeated_shifts = F.array_except(shifts, F.coalesce("unique", F.array()))
    with_shifts = suffixes.join(
        unique_windows, ["text_id", "first"], "left"
    ).withColumn("shifts", repeated_shifts)
    return with_shifts.filter(F.size("shifts") > 0).select(
        "text_id", "first", "skipped", F.array_min("shifts"), F.array_max("shifts")
    )
