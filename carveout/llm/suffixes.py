"""Suffix array construction and shared substring detection over concatenated token streams."""

import numpy as np
import pandas as pd


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Each pass doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    order = np.arange(size)
    unresolved = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys, prefix_length = tokens, 1
    while len(unresolved):
        sort_idx = np.argsort(keys)
        suffixes = order[unresolved][sort_idx]
        keys = keys[sort_idx]
        order[unresolved] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = (
            np.maximum.accumulate(np.where(is_group_start, unresolved, 0)) + 1
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unresolved = unresolved[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def find_shared_substrings(
    tokens: np.ndarray, stream_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a start and a stream count for each ``length``-token substring in multiple streams.

    ``stream_ids`` gives the stream of each token and must be sorted ascending. Suffixes with a
    common prefix are adjacent in the suffix array. A longer match is reported as several
    overlapping substrings.
    """
    order = suffix_array(tokens)
    order = order[
        order + length <= np.cumsum(np.bincount(stream_ids))[stream_ids[order]]
    ]
    match_idx = np.arange(1, len(order))
    for offset in range(length):
        match_idx = match_idx[
            tokens[order[match_idx] + offset] == tokens[order[match_idx - 1] + offset]
        ]
    is_interval_start = np.diff(match_idx, prepend=-1) > 1
    starts = order[match_idx[is_interval_start] - 1]
    interval_ids = np.append(np.arange(len(starts)), np.cumsum(is_interval_start) - 1)
    match_streams = stream_ids[np.append(starts, order[match_idx])]
    distinct_pairs = pd.unique(match_streams * len(starts) + interval_ids)
    stream_counts = np.bincount(
        distinct_pairs % max(1, len(starts)), minlength=len(starts)
    )
    return starts[stream_counts > 1], stream_counts[stream_counts > 1]
