"""Links between rows that share a bucket key, found in sorted partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

# Runs up to this length are compared for the whole batch at once.
SHORT_RUN = 8


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same items as all near pairs among ``size`` items do.

    ``near(i, others)`` tells which of ``others`` are near item ``i``.  An item
    leaves the comparison as soon as it is reached, so a dense group costs
    about one comparison an item and yields one link an item.
    """
    left, queue = np.arange(size), []
    starts, ends = [], []
    while left.size:
        if not queue:
            queue, left = [left[0]], left[1:]
        item = queue.pop()
        hit = near(item, left)
        found, left = left[hit], left[~hit]
        starts.append(np.full(found.size, item))
        ends.append(found)
        queue.extend(found)
    return (np.concatenate(starts), np.concatenate(ends)) if starts else (left, left)


def whole_runs(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no run of equal keys is split between two."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key].iloc[-1] != keys[0]):
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def links_in_runs(keys: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all near rows within each run of equal ``keys``.

    ``near(i, j)`` compares row numbers pairwise, one side possibly a single row.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, keys.size])
    pairs = [(starts[:0], starts[:0])]
    short = np.repeat((lengths <= SHORT_RUN), lengths)
    for gap in range(1, SHORT_RUN):
        first = np.flatnonzero((keys[gap:] == keys[:-gap]) & short[gap:])
        if not first.size:
            break
        hit = near(first, first + gap)
        pairs.append((first[hit], first[hit] + gap))
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        a, b = spanning_links(length, lambda i, others: near(start + i, start + others))
        pairs.append((start + a, start + b))
    return tuple(np.concatenate(side) for side in zip(*pairs))
