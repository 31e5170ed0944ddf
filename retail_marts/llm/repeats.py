"""Maximal repeats inside blocks of text: anchors, fragments, and the suffix array over them.

Everything here works on NumPy arrays of one task. `suffix_dedup` deals the
work out with Spark.

A window is a string of `size` bytes. Its anchor is the GRAM bytes in it with
the smallest hash, so equal windows have equal anchors at equal places,
wherever they occur. A fragment is what consecutive windows with one anchor
cover. It is held as a row of bytes in which the anchor always starts at column
`size - GRAM`, with zeros outside the fragment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

GRAM = 20
SLICE = 1 << 18
PLACE_BITS = np.uint64(20)
BASE = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
DIVERSE = 256


def power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of bytes."""
    width = -rows.shape[1] % 8
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, width))) if width else rows).view(np.uint64)
    out = np.zeros(len(rows), np.uint64)
    for column in range(words.shape[1]):
        out = mixed(out + words[:, column] + np.uint64(column + 1))
    return out


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes that start at each place, built from halves."""
    one = BYTE_HASHES[text]
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    sixteen = eight[:-8] * power(8) + eight[8:]
    return mixed(sixteen[:-4] * power(4) + four[16:])


class Fragments(NamedTuple):
    anchor: np.ndarray  # place of the anchor in the block
    first: np.ndarray   # first and last window, counted from the leftmost that can hold the anchor
    last: np.ndarray
    hash: np.ndarray    # of the anchor


def find_fragments(text: np.ndarray, ends: np.ndarray, size: int) -> Fragments:
    """Fragments of a block, for the `ends` of its documents. No window crosses an end."""
    starts = np.concatenate(([0], ends[:-1]))
    change = np.zeros(len(text) + 1, np.int8)  # may wrap where many empty documents begin, but sums to 0 or 1
    np.add.at(change, starts, 1)
    np.add.at(change, np.maximum(starts, ends - size + 1), -1)
    whole = np.cumsum(change[:-1], dtype=np.int8) > 0
    reach, found = size - GRAM, []
    for at in range(0, len(text) - size + 1, SLICE):
        hashes = gram_hashes(text[at:at + SLICE + size - 1])
        low = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < reach + 1:
            step = min(width, reach + 1 - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        anchor = (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        window = np.flatnonzero(whole[at:at + len(anchor)])
        if not len(window):
            continue
        anchor = anchor[window]
        new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(window)) - 1
        anchor = anchor[first]
        found.append((anchor + at, window[first] - anchor + reach, window[last] - anchor + reach, hashes[anchor]))
    if not found:
        return Fragments(*(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64))
    return Fragments(*map(np.concatenate, zip(*found)))


def fragment_rows(text: np.ndarray, found: Fragments, size: int) -> np.ndarray:
    reach = size - GRAM
    padded = np.concatenate((np.zeros(reach, np.uint8), text, np.zeros(size, np.uint8)))
    rows = sliding_window_view(padded, reach + size)[found.anchor]
    column = np.arange(reach + size)
    return rows * ((column >= found.first[:, None]) & (column < found.last[:, None] + size))


def fragment_codes(rows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Equal for equal fragments. The extent counts, as texts may hold zero bytes themselves."""
    return mixed(row_hashes(rows) + (first.astype(np.uint64) << np.uint64(16)) + last.astype(np.uint64))


class Repeats(NamedTuple):
    """One row per repeat and fragment that holds it."""

    fragment: np.ndarray
    window: np.ndarray   # where the repeat starts in the fragment's row
    length: np.ndarray
    lowest: np.ndarray   # smallest doc_id that holds the repeat
    group: np.ndarray    # number of the repeat


def maximal_repeats(rows: np.ndarray, first: np.ndarray, last: np.ndarray, lowest: np.ndarray,
                    several: np.ndarray, size: int) -> Repeats:
    """Repeats of at least `size` bytes among different fragments, each as long as its fragments allow.

    `lowest` is the smallest doc_id of a fragment, and `several` says whether
    it occurs more than once. A fragment that does is a repeat by itself.
    Fragments that share an anchor are compared in a suffix array with common
    prefix lengths.
    """
    alone = np.flatnonzero(several)
    found = [(alone, first[alone], last[alone] - first[alone] + size, lowest[alone], np.arange(len(alone)))]
    groups = len(alone)
    _, anchor, fellows = np.unique(row_hashes(rows[:, size - GRAM:size]), return_inverse=True, return_counts=True)
    mixed_anchor = np.flatnonzero(fellows[anchor] > 1)
    fragment, window = _uncommon_starts(rows, first, last, mixed_anchor, size)
    if len(fragment):
        width = rows.shape[1]
        wide = np.pad(rows[fragment], ((0, 0), (0, width)))
        suffixes = wide[np.arange(len(fragment))[:, None], window[:, None] + np.arange(width)]
        filled = np.pad(suffixes, ((0, 0), (0, -width % 8)))
        order = np.lexsort(np.ascontiguousarray(filled).view(">u8").astype(np.uint64).T[::-1])
        fragment, window, suffixes = fragment[order], window[order], suffixes[order]
        lengths = last[fragment] - window + size
        differ = suffixes[1:] != suffixes[:-1]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        common = np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))
        before = np.where(window > first[fragment], rows[fragment, np.maximum(window - 1, 0)].astype(np.int64), DIVERSE)
        intervals = prefix_intervals(common.tolist(), before.tolist(), lowest[fragment].tolist(), size)
        if intervals:
            left, right, length, low = np.array(intervals, np.int64).T
            n = right - left + 1
            member = np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append((fragment[member], window[member], np.repeat(length, n), np.repeat(low, n),
                          np.repeat(np.arange(len(n)) + groups, n)))
    return Repeats(*map(np.concatenate, zip(*found)))


def prefix_intervals(common: list[int], before: list[int], lowest: list[int], least: int) -> list[tuple]:
    """Common-prefix intervals of a suffix array that no longer repeat contains.

    `common[i]` is the common prefix length of suffixes i and i + 1, and
    `before` the byte before each suffix. A stack holds the open intervals,
    each inside the one below. An interval closes when the common prefix gets
    shorter. If the same byte comes before all its suffixes, the repeat goes on
    to the left and is left to a longer one. Returns (first suffix, last
    suffix, length, smallest of `lowest`).
    """
    out = []
    stack: list[list[int]] = []  # length, first suffix, byte before or DIVERSE, smallest doc_id
    for i, length in enumerate([*common, 0]):
        start, byte, low = i, before[i], lowest[i]
        while stack and stack[-1][0] > length:
            closed, start, seen, lower = stack.pop()
            byte = byte if byte == seen else DIVERSE
            low = min(low, lower)
            if byte == DIVERSE:
                out.append((start, i, closed, low))
        if length >= least:
            if stack and stack[-1][0] == length:
                stack[-1][2] = byte if byte == stack[-1][2] else DIVERSE
                stack[-1][3] = min(low, stack[-1][3])
            else:
                stack.append([length, start, byte, low])
    return out


def _uncommon_starts(rows: np.ndarray, first: np.ndarray, last: np.ndarray, among: np.ndarray,
                     size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that several fragments share and before which not all have the same byte, as (fragment, window)."""
    own, start, stop = rows[among], first[among], last[among]
    codes = np.zeros(len(among), np.uint64)
    for column in range(size):
        codes = codes * power(1) + BYTE_HASHES[own[:, column]]
    found = []
    for window in range(size - GRAM + 1):
        if window:
            codes = ((codes - BYTE_HASHES[own[:, window - 1]] * power(size - 1)) * power(1)
                     + BYTE_HASHES[own[:, window + size - 1]])
        held = np.flatnonzero((start <= window) & (window <= stop))
        if not len(held):
            continue
        held = held[np.argsort(codes[held], kind="stable")]
        code = codes[held]
        begins = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1])))
        n = np.diff(np.append(begins, len(held)))
        before = np.where(start[held] < window, own[held, max(window - 1, 0)].astype(np.int64), DIVERSE)
        lowest, highest = np.minimum.reduceat(before, begins), np.maximum.reduceat(before, begins)
        held = held[np.repeat((n > 1) & ((lowest != highest) | (highest == DIVERSE)), n)]
        found.append((among[held], np.full(len(held), window)))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))
