"""Suffix order of number sequences by prefix doubling, in whole-array steps."""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The starts of all suffixes of codes in order, and ranks by their first 1, 2, 4 ... codes.

    Every part of codes that is to be compared by itself must end in a code of
    its own. Equal ranks in levels[h] mean equal first 2**h codes; in the last
    level all ranks differ. Only suffixes that still share their rank are sorted
    again, so a long repetition costs no more than its own length in each step.
    """
    order = np.argsort(codes, kind="stable")
    rank = np.zeros(len(codes), np.int32)
    levels: list[np.ndarray] = []
    slots, at, keys = np.arange(len(codes)), order, codes[order]
    while len(slots):
        new = np.append(True, keys[1:] != keys[:-1])
        order[slots] = at
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        levels.append(rank.copy())
        slots = slots[~(new & np.append(new[1:], True))]
        at = order[slots]
        keys = rank[at].astype(np.int64) * len(codes) + rank[at + (1 << len(levels) - 1)] if len(at) else codes[:0]
        by = np.argsort(keys, kind="stable")
        at, keys = at[by], keys[by]
    return order, levels


def common_after(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many codes the suffixes that start at a and b share from their beginning, pair by pair."""
    length = np.zeros(len(a), np.int64)
    for h in reversed(range(len(levels))):
        length += (levels[h][a + length] == levels[h][b + length]).astype(np.int64) << h
    return length


def common_before(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many codes before a equal those before b, pair by pair."""
    length = np.zeros(len(a), np.int64)
    for h in reversed(range(len(levels))):
        x, y = a - length - (1 << h), b - length - (1 << h)
        whole = (x >= 0) & (y >= 0)
        length += (whole & (levels[h][np.where(whole, x, 0)] == levels[h][np.where(whole, y, 0)])).astype(np.int64) << h
    return length
