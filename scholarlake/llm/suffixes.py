"""Anchored runs of a text, and maximal repeats by an enhanced suffix array.

All 50-byte strings of a corpus are too many to sort in one place. They are dealt out by
anchors: the anchor of a 50-byte string is the smallest hash of the 20-byte strings in it.
Equal strings have equal anchors, so each share of anchors can be searched on its own.
Neighbouring positions mostly have the same anchor and go together as one run.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from scholarlake.llm.words import Ragged

LEAST = 50  # bytes of the shortest repeat
GRAM = 20  # bytes under one anchor hash
LONGEST_RUN = 64  # positions; in periodic text an anchor could go on for ever
SLICE = 1 << 15  # positions worked on at a time, few enough for a processor's cache
U = np.uint64


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one."""
    values = (values ^ (values >> U(32))) * U(0xD6E8FEB86659FD93)
    values = (values ^ (values >> U(32))) * U(0xD6E8FEB86659FD93)
    return values ^ (values >> U(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15))
BASE = 0x2545F4914F6CDD1D
INVERSE = pow(BASE, -1, 1 << 64)


class Runs(NamedTuple):
    """Runs of positions with one anchor; a run's bytes are data[start:end]."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def anchors(codes: np.ndarray) -> np.ndarray:
    """The anchor of the string of `LEAST` bytes at each position."""
    grams, sized, width = codes, {1: codes}, 1
    while 2 * width <= GRAM:
        grams = grams[:-width] * U(BASE + 2 * width) + grams[width:]
        width *= 2
        sized[width] = grams
    rest = GRAM - width  # 16 and 4 bytes
    grams = mixed(grams[: len(codes) - GRAM + 1] * U(BASE + 64) + sized[rest][width:])
    count, least, width = LEAST - GRAM + 1, grams, 1
    while 2 * width <= count:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(grams) - count + 1], least[count - width :])


def _runs_within(codes: np.ndarray, inside: np.ndarray) -> Runs:
    """Runs of the positions that are `inside`, which all have `LEAST` codes after them."""
    found = anchors(codes)
    changed = np.concatenate(([True], found[1:] != found[:-1]))
    changed[1:] |= ~inside[:-1]
    first = np.flatnonzero(inside & changed)
    last = np.flatnonzero(inside & np.concatenate((changed[1:] | ~inside[1:], [True])))
    parts = (last - first) // LONGEST_RUN + 1
    step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST_RUN
    start = np.repeat(first, parts) + step
    end = np.minimum(start + LONGEST_RUN - 1, np.repeat(last, parts)) + LEAST
    return Runs(start, end, found[start])


def runs(data: np.ndarray, bounds: np.ndarray) -> Runs:
    """Runs of texts that lie end to end between `bounds`; none crosses a bound."""
    positions, found = len(data) - LEAST + 1, [Runs(*[np.zeros(0, int)] * 2, np.zeros(0, U))]
    inside = np.zeros(max(0, positions) + 1, np.int8)
    long = np.diff(bounds) >= LEAST
    inside[bounds[:-1][long]] += 1
    inside[bounds[1:][long] - LEAST + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    at = 0
    while at < positions:
        stop = min(at + SLICE, positions)
        own = _runs_within(BYTE_CODES[data[at : stop + LEAST - 1]], inside[at:stop])
        if stop < positions and len(own.start) and own.end[-1] == stop - at + LEAST - 1:
            stop = at + int(own.start[-1])  # this run may go on, so the next slice begins with it
            own = Runs(*[column[:-1] for column in own])
        found.append(Runs(own.start + at, own.end + at, own.anchor))
        at = stop
    return Runs(*map(np.concatenate, zip(*found)))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse."""
    both = np.ones((2, size), U)
    both[0, 1:], both[1, 1:] = BASE, INVERSE
    return tuple(np.cumprod(both, axis=1, dtype=U))


def string_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings codes[start:end]."""
    powers, inverse = _powers(1 << len(codes).bit_length())
    total = np.concatenate((np.zeros(1, U), np.cumsum(codes * powers[: len(codes)], dtype=U)))
    return mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(U))


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the strings data[start:end], which are ordered by their start."""
    found, at = [np.zeros(0, U)], 0
    while at < len(start):
        base = int(start[at])
        stop = int(np.searchsorted(start, base + SLICE))
        own = BYTE_CODES[data[base : int(end[at:stop].max())]]
        found.append(string_hashes(own, start[at:stop] - base, end[at:stop] - base))
        at = stop
    return np.concatenate(found)


def _ranks(values: np.ndarray) -> np.ndarray:
    """The rank of each number among the different numbers."""
    order = np.argsort(values)
    values = values[order]
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.cumsum(np.concatenate(([False], values[1:] != values[:-1])), dtype=np.uint32)
    return ranks


def suffix_array(
    data: np.ndarray, left: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """`positions` ordered by the bytes from there to their string's end, and the length that
    each has in common with the one before it.

    `left` has the number of these bytes for every position, at most `depth`. `data` ends in
    `2 * depth` spare zeros. What lies beyond a string's end counts as zeros, and of equals
    the shorter comes first, so a string that ends stands before all that go on.
    """
    words = np.zeros(len(data) - 8, U)
    for at in range(8):
        words = words << U(8) | data[at : at + len(words)] * (left[: len(words)] > at)
    levels, width = [_ranks(words)], 8
    while width < depth:
        rest = levels[-1][width:] * (left[: len(levels[-1]) - width] > width)  # zeros have rank 0
        both = levels[-1][:-width].astype(U) << U(32) | rest.astype(U)
        levels.append(_ranks(both))
        width *= 2
    order = positions[np.argsort(levels[-1][positions].astype(U) << U(32) | left[positions].astype(U))]
    common = np.zeros(len(order), int)
    for ranks in reversed(levels):
        a, b = order[1:] + common[1:], order[:-1] + common[1:]
        common[1:] += np.where(ranks[a] == ranks[b], width, 0)
        width //= 2
    for at in range(8):  # fewer than eight bytes are left to compare
        a, b = order[1:] + common[1:], order[:-1] + common[1:]
        common[1:] += data[a] == data[b]
    common[1:] = np.minimum(common[1:], np.minimum(left[order[1:]], left[order[:-1]]))
    return order, common


def intervals(common: list[int]) -> list[tuple[int, int, int]]:
    """(length, first, last) of all nodes of the common-prefix interval tree that are at least
    `LEAST` deep, by one scan with a stack."""
    found, stack = [], []
    for at, length in enumerate([*common, 0]):
        first = at - 1
        while stack and stack[-1][0] > length:
            deep, first = stack.pop()
            found.append((deep, first, at - 1))
        if length >= LEAST and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


class Repeats(NamedTuple):
    """Groups of equal strings: `length` bytes at each of the group's positions."""

    length: np.ndarray
    positions: Ragged


def maximal_repeats(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Repeats:
    """All repeats among the strings data[start:end] that can't be extended on either side.

    A repeat that reaches the start of a string counts as one that can't go on there.
    """
    depth = int((end - start).max(initial=0))
    data = np.concatenate((data, np.zeros(2 * max(8, 1 << depth.bit_length()) + 8, np.uint8)))
    counts = end - start
    inside = np.arange(counts.sum()) + np.repeat(start - (np.cumsum(counts) - counts), counts)
    left = np.zeros(len(data), np.int32)
    left[inside] = np.repeat(end, counts) - inside
    order, common = suffix_array(data, left, inside[left[inside] >= LEAST], depth)
    at_start = np.zeros(len(data), bool)
    at_start[start] = True
    before = np.where(at_start[order], -1, data[order - 1].astype(int))
    differs = np.concatenate(([0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))))
    near = common >= LEAST
    near[:-1] |= near[1:]  # the others are alone
    kept = np.flatnonzero(near)
    tree = np.array(intervals(common[kept].tolist()), int).reshape(-1, 3)
    first, last = kept[tree[:, 1]], kept[tree[:, 2]]
    maximal = differs[last] > differs[first]
    length, first, last = tree[maximal, 0], first[maximal], last[maximal]
    sizes = last - first + 1
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    members = np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])
    return Repeats(length, Ragged(order[members], bounds))
