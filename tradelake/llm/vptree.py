"""Vantage-point trees over 64-bit fingerprints, for exact search by Hamming distance.

A tree node holds a vantage point and a radius. Fingerprints within the radius go to the
near branch, the others to the far one. By the triangle inequality a partner within ``reach``
bits of a far point can only be near if the far point lies within radius + reach, so only
those boundary points are also handed to the near branch; every other branch is pruned.

All 64-bit distances crowd around 32, where such a boundary holds a large share of all points.
The trees therefore measure distance over one half of the bits at a time: of two fingerprints
that differ in at most d bits, one half differs in at most d // 2. One tree per half with
that smaller reach finds every pair, and its boundaries are thin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
COMPARE_ALL = 256
TRIES = 6


@dataclass(frozen=True)
class Node:
    """An inner node (``near`` and ``far`` are places in the tree's list) or a leaf (shard)."""

    vantage: int = 0
    radius: int = -1
    near: int = -1
    far: int = -1
    shard: int = -1


def distances(points: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask)


def best_split(points: np.ndarray, mask: np.uint64, reach: int) -> tuple[np.uint64, int, int]:
    """The vantage point and radius with the smallest larger branch, and that branch's size."""
    best = (np.uint64(0), 0, len(points))
    for at in np.linspace(0, len(points) - 1, TRIES).astype(int):
        counts = np.cumsum(np.bincount(distances(points, points[at], mask), minlength=65 + reach))
        near = counts[reach:]
        far = len(points) - counts[: len(near)]
        larger = np.where((far > 0) & (counts[: len(near)] > 0), np.maximum(near, far), len(points))
        radius = int(np.argmin(larger))
        if larger[radius] < best[2]:
            best = (points[at], radius, int(larger[radius]))
    return best


def fit_tree(sample: np.ndarray, mask: np.uint64, reach: int, leaf_size: float) -> list[Node]:
    """A tree whose leaves hold at most about ``leaf_size`` points of ``sample``."""
    tree: list[Node] = [Node()]
    shards = 0
    todo = [(0, sample)]
    while todo:
        place, points = todo.pop()
        vantage, radius, larger = best_split(points, mask, reach) if len(points) > 1 else (0, 0, 1)
        if len(points) <= leaf_size or larger > 0.9 * len(points):
            tree[place] = Node(shard=shards)
            shards += 1
            continue
        away = distances(points, vantage, mask)
        tree[place] = Node(int(vantage), radius, len(tree), len(tree) + 1)
        todo += [(len(tree), points[away <= radius + reach]), (len(tree) + 1, points[away > radius])]
        tree += [Node(), Node()]
    return tree


def route(points: np.ndarray, tree: list[Node], mask: np.uint64, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (place in ``points``, shard) where a point lives or lies across a boundary."""
    rows, shards = [], []
    todo = [(0, np.arange(len(points)))]
    while todo:
        place, which = todo.pop()
        node = tree[place]
        if node.shard >= 0:
            rows.append(which)
            shards.append(np.full(len(which), node.shard))
            continue
        away = distances(points[which], np.uint64(node.vantage), mask)
        todo += [(node.near, which[away <= node.radius + reach]), (node.far, which[away > node.radius])]
    return np.concatenate(rows), np.concatenate(shards)


def _roots(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of a few points, the first point that it reaches over links."""
    linked = np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits
    roots = np.argmax(linked, axis=1)
    while True:
        least = np.where(linked, roots[None, :], len(points)).min(axis=1)
        least = least[least]
        if np.array_equal(least, roots):
            return roots
        roots = least


def _peel(points: np.ndarray, max_bits: int) -> np.ndarray:
    """As ``_roots``, for many points that no vantage point separates.

    Points leave the search as soon as they are linked, so a dense group costs little more
    than one pass over it, and memory stays in proportion to it.
    """
    roots = np.arange(len(points))
    rest = np.arange(len(points))
    while len(rest):
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            linked = np.bitwise_count(points[rest] ^ points[frontier.pop()]) <= max_bits
            roots[rest[linked]] = root
            frontier.extend(rest[linked])
            rest = rest[~linked]
    return roots


def links(points: np.ndarray, mask: np.uint64, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever ``max_bits`` connects among distinct ``points``.

    Not every pair is returned, only enough of them to join each connected group, so a
    group of n close fingerprints gives about n links.
    """
    left, right = [], []
    todo = [(np.arange(len(points)), mask, max_bits // len(HALVES))]
    while todo:
        which, bits, reach = todo.pop()
        if len(which) < 2:
            continue
        own = points[which]
        if len(which) > COMPARE_ALL:
            vantage, radius, larger = best_split(own, bits, reach)
            if larger <= 0.9 * len(which):
                away = distances(own, vantage, bits)
                todo += [(which[away <= radius + reach], bits, reach), (which[away > radius], bits, reach)]
                continue
            if bits != ALL_BITS:
                todo.append((which, ALL_BITS, max_bits))
                continue
        roots = (_roots if len(which) <= COMPARE_ALL else _peel)(own, max_bits)
        moved = roots != np.arange(len(which))
        left.append(own[moved])
        right.append(own[roots[moved]])
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])
