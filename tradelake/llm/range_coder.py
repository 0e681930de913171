"""Static range asymmetric numeral system (rANS) over token ids, vectorised over many blocks.

One frequency table is shared by everything that is coded. A document's ids are cut into blocks
of ``BLOCK`` ids, each coded on its own by ``LANES`` interleaved states that share one stream
of 24-bit words. All blocks of a batch are coded step by step together, so the arithmetic is a
few array operations per step. Decoding starts at any block, given its states and the place of
its first word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 4
BLOCK = 2048  # a multiple of LANES
# States stay in [2**28, 2**52) and move by 24-bit words. Below 2**53 a division of doubles,
# rounded down, is exact, and several times faster than one of 64-bit integers.
LOWEST, HIGHEST_BIT = np.uint64(1 << 28), 52
WORD, WORD_BYTES = np.uint64(24), 3
WORD_MASK = np.uint64((1 << 24) - 1)
MIN_BITS, MAX_BITS = 16, 24


@dataclass
class FrequencyTable:
    """Shares of ``2**bits`` by id; every id that occurs has at least one part."""

    bits: int
    frequency: np.ndarray

    def __post_init__(self):
        self.below = np.cumsum(self.frequency) - self.frequency

    @classmethod
    def of_counts(cls, counts: dict[int, int]) -> FrequencyTable:
        """Shares near the counted ones. The most frequent id takes what rounding leaves over."""
        counts = {i: n for i, n in sorted(counts.items()) if n > 0} or {0: 1}
        bits = max(MIN_BITS, (4 * len(counts)).bit_length())
        if bits > MAX_BITS:
            raise ValueError(f"more than {1 << (MAX_BITS - 2)} different ids")
        total, free = sum(counts.values()), (1 << bits) - len(counts)
        shares = {i: 1 + n * free // total for i, n in counts.items()}
        shares[max(counts, key=counts.get)] += (1 << bits) - sum(shares.values())
        return cls.of_shares(bits, list(shares), list(shares.values()))

    @classmethod
    def of_shares(cls, bits: int, ids: list[int], shares: list[int]) -> FrequencyTable:
        frequency = np.zeros(max(ids) + 1, dtype=np.uint64)
        frequency[ids] = shares
        return cls(bits, frequency)

    @property
    def commonest(self) -> int:
        return int(np.argmax(self.frequency))

    def by_slot(self) -> np.ndarray:
        """The id that each of the ``2**bits`` slots belongs to."""
        return np.repeat(np.arange(len(self.frequency)), self.frequency.astype(np.int64))


def block_sizes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids per block, and the blocks of each document, for documents of these sizes."""
    blocks = -(-sizes // BLOCK)
    found = np.full(int(blocks.sum()), BLOCK, dtype=np.int64)
    last = np.cumsum(blocks)[blocks > 0] - 1
    found[last] = (sizes - (blocks - 1) * BLOCK)[blocks > 0]
    return found, blocks


@dataclass
class _Steps:
    """The order in which ids are coded: step by step, and within a step block by block.

    Blocks are ordered by length, so that each step works on the first ``active`` of them.
    ``place`` lists, block by block, where each id is coded; the last step of a block is
    filled up, and ``inside`` tells its ids from the filling.
    """

    order: np.ndarray
    active: np.ndarray
    starts: np.ndarray
    place: np.ndarray
    inside: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray) -> _Steps:
        steps = -(-sizes // LANES)
        order = np.argsort(-steps, kind="stable")
        active = np.searchsorted(-steps[order], -np.arange(int(steps.max(initial=0))), side="left")
        starts = np.cumsum(active) - active
        rank = np.empty(len(sizes), dtype=np.int64)
        rank[order] = np.arange(len(sizes))
        ends = np.cumsum(steps)
        step = np.arange(int(steps.sum())) - np.repeat(ends - steps, steps)
        place = ((starts[step] + np.repeat(rank, steps)) * LANES)[:, None] + np.arange(LANES)
        inside = np.ones(place.size, dtype=bool)
        for back in range(1, LANES):
            inside[ends[steps * LANES - sizes >= back] * LANES - back] = False
        return cls(order, active, starts, place.ravel(), inside)

    def slices(self):
        """Per step: the blocks at work and the places of their ids."""
        for count, start in zip(self.active.tolist(), self.starts.tolist(), strict=True):
            yield count, slice(start * LANES, (start + count) * LANES)

    @property
    def length(self) -> int:
        return int(self.active.sum()) * LANES


def encode_blocks(table: FrequencyTable, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Code ``ids``, cut into blocks of ``sizes``: states per block, words per block, all words."""
    steps = _Steps.of(sizes)
    padded = np.full(steps.length, table.commonest, dtype=np.int64)
    padded[steps.place[steps.inside]] = ids
    frequency, below = table.frequency[padded], table.below[padded]
    limit = frequency << np.uint64(HIGHEST_BIT - table.bits)
    sent, words = np.zeros(len(padded), dtype=bool), np.zeros(len(padded), dtype=np.uint32)
    state = np.full(len(sizes) * LANES, LOWEST)
    bits = np.uint64(table.bits)
    for count, at in reversed(list(steps.slices())):
        now = state[: count * LANES]
        full = now >= limit[at]
        sent[at], words[at] = full, now & WORD_MASK
        now = now >> (full * WORD)
        times = (now / frequency[at]).astype(np.uint64)
        state[: count * LANES] = (times << bits) + (now - times * frequency[at]) + below[at]
    result = np.empty((len(sizes), LANES), dtype=np.uint64)
    result[steps.order] = state.reshape(-1, LANES)
    # A decoder needs each block's words together, by step and lane.
    sent, words = sent[steps.place], words[steps.place]
    before = np.concatenate([[0], np.cumsum(sent)])
    ends = np.cumsum(-(-sizes // LANES)) * LANES
    return result, np.diff(before[ends], prepend=0), words[sent]


def decode_blocks(
    table: FrequencyTable, slots: np.ndarray, state: np.ndarray, sizes: np.ndarray, first: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """The ids of blocks of ``sizes`` from their states and the places of their first words."""
    steps = _Steps.of(sizes)
    found = np.zeros(steps.length, dtype=slots.dtype)
    words = np.concatenate([words, np.zeros(LANES, dtype=np.uint32)])
    state, next_word = state[steps.order].ravel(), first[steps.order]
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for count, at in steps.slices():
        now = state[: count * LANES]
        slot = now & mask
        ids = found[at] = slots[slot]
        now = table.frequency[ids] * (now >> bits) + slot - table.below[ids]
        low = now < LOWEST
        read = np.cumsum(low.reshape(-1, LANES), axis=1)
        places = (next_word[:count, None] + read).ravel()[low] - 1
        now[low] = (now[low] << WORD) | words[places]
        state[: count * LANES] = now
        next_word[:count] += read[:, -1]
    return found[steps.place[steps.inside]]


def word_bytes(words: np.ndarray) -> np.ndarray:
    """The words as bytes, the lowest first."""
    return words.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :WORD_BYTES].ravel()


def read_words(raw: np.ndarray) -> np.ndarray:
    """The words that ``word_bytes`` wrote."""
    words = np.zeros((len(raw) // WORD_BYTES, 4), dtype=np.uint8)
    words[:, :WORD_BYTES] = raw.reshape(-1, WORD_BYTES)
    return words.view("<u4").ravel()
