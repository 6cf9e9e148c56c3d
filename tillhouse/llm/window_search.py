"""Sliding-window search for text spans whose SimHash is close to that of a benchmark item."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np

from tillhouse.llm.hashing import expand_group_indices
from tillhouse.llm.pigeonhole import to_bit_matrix, generate_flip_masks
from tillhouse.llm.words import TokenizedTexts

_BLOCKS, _BLOCK_BITS = 4, 16
_OWN_BLOCK_BITS = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)[0]
_HITS_PER_STEP = 1 << 14
_PREFILTER_MASK = (1 << 22) - 1

# 64 counters per window, stored as bit planes with the least significant plane first.
BitSlicedCounters = list[np.ndarray]


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) for 64-bit fingerprints.

    Two fingerprints within the Hamming radius are within a quarter of it in at least one of their
    four blocks. Each entry is indexed under all block values within that distance of its own, so a
    query only needs to probe four slots.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.array(
            generate_flip_masks(range(_BLOCK_BITS), radius // _BLOCKS), np.uint16
        )
        values = fingerprints.view(np.uint16).reshape(-1, _BLOCKS, 1) ^ flip_masks
        slots = (
            np.arange(_BLOCKS, dtype=np.int32)[:, None] << _BLOCK_BITS | values
        ).ravel()
        order = slots.argsort()
        self._entries = (order // (_BLOCKS * len(flip_masks))).astype(np.int32)
        self._slots, self._firsts, self._sizes = np.unique(
            slots[order], return_index=True, return_counts=True
        )
        # Occupancy bitmap: one bit per block for each block value. It rejects most queries early.
        self._in_use = np.zeros(1 << _BLOCK_BITS, np.uint8)
        for block in range(_BLOCKS):
            self._in_use[values[:, block]] |= 1 << block

    @staticmethod
    def slots_per_entry(radius: int) -> int:
        """Return the number of slots each entry is indexed under."""
        return _BLOCKS * len(generate_flip_masks(range(_BLOCK_BITS), radius // _BLOCKS))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, entry index) pairs within the Hamming radius."""
        values = queries.view(np.uint16)
        in_use = (
            self._in_use.take(values, mode="wrap").view(np.uint32) & _OWN_BLOCK_BITS
        )
        hits, pairs = np.flatnonzero(in_use != 0), set()
        for batch_start in range(0, len(hits), _HITS_PER_STEP):
            batch = hits[batch_start : batch_start + _HITS_PER_STEP]
            hit_idx, blocks = np.divmod(
                np.flatnonzero(in_use[batch].view(np.uint8) != 0), _BLOCKS
            )
            batch = batch[hit_idx]
            slot_keys = blocks << _BLOCK_BITS | values[batch * _BLOCKS + blocks]
            slots = self._slots.searchsorted(slot_keys.astype(np.int32))
            hit_idx, offsets = expand_group_indices(self._sizes[slots])
            query_idx = batch[hit_idx]
            entry_idx = self._entries[self._firsts[slots][hit_idx] + offsets]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            pairs.update(
                zip(query_idx[in_radius].tolist(), entry_idx[in_radius].tolist())
            )
        return pairs


class BenchmarkMatcher:
    """Indexes benchmark items and finds exact or near-duplicate occurrences in texts."""

    def __init__(
        self,
        items: Sequence[bytes],
        shingle_words: int,
        radius: int,
        min_similarity: float,
        piece_words: int | None = None,
    ):
        if piece_words is not None and piece_words < shingle_words:
            raise ValueError("a piece must be at least as long as a shingle")
        self._piece_size = piece_words and piece_words - shingle_words + 1
        self._shingle_words = shingle_words
        self._radius = radius
        self._min_similarity = min_similarity
        _, hashes, _, bounds = self._shingles(items)
        self._items = np.split(hashes, bounds[1:-1])

    def matches(self, texts: Sequence[bytes]) -> list[tuple[int, int, float, int, int]]:
        """Return (text, item, similarity, start, end) for each item's best window in each text.

        If no window meets the similarity threshold, fall back to the first exact match of a piece
        (`piece_words` consecutive words) of the item.
        """
        words, hashes, first_words, bounds = self._shingles(texts)
        best_matches = {}
        shared_positions = self._shared_places(hashes)
        for text, item, start, end in sorted(
            self._candidates(hashes, bounds, shared_positions)
        ):
            best_similarity = best_matches.get((text, item), (0.0,))[0]
            similarity = (
                self._similarity(hashes[start:end], item) if best_similarity < 1 else 0
            )
            if similarity >= self._min_similarity and similarity > best_similarity:
                best_matches[text, item] = similarity, start, end
        for text, item, start, end in self._verbatim_pieces(
            hashes, bounds, shared_positions
        ):
            if (text, item) not in best_matches:
                best_matches[text, item] = (
                    self._similarity(hashes[start:end], item),
                    start,
                    end,
                )
        results = []
        for (text, item), (similarity, start, end) in best_matches.items():
            last_word = first_words[end - 1] + self._shingle_words - 1
            span = words.starts[first_words[start]], words.ends[last_word]
            results.append(
                (text, item, similarity, *(span - words.character_bounds[text]))
            )
        return results

    def _shingles(
        self, texts: Sequence[bytes]
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        hashes, first_words = words.shingles(self._shingle_words)
        return words, hashes, first_words, np.searchsorted(first_words, words.bounds)

    def _shared_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of shingles that also occur in a benchmark item."""
        known, prefilter = self._known
        hits = np.flatnonzero(prefilter[hashes.view(np.int64) & _PREFILTER_MASK])
        return hits[
            known.take(known.searchsorted(hashes[hits]), mode="clip") == hashes[hits]
        ]

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray, shared_positions: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text, item, start, end) for windows within the radius of an item of equal size.

        Offsets are in shingles. A window that shares no shingle with any item has zero similarity,
        so it needs no fingerprint.
        """
        counts = np.diff(bounds)
        max_item_size = max(self._by_size, default=0)
        has_overlap = np.diff(shared_positions.searchsorted(bounds)) > 0
        text_fingerprints = np.zeros(len(counts), np.uint64)
        for text in np.flatnonzero(has_overlap & (counts < max_item_size)):
            text_fingerprints[text] = simhash(hashes[bounds[text] : bounds[text + 1]])
        positions = _find_nearby_positions(shared_positions, max_item_size, len(hashes))
        for size, fingerprints in window_simhashes(hashes[positions], self._by_size):
            items, index = self._by_size[size]
            for query_idx, entry_idx in index.search(fingerprints):
                first = int(positions[query_idx])
                last = int(positions[query_idx + size - 1])
                text = int(np.searchsorted(bounds, first, "right")) - 1
                if last + 1 == first + size <= bounds[text + 1]:
                    yield text, items[entry_idx], first, first + size
            # Treat a text that is shorter than the item as a single window.
            short_texts = np.flatnonzero(has_overlap & (counts < size))
            for query_idx, entry_idx in index.search(text_fingerprints[short_texts]):
                text = int(short_texts[query_idx])
                yield text, items[entry_idx], bounds[text], bounds[text + 1]

    def _verbatim_pieces(
        self, hashes: np.ndarray, bounds: np.ndarray, shared_positions: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the text, item and shingle offsets of every exact piece match, in order."""
        if not (size := self._piece_size):
            return
        items, pieces, index = self._pieces
        [(_, fingerprints)] = window_simhashes(hashes[shared_positions], [size])
        for query_idx, entry_idx in sorted(index.search(fingerprints)):
            start = int(shared_positions[query_idx])
            text = int(bounds.searchsorted(start, "right")) - 1
            end = start + size
            if end <= bounds[text + 1] and np.array_equal(
                hashes[start:end], pieces[entry_idx]
            ):
                yield text, int(items[entry_idx]), start, end

    def _similarity(self, window: np.ndarray, item: int) -> float:
        """Return the weighted Jaccard similarity of the window's and item's shingle multisets."""
        window_counts = Counter(window.tolist())
        item_counts = Counter(self._items[item].tolist())

        def sum_weights(counts: Counter) -> float:
            return sum(
                count * self._shared_weights.get(key, 1.0)
                for key, count in counts.items()
            )

        return sum_weights(window_counts & item_counts) / sum_weights(
            window_counts | item_counts
        )

    @cached_property
    def _known(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted, distinct shingle hashes of all items and a prefilter on their low bits."""
        known = np.unique(np.concatenate(self._items))
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[known & _PREFILTER_MASK] = True
        return known, prefilter

    @cached_property
    def _shared_weights(self) -> dict[int, float]:
        """Weights of 1 / item count for shingles in multiple items, such as template text."""
        item_shingles = np.concatenate(
            [np.unique(shingles) for shingles in self._items]
        )
        shingles, counts = np.unique(item_shingles, return_counts=True)
        return dict(
            zip(shingles[counts > 1].tolist(), (1 / counts[counts > 1]).tolist())
        )

    @cached_property
    def _by_size(self) -> dict[int, tuple[list[int], HammingIndex]]:
        sizes = np.array([len(shingles) for shingles in self._items])
        fingerprints = np.array(
            [simhash(shingles) for shingles in self._items], np.uint64
        )
        groups = {
            size: np.flatnonzero(sizes == size) for size in set(sizes.tolist()) - {0}
        }
        return {
            size: (items.tolist(), HammingIndex(fingerprints[items], self._radius))
            for size, items in groups.items()
        }

    @cached_property
    def _pieces(self) -> tuple[np.ndarray, np.ndarray, HammingIndex]:
        """The first item containing each distinct piece, the pieces' shingles, and their index."""
        size = self._piece_size
        hashes = np.concatenate(self._items)
        counts = np.array([len(shingles) for shingles in self._items])
        items, offsets = expand_group_indices(np.maximum(counts - size + 1, 0))
        starts = (np.cumsum(counts) - counts)[items] + offsets
        pieces = hashes[starts[:, None] + np.arange(size)]
        pieces, unique_idx = np.unique(pieces, axis=0, return_index=True)
        [(_, fingerprints)] = window_simhashes(hashes, [size])
        return (
            items[unique_idx],
            pieces,
            HammingIndex(fingerprints[starts[unique_idx]], 0),
        )


def estimate_hamming_radius(similarity: float) -> int:
    """Return the mean Hamming distance at this Jaccard similarity plus two standard deviations.

    Each bit differs with probability theta / pi, where theta is the angle between the two shingle
    count vectors (Charikar, 2002).
    """
    bits = _BLOCKS * _BLOCK_BITS
    flip_prob = math.acos(2 * similarity / (1 + similarity)) / math.pi
    return round(bits * flip_prob + 2 * math.sqrt(bits * flip_prob * (1 - flip_prob)))


def simhash(hashes: np.ndarray) -> np.uint64:
    """Return the SimHash fingerprint: the bits set in more than half of the hashes."""
    majority = 2 * to_bit_matrix(hashes).sum(axis=0, dtype=np.uint32) > len(hashes)
    return np.packbits(majority, bitorder="little").view(np.uint64)[0]


def window_simhashes(
    hashes: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size in ascending order with the `simhash` of every sliding window of that size.

    Each window needs 64 counters. They are bit-sliced, with one array per bit plane, so a single
    64-bit operation updates all of them. Larger windows are built by summing smaller ones.
    """
    counters_by_power = [[hashes]]
    planes, current_size = [], 0
    for size in sorted(sizes):
        if size > len(hashes):
            yield size, hashes[:0]
            continue
        while current_size < size:
            power = (size - current_size).bit_length() - 1
            while len(counters_by_power) <= power:
                half, half_planes = (
                    1 << (len(counters_by_power) - 1),
                    counters_by_power[-1],
                )
                counters_by_power.append(
                    _add_window_counters(
                        [plane.copy() for plane in half_planes], half, half_planes, half
                    )
                )
            planes = _add_window_counters(
                planes, current_size, counters_by_power[power], 1 << power
            )
            current_size += 1 << power
        yield size, _mask_counters_at_least(planes, size // 2 + 1)


def _find_nearby_positions(positions: np.ndarray, size: int, count: int) -> np.ndarray:
    """Return indices below `count` sharing a window of `size` with any of the sorted positions."""
    ends = np.minimum(positions + size, count)
    starts = np.maximum(positions - size + 1, np.append(0, ends)[:-1])
    span_idx, offsets = expand_group_indices(ends - starts)
    return starts[span_idx] + offsets


def _add_window_counters(
    planes: BitSlicedCounters, size: int, next_planes: BitSlicedCounters, next_size: int
) -> BitSlicedCounters:
    """Extend each window by adding the counters of the window that follows it, in place."""
    next_planes = [plane[size:] for plane in next_planes]
    count = len(next_planes[0])
    planes = [plane[:count] for plane in planes]
    planes += [
        np.zeros(count, np.uint64)
        for _ in range((size + next_size).bit_length() - len(planes))
    ]
    carry = planes[0] & next_planes[0]
    planes[0] ^= next_planes[0]
    next_carry = np.empty_like(carry)
    for bit, plane in enumerate(planes[1:], start=1):
        if bit < len(planes) - 1:
            np.bitwise_and(plane, carry, out=next_carry)
        plane ^= carry
        if bit < len(next_planes):
            next_carry |= plane & next_planes[bit]
            plane ^= next_planes[bit]
        carry, next_carry = next_carry, carry
    return planes


def _mask_counters_at_least(planes: BitSlicedCounters, threshold: int) -> np.ndarray:
    """Return bitmasks of the counters that are at least `threshold`, which must be positive."""
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    mask = planes[lowest_set_bit].copy()
    for bit in range(lowest_set_bit + 1, len(planes)):
        combine = np.bitwise_and if threshold >> bit & 1 else np.bitwise_or
        combine(mask, planes[bit], out=mask)
    return mask
