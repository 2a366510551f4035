"""Set similarity joins using dual-tree traversal of signature trees.

Each leaf represents one set. Each node stores the bitwise OR of its descendants' token bitmaps and
the range of their set sizes. The bits two nodes share give an upper bound on the overlap of any two
of their sets, so a node pair is pruned as soon as that bound cannot reach the threshold.

There are two kinds of bitmap. A signature hashes a set into a few bits per token; it is cheap to
shuffle and yields candidate pairs. When the full sets are available, each token that occurs on both
sides gets its own bit, which makes the bound exact at the leaves.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from millrace.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    owners,
    concat_ranges,
)

_FAN_OUT = 4
_BITS_PER_TOKEN = 3
_LEAF_BITS = 2**28
_WORDS_PER_BATCH = 2**17

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenSets:
    """Sets of integer tokens, stored as a ragged array."""

    tokens: np.ndarray
    bounds: np.ndarray

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        """Return the sizes of the sets at ``rows``."""
        return self.bounds[rows + 1] - self.bounds[rows]

    def shared_tokens(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sorted tokens shared by a set in ``left`` and a different set in ``right``."""
        tokens = np.sort(self._tokens_of(left))
        if right is not left:
            right_tokens = np.sort(self._tokens_of(right))
            tokens = np.sort(
                np.concatenate(
                    [
                        tokens[run_start_mask(tokens)],
                        right_tokens[run_start_mask(right_tokens)],
                    ]
                )
            )
        duplicates = tokens[~run_start_mask(tokens)]
        return duplicates[run_start_mask(duplicates)]

    def bitmaps(self, rows: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
        """Encode the sets at ``rows`` as bitmaps with one bit per token of the sorted ``vocabulary``."""
        bitmaps = np.zeros((len(rows), -(-len(vocabulary) // 64)), np.uint64)
        if len(vocabulary):
            tokens = self._tokens_of(rows)
            bits = np.searchsorted(vocabulary[:-1], tokens)
            in_vocab = vocabulary[bits] == tokens
            word_indices = (
                owners(self.sizes(rows))[in_vocab] * bitmaps.shape[1]
                + bits[in_vocab] // 64
            )
            np.add.at(
                bitmaps.ravel(),
                word_indices,
                1 << (bits[in_vocab] % 64).astype(np.uint64),
            )
        return bitmaps

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures as a ragged array of 64-bit words. Each width is a power of two."""
        sizes = np.diff(self.bounds)
        widths = 1 << np.frexp(sizes * _BITS_PER_TOKEN // 64)[1].astype(np.int64)
        offsets = lengths_to_offsets(widths)
        bits = self.tokens.view(np.int64) & np.repeat(64 * widths - 1, sizes)
        bits += np.repeat(64 * offsets[:-1], sizes)
        bit_mask = np.zeros(64 * offsets[-1], bool)
        bit_mask[bits] = True
        return np.packbits(bit_mask).view(np.uint64), offsets

    def _tokens_of(self, rows: np.ndarray) -> np.ndarray:
        return self.tokens[concat_ranges(self.bounds[rows], self.sizes(rows))]


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level. ``hidden`` bounds the tokens per set lost to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        child_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
            np.maximum.reduceat(self.hidden, child_starts),
        )


class _SignatureTree:
    """A signature tree whose leaves, ``levels[0]``, correspond to the sets at ``rows``."""

    def __init__(self, rows: np.ndarray, leaves: _Level, height: int):
        # Sort by first non-zero word, then size: grouping similar leaves keeps node bounds tight.
        order = np.lexsort((leaves.smallest, (leaves.bitmaps != 0).argmax(axis=1)))
        self.rows = rows[order]
        self.levels = [_Level(*(values[order] for values in vars(leaves).values()))]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())


def find_candidate_pairs(
    signatures: Sequence[bytes],
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> PairBatches:
    """Like :func:`find_similar_pairs`, but uses only signatures and may yield false positives."""
    width = min(map(len, signatures)) // 8
    folds = [
        np.frombuffer(signature, np.uint64).reshape(-1, width)
        for signature in signatures
    ]
    bitmaps = np.array([np.bitwise_or.reduce(fold) for fold in folds])
    collisions = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    def build_leaves(rows: np.ndarray) -> _Level:
        return _Level(bitmaps[rows], sizes[rows], sizes[rows], collisions[rows])

    return _join(build_leaves, left, right, threshold)


def find_similar_pairs(
    sets: TokenSets, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> PairBatches:
    """Yield batches of all ``left``, ``right`` pairs with Jaccard similarity >= ``threshold``.

    Pass the same array object twice for a self-join, which yields each pair once.
    """
    vocabulary = sets.shared_tokens(left, right)
    if not len(vocabulary):
        return
    if (
        max(len(left), len(right)) > 2
        and (len(left) + len(right)) * len(vocabulary) > _LEAF_BITS
    ):
        for sides in _split_join(left, right):
            yield from find_similar_pairs(sets, *sides, threshold)
        return

    def build_leaves(rows: np.ndarray) -> _Level:
        sizes = sets.sizes(rows)
        return _Level(
            sets.bitmaps(rows, vocabulary), sizes, sizes, np.zeros_like(sizes)
        )

    yield from _join(build_leaves, left, right, threshold)


def _join(
    build_leaves: Callable[[np.ndarray], _Level],
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> PairBatches:
    """Build trees of equal height for both sides of the join and traverse them from the roots."""
    if len(left) and len(right):
        max_leaves = max(len(left), len(right))
        height = next(
            height
            for height in range(max_leaves + 1)
            if _FAN_OUT**height >= max(max_leaves, 2)
        )
        first = _SignatureTree(left, build_leaves(left), height)
        second = (
            first
            if right is left
            else _SignatureTree(right, build_leaves(right), height)
        )
        root = np.zeros(1, np.int64)
        yield from _traverse(first, second, height, root, root, threshold)


def _split_join(
    left: np.ndarray, right: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a join whose bitmaps would not fit in memory into smaller joins over the same pairs."""
    larger, smaller = (left, right) if len(left) >= len(right) else (right, left)
    first_half, second_half = np.array_split(larger, 2)
    if right is left:
        return [
            (first_half, first_half),
            (second_half, second_half),
            (first_half, second_half),
        ]
    return [(first_half, smaller), (second_half, smaller)]


def _traverse(
    first: _SignatureTree,
    second: _SignatureTree,
    height: int,
    a: np.ndarray,
    b: np.ndarray,
    threshold: Fraction,
) -> PairBatches:
    """Test the node pairs ``a``, ``b`` at ``height`` and recurse into those that may match."""
    is_candidate = _may_match(
        first.levels[height], a, second.levels[height], b, threshold
    )
    a, b = a[is_candidate], b[is_candidate]
    if height == 0:
        yield first.rows[a], second.rows[b]
        return
    child_bitmaps_a = first.levels[height - 1].bitmaps
    child_bitmaps_b = second.levels[height - 1].bitmaps
    offset_a, offset_b = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    batch_size = max(_WORDS_PER_BATCH // (child_bitmaps_a.shape[1] * _FAN_OUT**2), 1)
    for start in range(0, len(a), batch_size):
        child_a = (a[start : start + batch_size, None] * _FAN_OUT + offset_a).ravel()
        child_b = (b[start : start + batch_size, None] * _FAN_OUT + offset_b).ravel()
        is_valid = (child_a < len(child_bitmaps_a)) & (child_b < len(child_bitmaps_b))
        if first is second:
            is_valid &= child_a < child_b if height == 1 else child_a <= child_b
        yield from _traverse(
            first, second, height - 1, child_a[is_valid], child_b[is_valid], threshold
        )


def _may_match(
    first: _Level, a: np.ndarray, second: _Level, b: np.ndarray, threshold: Fraction
) -> np.ndarray:
    overlap = np.bitwise_count(first.bitmaps[a] & second.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap += np.minimum(first.hidden[a], second.hidden[b])
    overlap = np.minimum(overlap, np.minimum(first.largest[a], second.largest[b]))
    sizes = np.maximum(first.smallest[a], overlap) + np.maximum(
        second.smallest[b], overlap
    )
    return (
        overlap * threshold.denominator
        >= np.maximum(sizes - overlap, 1) * threshold.numerator
    )
