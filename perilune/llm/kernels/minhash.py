"""Compute MinHash signatures and link near-duplicates within a tile. See `perilune.llm.near_dedup`."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perilune.llm.kernels.words import TokenizedTexts, odd_constants, window_hashes

# Bytes of text to process at a time, small enough for the shingles to stay in the CPU cache.
_SLICE_BYTES = 512 << 10

# Takes a row index and candidate row indices, and returns the candidates linked to that row.
NeighbourFilter = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of `chunks` × `chunk_values` MinHash values of `bits` bits each, packed into one integer per chunk.

    The Hamming distance between two signatures is the number of differing values. If it is at most
    `max_distance`, some chunk has at most `chunk_errors` mismatches. With the defaults, a pair exceeds that
    distance with probability about 2e-5 at similarity 0.75, and about 4e-9 at similarity 0.8.
    """

    shingle_words: int = 5
    chunks: int = 32
    chunk_values: int = 5
    chunk_errors: int = 1
    bits: int = 12

    def __post_init__(self):
        if not (0 < self.bits <= 16 and self.bits * self.chunk_values < 64):
            raise ValueError("A value has 1 to 16 bits, and a chunk fewer than 64")
        if not 0 <= self.chunk_errors < self.chunk_values:
            raise ValueError("A chunk must keep at least one value without error")

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def value_mask(self) -> int:
        return (1 << self.bits) - 1

    @property
    def shifts(self) -> list[int]:
        return [self.bits * index for index in range(self.chunk_values)]


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return sorted distinct shingle hashes per ASCII-lowercased text. A text under `width` words is one shingle."""
    words = TokenizedTexts([text.lower() for text in texts])
    shingles = window_hashes(words.hashes, width)
    sets = []
    for start, end in zip(words.bounds, words.bounds[1:]):
        if end - start < width:
            sets.append(window_hashes(words.hashes[start:end], width)[:1])
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets


def add_signatures(
    batches: Iterator[pa.RecordBatch], layout: SignatureLayout
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `n_shingles`, a `digest` of the shingle set and its MinHash `signature`."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for rows in (
            batch[start:end] for start, end in zip(boundaries, boundaries[1:])
        ):
            sets = shingle_sets(rows["text"].to_pylist(), layout.shingle_words)
            offsets = pa.array(np.arange(len(rows) + 1) * layout.chunks, pa.int32())
            yield (
                rows.drop_columns("text")
                .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "digest",
                    pa.array(
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in sets
                    ),
                )
                .append_column(
                    "signature",
                    pa.ListArray.from_arrays(
                        offsets, _compute_signatures(sets, layout).ravel()
                    ),
                )
            )


def link_by_signature(tile: pa.Table, layout: SignatureLayout) -> pa.Table:
    return _build_spanning_forest(tile, _make_distance_filter(tile, layout))


def link_by_shingles(
    tile: pa.Table, layout: SignatureLayout, threshold_percent: int
) -> pa.Table:
    """Like `link_by_signature`, but verify each edge using the exact Jaccard similarity of the shingle sets."""
    filter_by_distance = _make_distance_filter(tile, layout)
    sets = shingle_sets(tile["text"].to_pylist(), layout.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(sets), return_inverse=True
    )
    sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_current_row = np.zeros(len(distinct_shingles), bool)

    def filter_by_jaccard(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_distance(row, candidates)
        if not len(candidates):
            return candidates
        in_current_row[sets[row]] = True
        is_shared = in_current_row[
            np.concatenate([sets[candidate] for candidate in candidates])
        ]
        in_current_row[sets[row]] = False
        n_shared = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        return candidates[
            100 * n_shared
            >= threshold_percent * (sizes[row] + sizes[candidates] - n_shared)
        ]

    return _build_spanning_forest(tile, filter_by_jaccard)


def _compute_signatures(sets: list[np.ndarray], layout: SignatureLayout) -> np.ndarray:
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    factors = odd_constants(layout.chunks * layout.chunk_values, seed=1).astype(
        np.uint32
    )
    minhashes = np.zeros((len(sets), len(factors)), np.int64)
    minhashes[sizes > 0] = np.stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in factors], axis=1
    )
    return (
        (minhashes & layout.value_mask).reshape(len(sets), layout.chunks, -1)
        << layout.shifts
    ).sum(axis=2)


def _make_distance_filter(tile: pa.Table, layout: SignatureLayout) -> NeighbourFilter:
    chunks = pc.list_flatten(tile["signature"]).to_numpy()
    values = (
        (chunks[:, None] >> layout.shifts & layout.value_mask)
        .astype(np.uint16)
        .reshape(len(tile), -1)
    )
    return lambda row, candidates: candidates[
        (values[candidates] != values[row]).sum(axis=1) <= layout.max_distance
    ]


def _build_spanning_forest(
    tile: pa.Table, neighbour_filter: NeighbourFilter
) -> pa.Table:
    """Return a spanning forest: fewer edges than rows, with the same connected components as the full graph.

    The traversal compares each row only with unvisited rows. Rows with the same `root` are already
    known to be connected and are visited together.
    """
    roots, root_indices = np.unique(tile["root"].to_numpy(), return_inverse=True)
    components = np.full(len(roots), -1)
    unvisited = np.argsort(root_indices)
    while len(unvisited):
        component = root_indices[unvisited[0]]
        discovered, stack = unvisited[:1], []
        while True:
            if len(discovered):
                components[root_indices[discovered]] = component
                is_visited = components[root_indices[unvisited]] >= 0
                stack += unvisited[is_visited].tolist()
                unvisited = unvisited[~is_visited]
            if not stack or not len(unvisited):
                break
            discovered = neighbour_filter(stack.pop(), unvisited)
    is_merged = roots[components] != roots
    return pa.table({"node": roots[is_merged], "other": roots[components[is_merged]]})
