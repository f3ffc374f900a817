"""Substring deduplication kernels, run per document batch (`pack`) or index bucket. See `perilune.llm.substring_dedup`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perilune.llm.kernels.words import (
    TokenizedTexts,
    positions_within_groups,
    window_hashes,
)

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class DocumentBatch:
    """A few megabytes of documents, sorted by id."""

    def __init__(self, docs: pa.Table, window: int, buckets: int):
        self.docs = docs.sort_by("doc_order")
        self.number = docs["pack"][0].as_py()
        self.window = window
        self.block = (window + 1) // 2
        self.buckets = buckets
        self.texts = self.docs["text"].to_pylist()
        self.words = TokenizedTexts(self.texts)
        self.owner = np.repeat(self.docs["doc_order"].to_numpy(), self.words.counts)

    def offer_blocks(self) -> pa.Table:
        """Return the distinct reference blocks and distinct probe blocks per bucket, excluding self-matches."""
        positions, codes = self._block_codes()
        references = _value_counts(
            codes[
                positions_within_groups(self.words.counts)[positions] % self.block == 0
            ]
        )[0]
        probes, counts = _value_counts(codes)
        counts[np.searchsorted(probes, references)] -= 1
        tables = [
            _nest_by_destination(
                {"pack": self.number, "is_reference": is_ref},
                "bucket",
                blocks >> 32,
                blocks=blocks.astype(np.int32),
            )
            for is_ref, blocks in ((True, references), (False, probes[counts > 0]))
        ]
        return pa.concat_tables(tables)

    def extend_hits(self, hits: pa.Table) -> pa.Table:
        """Return, per bucket, each full window containing a hit and the first two documents in this batch that have it."""
        positions, codes = self._block_codes()
        hit_codes = _pack_int_pair(*_flatten_lists(hits, "bucket", "blocks"))
        anchors = positions[_index_in(codes, hit_codes) >= 0]
        is_candidate = _covered(
            np.maximum(anchors - (self.window - self.block), 0),
            anchors + 1,
            len(self.owner),
        )
        positions = np.flatnonzero(is_candidate & self.words.starts_window(self.window))

        keys = self._window_keys()
        positions = positions[np.argsort(keys[positions], kind="stable")]
        positions = positions[
            _differs_from_lag(keys[positions], 1)
            | _differs_from_lag(self.owner[positions], 1)
        ]
        positions = positions[_differs_from_lag(keys[positions], 2)]
        buckets = self._bucket(
            window_hashes(self.words.hashes, self.window, seed=2)[positions]
        )
        return _nest_by_destination(
            {"pack": self.number},
            "bucket",
            buckets,
            windows=keys[positions],
            owners=self.owner[positions],
        )

    def cut_repeats(self, duplicates: pa.Table) -> pa.Table:
        """Remove windows found in an earlier document. Return each document's remaining text and merged removed spans."""
        _, windows, first_doc_orders = _flatten_lists(
            duplicates, "bucket", "windows", "owners"
        )
        match_indices = _index_in(self._window_keys(), windows)
        positions = np.flatnonzero(
            (match_indices >= 0) & self.words.starts_window(self.window)
        )
        positions = positions[
            first_doc_orders[match_indices[positions]] < self.owner[positions]
        ]
        is_removed = _covered(positions, positions + self.window, len(self.owner))
        texts, spans = zip(
            *(self._cut(doc_index, is_removed) for doc_index in range(len(self.texts)))
        )
        columns = [
            self.docs["doc_id"],
            pa.array(texts, pa.binary()),
            self.words.counts,
            pa.array(spans, _SPANS_TYPE),
        ]
        return pa.table(columns, ["doc_id", "text", "n_words", "removed_spans"])

    def _cut(
        self, doc_index: int, is_removed: np.ndarray
    ) -> tuple[bytes, list[tuple[int, int]]]:
        text = self.texts[doc_index]
        word_slice = slice(*self.words.bounds[doc_index : doc_index + 2])
        if not is_removed[word_slice].any():
            return text, []
        span_bounds = np.flatnonzero(
            np.diff(is_removed[word_slice], prepend=False, append=False)
        )
        byte_offsets = np.append(
            self.words.starts[word_slice] - self.words.text_starts[doc_index], len(text)
        )
        byte_bounds = [0, *byte_offsets[span_bounds], len(text)]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(byte_bounds[0::2], byte_bounds[1::2])
        )
        return remaining_text, list(zip(span_bounds[0::2], span_bounds[1::2]))

    def _block_codes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return block starts and packed (bucket, 32-bit fingerprint) codes. A collision only costs a window check."""
        positions = np.flatnonzero(self.words.starts_window(self.block))
        hashes = window_hashes(self.words.hashes, self.block)[positions]
        return positions, _pack_int_pair(self._bucket(hashes), hashes)

    def _window_keys(self) -> np.ndarray:
        return window_hashes(self.words.hashes, self.window, seed=1).view(np.int64)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).view(np.int64) * self.buckets >> 32


def match_blocks(offers: pa.Table) -> pa.Table:
    """Return, per batch, the blocks that match a reference block and occur more than once in the corpus."""
    batch_ids, blocks = _flatten_lists(offers, "pack", "blocks")
    _, references = _flatten_lists(
        offers.filter(offers["is_reference"]), "pack", "blocks"
    )
    distinct_blocks, counts = _value_counts(blocks)
    anchors = references[_index_in(references, distinct_blocks[counts > 1]) >= 0]
    is_hit = _index_in(blocks, anchors) >= 0
    return _nest_by_destination(
        {"bucket": offers["bucket"][0].as_py()},
        "pack",
        batch_ids[is_hit],
        blocks=blocks[is_hit],
    )


def match_windows(extensions: pa.Table) -> pa.Table:
    """Return, per batch, the windows that also occur in an earlier document, each with the earliest such document."""
    batch_ids, windows, doc_orders = _flatten_lists(
        extensions, "pack", "windows", "owners"
    )
    groups = _index_in(windows, windows)
    earliest = doc_orders.copy()
    np.minimum.at(earliest, groups, doc_orders)
    is_dup = earliest[groups] < doc_orders
    source = {"bucket": extensions["bucket"][0].as_py()}
    return _nest_by_destination(
        source,
        "pack",
        batch_ids[is_dup],
        windows=windows[is_dup],
        owners=earliest[groups[is_dup]],
    )


def _nest_by_destination(
    source: dict, destination_col: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group by destination, collecting each column's values into a list and adding `source` as constant columns."""
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(_differs_from_lag(destinations[order], 1))
    offsets = pa.array(np.append(group_starts, len(order)), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    constants = {
        name: np.full(len(group_starts), value) for name, value in source.items()
    }
    return pa.table(
        {**constants, destination_col: destinations[order[group_starts]], **lists}
    )


def _flatten_lists(
    table: pa.Table, source_col: str, *list_cols: str
) -> list[np.ndarray]:
    """Invert `_nest_by_destination`: return the source of each value, followed by each flattened list column."""
    sources = np.repeat(
        table[source_col].to_numpy(),
        pc.list_value_length(table[list_cols[0]]).to_numpy(),
    )
    return [sources, *(pc.list_flatten(table[name]).to_numpy() for name in list_cols)]


def _pack_int_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low.astype(np.uint32)


def _differs_from_lag(values: np.ndarray, lag: int) -> np.ndarray:
    """Return a mask of values that differ from the one `lag` positions earlier. The first `lag` entries are True."""
    differs = np.ones(len(values), bool)
    differs[lag:] = values[lag:] != values[:-lag]
    return differs


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def _index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
