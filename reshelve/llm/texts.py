"""Pack texts into a single byte buffer for vectorized tokenization and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reshelve.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_counts,
    slices_by_weight,
    mix64,
    counts_to_offsets,
)

# Tasks process about this many bytes of text at a time so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 512 << 10
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in members for value in range(256))


WHITE_SPACE = byte_class(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's byte range and 64-bit hash, with ``offsets`` marking the text boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the shingle of ``width`` words starting at each word, truncated at the end of its text."""
        counts, combined = self.counts, self.hashes.copy()
        for step in range(1, width):
            shifted = np.roll(self.hashes, -step)
            text_idx, offset_from_end = expand_counts(np.minimum(counts, step))
            shifted[self.offsets[text_idx + 1] - 1 - offset_from_end] = 0
            combined *= GOLDEN_RATIO_64
            combined += shifted
        return mix64(combined)

    def leading(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the first ``counts[i]`` words of each text ``i``."""
        return np.repeat(
            np.tile([True, False], len(counts)),
            np.column_stack([counts, self.counts - counts]).ravel(),
        )


class Texts:
    """A binary Arrow array packed into one buffer, with a newline after each text. Null is treated as empty."""

    def __init__(self, values: pa.Array, lower_case: bool = False):
        texts = [text or b"" for text in values.to_pylist()]
        joined = b"\n".join([*texts, b"\n" * 8])
        self.raw = joined.lower() if lower_case else joined
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.offsets = counts_to_offsets(self.sizes + 1)
        # Overlapping view of the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def __len__(self) -> int:
        return len(self.sizes)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes of each text that belong to a ``byte_class``, which must exclude the newline."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(class_table)), self.offsets)
        )

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        lengths = ends - starts
        hashes = mix64(
            self._load(starts, lengths) - lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_ranges = np.flatnonzero(lengths > 8)
        range_idx, block_idx = expand_counts((lengths[long_ranges] - 1) // 8)
        range_idx = long_ranges[range_idx]
        block_offsets = 8 * (block_idx + 1)
        blocks = self._load(
            starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
        )
        np.add.at(
            hashes,
            range_idx,
            mix64(blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def equal_ranges(
        self, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of ranges, given by two start offsets and a length, contains the same bytes."""
        equal = np.ones(len(starts), bool)
        for offset in range(0, lengths.max(initial=0), 8):
            active = np.flatnonzero(equal & (lengths > offset))
            remaining = lengths[active] - offset
            equal[active] = self._load(
                starts[active] + offset, remaining
            ) == self._load(other_starts[active] + offset, remaining)
        return equal

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split the texts into words on ``separators``, a ``byte_class`` that must include the newline."""
        edges = np.flatnonzero(np.diff(self.mask(separators), prepend=True))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Words(
            starts,
            ends,
            self.hash_ranges(starts, ends),
            np.searchsorted(starts, self.offsets),
        )


def text_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of a binary array with about ``target_bytes`` bytes each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, target_bytes
    )


def text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], target_bytes):
            yield batch[rows]
