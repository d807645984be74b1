"""Finding and hashing the words of a batch of texts with array operations, for use inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
# Text that a task works on at once. It bounds a worker's memory, but a text is never cut.
CHUNK_BYTES = 2 << 20

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX64_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# An alphabet maps each byte of UTF-8 text to its form in a word, or to a space if it parts words.
CASE_SENSITIVE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * np.uint64(SPLITMIX64_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(SPLITMIX64_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` integers from each of ``starts``, one after the other."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` values from every position that has so many left."""
    if len(hashes) < length:
        return hashes[:0]
    result, covered = hashes, 1
    for bit in f"{length:b}"[1:]:
        result = (
            result[:-covered] * np.uint64(pow(GOLDEN_RATIO_64, covered, 1 << 64))
            + result[covered:]
        )
        covered *= 2
        if bit == "1":
            result = result[:-1] * np.uint64(GOLDEN_RATIO_64) + hashes[covered:]
            covered += 1
    return mix64(result)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes, apart from that of their last row, sum to under ``limit``."""
    cuts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into non-empty ones with about ``limit`` bytes in their column ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in slices_by_size(sizes, limit):
            yield batch[rows]


class TokenizedTexts:
    """The words of several texts, numbered through. A null text has none.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and has
    the ``counts[t]`` words from ``first[t]`` on.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        spaced = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(empty), empty, space
        )
        self.text_starts = counts_to_offsets(pc.binary_length(spaced).to_numpy())
        content = (
            spaced.buffers()[2][: self.text_starts[-1]].to_pybytes()
            if len(texts)
            else b""
        )
        # The padding lets eight bytes be read from the start of any word.
        self.data = np.frombuffer(content.translate(alphabet) + b" " * 8, np.uint8)
        self._edges = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every whole word."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hashed(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            unused = (8 * np.maximum(8 - left, 0)).view(np.uint64)
            return mix64(
                (octets[starts] << unused)
                + left.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
            )

        lengths = self.ends - self.starts
        result = hashed(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        if len(long):
            further = (lengths[long] - 1) // 8
            word = np.repeat(long, further)
            skipped = 8 * concat_ranges(1, further)
            rest = hashed(self.starts[word] + skipped, lengths[word] - skipped)
            result[long] = mix64(
                result[long] + np.add.reduceat(rest, counts_to_offsets(further)[:-1])
            )
        return result

    def strings(self, numbers: np.ndarray) -> pa.Array:
        """The words with these numbers, as strings."""
        if not len(numbers):
            return pa.array([], pa.large_string())
        buffers = pa.py_buffer(self._edges), pa.py_buffer(self.data)
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(self._edges) - 1, *buffers
        )
        return words_and_gaps.take(2 * numbers)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """The place of every word among the distinct words, and those."""
        encoded = self.strings(np.arange(len(self))).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``length`` words within one text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first[:-1], counts
        )
