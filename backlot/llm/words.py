"""Split Arrow batches of text into words, so that a task runs expensive operations once per distinct word."""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Processing needs about twenty times this much memory.
BATCH_BYTES = 3 << 20

# Cache capacity shared by a task's encoders, enough for over a million words.
CACHE_BYTES = 64 << 20
_MAX_CHUNKS = 64

TOKEN_ID_DTYPE = np.dtype("<u4")


class RaggedArray(NamedTuple):
    """One variable-length list of numbers per text. The list for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text: int) -> np.ndarray:
        """Return the values for the text at the given index."""
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights``, given one per value, for each text."""
        return np.diff(sizes_to_offsets(weights)[self.bounds])


class WordBatch(NamedTuple):
    """A dictionary-encoded batch: the texts, their distinct words, and each text as indices into those words."""

    texts: pa.Array
    distinct: pa.Array
    codes: RaggedArray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def id_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids into the bytes of a ``TOKEN_ID_DTYPE`` array."""
    return struct.pack(f"<{len(ids)}I", *ids)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``BATCH_BYTES`` of ``text`` plus one row."""
    for batch in filter(len, batches):
        starts = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        split_points = np.flatnonzero(np.diff(starts // BATCH_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. A null text has no words."""
    texts = texts.fill_null("")
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return WordBatch(
        texts, encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)
    )


class WordEncoder:
    """Encodes texts word by word, caching the results across batches in a size-limited Arrow table."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        cache_share: float = 1.0,
    ) -> None:
        """``encode_words`` must return each word's token ids as the bytes of a ``TOKEN_ID_DTYPE`` array."""
        self._encode_words = encode_words
        self._capacity = CACHE_BYTES * cache_share
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def __call__(self, words: WordBatch) -> RaggedArray:
        """Return the token ids of each text."""
        ids_per_word = (
            self._look_up(words.distinct.cast(pa.string()))
            .cast(pa.large_binary())
            .take(words.codes.values)
        )
        _, byte_offsets, ids = ids_per_word.buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[words.codes.bounds]
            // TOKEN_ID_DTYPE.itemsize
        )
        return RaggedArray(np.frombuffer(ids, TOKEN_ID_DTYPE, offsets[-1]), offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, encoding and caching any cache misses.

        The hash table is built on the batch's words and probed with the much larger cache, which keeps it small.
        """
        positions = pc.index_in(self._known["word"], words)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        new_words = words.take(misses)
        new_ids = pa.array(
            list(self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())),
            pa.binary(),
        )
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        take_indices = np.empty(len(words), np.int64)
        take_indices[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

    def _remember(self, new: pa.Table) -> None:
        # Frequent words tend to be cached early, so evict the newest entries first.
        while len(self._known) and self._known.nbytes + new.nbytes > self._capacity:
            self._known = self._known.slice(0, len(self._known) * 7 // 8)
        self._known = pa.concat_tables([self._known, new])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
