"""Public tokenizer files, read on the driver and loaded once per Python worker."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from backlot.llm.words import (
    TOKEN_ID_DTYPE,
    RaggedArray,
    WordEncoder,
    WordBatch,
    sizes_to_offsets,
    id_bytes,
)

MAX_FILE_BYTES = 64 << 20

# Pre-tokenization pattern, applied before the merges of a byte-level BPE rank file.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PLAIN_WORD_PATTERN = re.compile("([A-Za-z]*)([.,]?)")
_WORDS_PER_CALL = 200

# The lookahead only splits the last character off a whitespace run, but long runs overflow the regex engine's stack.
_NO_LOOKAHEAD_PATTERN = RANK_FILE_PATTERN.replace(r"\s+(?!\S)|", "")
_BEFORE_LAST_SPACE_PATTERN = re.compile(
    r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])"
)

Loaded = TypeVar("Loaded")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BroadcastVocabulary(Generic[Loaded]):
    """A broadcast tokenizer file. Each worker reuses the loaded tokenizer and its word cache across a stage's tasks."""

    def __init__(
        self, spark: SparkSession, path: str, load: Callable[[bytes], Loaded]
    ) -> None:
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})
        self._load = load

    def get(self) -> Loaded:
        """Return the tokenizer, loading it on first use. Call this inside a task."""
        state = self._shared.value
        if "loaded" not in state:
            state["loaded"] = self._load(state["file"])
        return state["loaded"]


def _build_fast_path_encoder(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[str], bytes | None]:
    """Build an encoder for ASCII letters with an optional trailing period or comma. It returns None for other words.

    Calling the model directly takes a third of the time, but is only correct if the tokenizer just lowercases such a
    word and splits off the punctuation. The fast path is disabled for any other tokenizer.
    """
    tokenize = tokenizer.model.tokenize
    suffix_ids = {
        suffix: id_bytes(tokenizer.encode(suffix, add_special_tokens=False).ids)
        for suffix in ("", ".", ",")
    }

    def encode_fast(word: str) -> bytes | None:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        return (
            match
            and id_bytes([token.id for token in tokenize(match[1].lower())])
            + suffix_ids[match[2]]
        )

    probes = [".", "a", "The", "CAPITALS,", "mixedCase.", "longer" * 50]
    probes_match = all(
        encode_fast(word)
        == id_bytes(tokenizer.encode(word, add_special_tokens=False).ids)
        for word in probes
    )
    has_plain_added_token = any(
        _PLAIN_WORD_PATTERN.fullmatch(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return encode_fast if probes_match and not has_plain_added_token else lambda _: None


def load_tokenizer(file: bytes) -> Callable[[WordBatch], RaggedArray]:
    """Load a ``tokenizers`` JSON file as an encoder that returns each text's exact ids, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently, so its results are cached per word.
    """
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def encode_texts(batch: WordBatch) -> RaggedArray:
        encoded = [encode(text) for text in batch.texts.to_pylist()]
        return RaggedArray(
            np.concatenate(encoded),
            sizes_to_offsets(np.array([len(ids) for ids in encoded])),
        )

    def encode_as_lines(words: list[str]) -> Iterator[bytes]:
        for offset in range(0, len(words), _WORDS_PER_CALL):
            ids = encode("\n".join(words[offset : offset + _WORDS_PER_CALL]) + "\n")
            ends, packed = (
                np.flatnonzero(ids == newline_id) + 1
            ) * TOKEN_ID_DTYPE.itemsize, ids.tobytes()
            yield from [
                packed[start : end - TOKEN_ID_DTYPE.itemsize]
                for start, end in pairwise([0, *ends.tolist()])
            ]

    def encode_words(words: list[str]) -> Iterator[bytes]:
        fast_ids = [encode_fast(word) for word in words]
        fallback_ids = encode_as_lines(
            [word for word, ids in zip(words, fast_ids, strict=True) if ids is None]
        )
        return (next(fallback_ids) if ids is None else ids for ids in fast_ids)

    probe = " It's  one\ttest,\r\n\n12 . 5\x0b\x0cof spacing "
    if not np.array_equal(
        encode(probe), np.concatenate([encode(word) for word in probe.split()])
    ):
        return encode_texts
    tokenizer.add_tokens([tokenizers.AddedToken("\n", normalized=False)])
    newline_id = tokenizer.token_to_id("\n")
    encode_fast = _build_fast_path_encoder(tokenizer)
    return WordEncoder(encode_words)


def load_byte_ranks(file: bytes, cache_share: float) -> WordEncoder:
    """Load a byte-level BPE rank file as an encoder that encodes each whole word with a leading space."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "", pat_str=_NO_LOOKAHEAD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_word(word: str) -> bytes:
        if word.isprintable():
            return id_bytes(encoding.encode_ordinary(word))
        return b"".join(
            id_bytes(encoding.encode_ordinary(part))
            for part in _BEFORE_LAST_SPACE_PATTERN.split(word)
        )

    return WordEncoder(
        lambda words: (encode_word(" " + word) for word in words), cache_share
    )


def load_pieces(file: bytes, cache_share: float) -> tuple[WordEncoder, np.ndarray]:
    """Load a SentencePiece model. Return its word encoder and a boolean mask of the byte-fallback token ids."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    is_fallback = np.array(
        [model.is_byte(piece_id) for piece_id in range(model.vocab_size())]
    )
    encoder = WordEncoder(
        lambda words: map(
            id_bytes, model.encode(words, num_threads=1) if words else []
        ),
        cache_share,
    )
    return encoder, is_fallback
