"""Test that per-word encoding, including its cache and fast path, yields the same token IDs as the tokenizer."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from backlot.llm import settings
from backlot.llm.vocabularies import load_tokenizer, vocabulary_path
from backlot.llm.words import split_words
from tests.llm.support import EDGE_CASE_TEXTS


def unchanged(tokenizer):
    pass


def keeping_case(tokenizer):
    tokenizer.normalizer = normalizers.NFC()


def with_a_plain_added_token(tokenizer):
    tokenizer.add_tokens(["Thes"])


@pytest.mark.parametrize("alter", [unchanged, keeping_case, with_a_plain_added_token])
def test_token_ids_match_full_text_encoding(alter):
    tokenizer = Tokenizer.from_file(vocabulary_path(settings.TRAINING_TOKENIZER))
    alter(tokenizer)
    rng = random.Random(0)
    fragments = [
        *"    \n.,'!7sÉİΣ́\xa0",
        "The",
        "ing",
        "WORD",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *["".join(rng.choices(fragments, k=40)) for _ in range(2000)],
    ]
    encoded = load_tokenizer(tokenizer.to_str().encode())(split_words(pa.array(texts)))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [encoded.of(i).tolist() for i in range(len(texts))] == expected
