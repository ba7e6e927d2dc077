"""Production settings for the corpus jobs. Anything not set here uses the operator's default."""

from backlot.llm.mixing import MixtureConfig
from backlot.llm.urls import ALLOW, BLOCK

# File names within the tokenizer folder.
TRAINING_TOKENIZER = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model")

NUM_SHARDS = 8

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Keywords that label a host as a positive example for blocking.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_SOURCE_NUMBERS_BY_DOMAIN = {
    "web": range(8),
    "news": range(8, 12),
    "books": range(12, 16),
    "science": range(16, 20),
}

MIXTURE = MixtureConfig(
    domain_of={
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS_BY_DOMAIN.items()
        for number in numbers
    },
    domain_weights={"web": 10, "news": 3, "books": 4, "science": 3},
    lang_weights={"en": 10, "de": 4, "fr": 3, "es": 3},
    source_weights={"src0": 4},
    corpus_share=0.8,
    max_epochs=2,
)
