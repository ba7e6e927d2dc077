"""Convert raw documents to packed training sequences in five stages, each reading the previous stage's output.

Every stage except the last returns only the ``documents`` columns, dropping any extras. All stages process texts of
any length without truncation, pass through a null ``doc_id``, and return empty output for empty input.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from backlot.llm import packing, pii, settings, simhash
from backlot.llm.jobs import read_table
from backlot.llm.mixing import mix_sources
from backlot.llm.packing import pack_documents
from backlot.llm.pii import redact_pii
from backlot.llm.provenance import record_or_verify_provenance, file_checksum
from backlot.llm.quality import QualityRules, filter_by_quality
from backlot.llm.simhash import drop_near_duplicates
from backlot.llm.vocabularies import vocabulary_path
from backlot.sources.snapshots import resolve_output_dir, publish_if_absent

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside the tokenizer fertility bands for their language.

    Null or empty text counts as too short, and a null language forms its own group. Duplicate rows are either all
    kept or all dropped.
    """
    return filter_by_quality(
        docs.select(DOCUMENT_COLUMNS),
        *map(vocabulary_path, settings.FERTILITY_VOCABULARIES),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each SimHash near-duplicate cluster.

    Duplicate rows collapse to one, and all texts with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are preserved, including duplicates. Null text stays null, with a null ``n_chars``.
    """
    return redact_pii(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture from a single epoch, so that ``doc_id`` stays unique after deduplication.

    A null language or source counts as ``unknown``, and null text as one token. Duplicate rows are either all kept
    or all dropped.
    """
    return mix_sources(docs, replace(settings.MIXTURE, max_epochs=1)).select(
        DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids, checksum and sequence position.

    Null or empty text yields only the EOS token, and duplicate rows are packed separately.
    """
    return pack_documents(
        docs, vocabulary_path(settings.TRAINING_TOKENIZER)
    ).withColumn("ids_crc32", crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def _get_settings() -> dict[str, object]:
    """Return all settings that affect the pipeline's output."""
    vocabularies = [*settings.FERTILITY_VOCABULARIES, settings.TRAINING_TOKENIZER]
    return {
        "vocabularies": [file_checksum(vocabulary_path(name)) for name in vocabularies],
        "quality_rules": QualityRules(),
        "simhash_near_dedup": (simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE),
        "pii": (pii.MIN_SCORE, pii.RECOGNIZERS),
        "mixing": settings.MIXTURE,
        "packing": (packing.MAX_SEQUENCE_TOKENS, packing.MAX_OPEN_BINS),
    }


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory and return the final stage's output.

    Each stage is published atomically as Parquet under its name in ``output_dir``. Rerunning with the same
    ``output_dir`` resumes after the last completed stage, or raises ``ValueError`` if the input files or settings
    have changed since the first run.
    """
    root = resolve_output_dir(spark, output_dir)
    documents = read_table(spark, sf_dir, "documents")
    record_or_verify_provenance(root, documents, **_get_settings())

    def run_stage(docs: DataFrame, named_stage: tuple[str, Stage]) -> DataFrame:
        name, stage = named_stage
        return publish_if_absent(
            spark, lambda: {name: stage(spark, docs, sf_dir)}, f"{root}/{name}"
        ).read(name)

    return reduce(run_stage, STAGES, documents)
