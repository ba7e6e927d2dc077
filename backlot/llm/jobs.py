"""Jobs that run each operator on a full table in a corpus directory, using the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from backlot.llm import settings
from backlot.llm.chat import format_conversations
from backlot.llm.decontamination import find_benchmark_matches, measure_contamination
from backlot.llm.embeddings import cluster_embeddings
from backlot.llm.expressions import null_to_empty
from backlot.llm.infilling import fill_in_middle, restored
from backlot.llm.licenses import scan_licenses
from backlot.llm.mixing import mix_sources, estimate_token_count
from backlot.llm.packing import pack_documents, repack_sequences
from backlot.llm.pii import BASE_RECOGNIZERS, detect_pii
from backlot.llm.postings import PositionalIndex
from backlot.llm.provenance import record_or_verify_provenance
from backlot.llm.quality import evaluate_quality
from backlot.llm.sharding import assign_shards, text_bytes, write_shards
from backlot.llm.simhash import cluster_by_simhash
from backlot.llm.urls import label_by_host_words, classify_urls
from backlot.llm.vocabularies import vocabulary_path
from backlot.llm.whitening import NUM_COMPONENTS, fit_whitening, whiten
from backlot.operators.columns import named, project
from backlot.sources.files import exists, table_path
from backlot.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(source, table_name))


def simhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the first document in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, source, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences, with a checksum of its token ids."""
    tokenizer_path = vocabulary_path(settings.TRAINING_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(read_table(spark, source, "documents"), tokenizer_path)
    return repack_sequences(
        chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    )


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the training mixture, one row per document per epoch it is read in, with domain and token estimate."""
    mixture = mix_sources(read_table(spark, source, "documents"), settings.MIXTURE)
    return mixture.withColumn("n_tokens", estimate_token_count("text"))


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find near-duplicate embeddings within each label.

    Each row has the embedding's near-duplicate count, the first member of its cluster, and whether it is that member.
    """
    return cluster_embeddings(read_table(spark, source, "embeddings"))


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as a single training text, with the spans that contribute to the loss."""
    return format_conversations(read_table(spark, source, "conversations"))


def document_quality(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's counts, its tokenizer fertility and whether it passes the quality filter."""
    vocabulary_paths = [
        vocabulary_path(name, tokenizer_dir) for name in settings.FERTILITY_VOCABULARIES
    ]
    return evaluate_quality(read_table(spark, source, "documents"), *vocabulary_paths)


def document_shards(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    shards: int = settings.NUM_SHARDS,
) -> DataFrame:
    """Write the documents to shards balanced by byte size, and return a manifest read back from the files.

    Rows are ordered by a hash of the text, which shuffles the corpus and keeps identical texts adjacent in one shard.
    """
    documents = read_table(spark, source, "documents")
    sharded = assign_shards(
        documents,
        shards,
        text_bytes("text"),
        col("doc_id"),
        xxhash64(null_to_empty("text")),
    )
    written = write_shards(sharded, output_dir or new_scratch_path(spark, "shards"))
    audit_columns = named(
        size=text_bytes("text"),
        text_crc32=crc32(null_to_empty("text").cast("binary")),
        law=lit("bytes"),
    )
    return project(
        written,
        "doc_id",
        *audit_columns,
        "shard",
        "slot",
        grown_shard=lit(None).cast("int"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a checksum for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    detections = detect_pii(read_table(spark, source, "documents"))
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    counts = {f"n_{kind}": size(filter_spans(kind)).cast("long") for kind in base_kinds}
    return project(
        detections,
        "doc_id",
        **counts,
        base_sha256=sha2(format_spans(filter_spans(*base_kinds)), 256),
        spans=format_spans("spans"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked by its matching URL rule, falling back to the character models."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    return classify_urls(
        pages,
        settings.URL_RULES,
        label_by_host_words(pages, settings.BLOCKED_HOST_WORDS),
    ).drop("url")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the license notices in each document, with the license and terms of the governing match."""
    return scan_licenses(read_table(spark, source, "documents"))


def infilled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the documents with their text rearranged for fill-in-the-middle training."""
    return fill_in_middle(read_table(spark, source, "documents"))


def infilling_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with checksums of the transformed and restored text."""
    return project(
        infilled_documents(spark, source),
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        output_sha256=sha2("text", 256),
        restored_sha256=sha2(restored(col("text"), col("form")), 256),
    )


def whitened_embeddings(
    spark: SparkSession, source: str, components: int = NUM_COMPONENTS
) -> DataFrame:
    """Return each embedding with its whitened vector: uncorrelated principal components with mean 0 and variance 1."""
    embeddings = read_table(spark, source, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, components))


def _get_or_build_index(
    spark: SparkSession, source: str, index_dir: str | None
) -> PositionalIndex:
    """Open the document index in ``index_dir``, or build it if no earlier job has."""
    documents = read_table(spark, source, "documents")
    if index_dir is None:
        return PositionalIndex.build(documents)
    record_or_verify_provenance(index_dir, documents)
    postings_dir = f"{index_dir}/postings"
    return (
        PositionalIndex.open(spark, postings_dir)
        if exists(spark, postings_dir)
        else PositionalIndex.build(documents, postings_dir)
    )


def document_contamination(
    spark: SparkSession, source: str, index_dir: str | None = None
) -> DataFrame:
    """Count each document's words covered by a 10-gram shared with a benchmark item, and checksum the matched items.

    ``n_near_items`` counts additional items that match only with one or two inserted words. If ``index_dir`` is set,
    the document index is persisted there for reuse with later benchmarks.
    """
    contamination = measure_contamination(
        _get_or_build_index(spark, source, index_dir),
        read_table(spark, source, "benchmark"),
    )
    return project(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        n_items=size("items").cast("long"),
        items_sha256=sha2(array_join("items", ","), 256),
        contaminated="contaminated",
        n_near_items=size("near_items").cast("long"),
    )


def leaked_passages(
    spark: SparkSession, source: str, index_dir: str | None = None
) -> DataFrame:
    """Find document passages that match a benchmark item's word 10-gram, exactly or with one or two inserted words."""
    return find_benchmark_matches(
        _get_or_build_index(spark, source, index_dir),
        read_table(spark, source, "benchmark"),
    )


JOBS = (
    simhash_duplicates,
    packed_pieces,
    mixed_documents,
    embedding_duplicates,
    formatted_conversations,
    document_quality,
    document_shards,
    personal_data,
    url_verdicts,
    document_licenses,
    infilled_documents,
    infilling_digests,
    whitened_embeddings,
    document_contamination,
    leaked_passages,
)
