"""Jobs over the stored text tables: each takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from . import byte_pairs, decontamination, divergence, mixing, page_text, personal_data, perspectives, secret_scan, simhash, toxicity, vectors, warc
from .spans import as_text
from .tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and of which items."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


#: Insults that name a person, and words of contempt: with the stored toxicity label
#: they make the first two categories of the chain.
NAME_CALLING = ["idiot", "moron", "loser", "clown", "scum"]
CONTEMPT = ["stupid", "pathetic", "worthless", "disgusting", "trash"]
#: Below one half: a missed toxic text costs more than a second look.
TOXIC_FROM = 0.3


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """The chain name-calling -> contempt -> toxic, fitted on the labelled documents.

    Without any labelled document, no text counts as toxic.
    """
    # Choosing the training ids first keeps all other texts out of the join.
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(toxicity.MAX_TRAINING_ROWS)
    labelled = read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    says = lambda words: F.coalesce(F.lower("text").rlike(rf"\b(?:{'|'.join(words)})\b"), F.lit(False)).cast("int")
    labelled = labelled.withColumns(
        {"name_calling": F.col("toxic") * says(NAME_CALLING), "contempt": F.col("toxic") * says(CONTEMPT)}
    )
    categories = ["name_calling", "contempt", "toxic"]
    try:
        return toxicity.train_chain(labelled, categories)
    except toxicity.NoLabelledRows:
        return toxicity.untrained_chain(categories)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document, and the verdict."""
    scored = toxicity.with_toxicity(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), toxicity_chain(spark, data_dir)
    )
    return scored.select("doc_id", "toxicity.*").withColumnRenamed("toxic", "p_toxic").withColumn(
        "toxic", F.col("p_toxic") >= TOXIC_FROM
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the balanced mix of sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def _digest_columns(spans: str, kinds: list[str]) -> list:
    """Counts per kind, a digest of the pattern spans, and all spans as text."""
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return [
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(as_text(base), 256).alias("base_sha256"),
        as_text(F.col(spans)).alias("spans"),
    ]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: direct identifiers and the terms that disclose them."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *_digest_columns("personal", personal_data.KINDS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with how many look live and how many are copied examples."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    with_status = lambda status: F.size(F.filter("secrets", lambda s: s["status"] == status)).cast("long")
    return found.select(
        "doc_id",
        *_digest_columns("secrets", secret_scan.KINDS),
        with_status("live").alias("n_live"),
        with_status("example").alias("n_example"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    stored = read_table(spark, data_dir, "embeddings")
    return vectors.nearest_neighbours(stored, stored.where(F.col("vec_id") % 50 == 0))


def deduplicated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page without repeating payloads, and list the records read back."""
    path = new_work_dir(spark, "web-archive")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, date="2025-01-01T00:00:00Z")
    return warc.read_archives(spark, path).select(
        F.col("page").cast("long").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("original").cast("long").alias("refers_to"),
        "url",
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document: of its ids, and of the bytes they decode to.

    ``ranks_path`` names the vocabulary file; by default the multilingual one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder = byte_pairs.share_encoder(spark, ranks_path)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(documents, encoder).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = byte_pairs.decode_tokens(encoded, encoder)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their terms, and by which terms."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
