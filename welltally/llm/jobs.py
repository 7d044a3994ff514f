"""The operators applied to whole tables: one function of (spark, data_dir) each."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welltally.llm import (
    byte_bpe,
    domain_mixing,
    html_text,
    line_dedup,
    partitioned_search,
    quality_rules,
    simhash,
    site_quality,
    suffix_dedup,
    token_files,
    tokenizer_alignment,
    warc,
    whitening,
)
from welltally.session import materialize


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


@F.arrow_udf(T.StringType())
def ids_sha256(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 of the ids' decimal digits, joined by one space."""
    digits: dict[int, str] = {}
    for lists in byte_bpe.slices(batches):
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        digits.update((i, str(i)) for i in np.unique(flat[ends[0] : ends[-1]]).tolist())
        lines = (" ".join(map(digits.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:], strict=False))
        yield pa.array([hashlib.sha256(line.encode()).hexdigest() for line in lines], pa.string())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    encoded = byte_bpe.encode_documents(read(spark, data_dir, "documents"))
    return byte_bpe.decode_documents(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and describe what they hold."""
    return token_files.read_token_files(spark, token_files.write_token_files(read(spark, data_dir, "documents")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies it is in."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.delete_repeated_passages(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in WARC bundles and describe the records read back."""
    index = warc.write_bundles(read(spark, data_dir, "pages"))
    return warc.read_bundles(spark, index).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_pages(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def measured_documents(docs: DataFrame) -> DataFrame:
    """Rule statistics of every document, written once for fitting and judging."""
    stats = docs.select("doc_id", quality_rules.statistics(F.col("text")).alias("s"))
    return materialize(stats.select("doc_id", "s.*"), "rule-statistics")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    measured = measured_documents(read(spark, data_dir, "documents"))
    return quality_rules.judge(measured, quality_rules.fit(measured, read(spark, data_dir, "labels")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return partitioned_search.nearest(read(spark, data_dir, "embeddings"), lambda i: i % 50 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight strongest directions of all, at unit variance."""
    whitened = whitening.whiten(read(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once long repeated strings are removed."""
    left = suffix_dedup.remove_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return tokenizer_alignment.align_documents(read(spark, data_dir, "documents"))


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the evidence of its source and language section."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return site_quality.site_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


# Target shares of tokens. Domains are told by a document's labels.
DOMAIN_WEIGHTS = {"clean": 0.96, "toxic": 0.02, "poor": 0.02}


def labelled_domains(labels: DataFrame) -> DataFrame:
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a mix of clean, toxic and poor text."""
    labels = labelled_domains(read(spark, data_dir, "labels"))
    return domain_mixing.mix(read(spark, data_dir, "documents"), labels, DOMAIN_WEIGHTS)
