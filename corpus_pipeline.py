"""Prepares a text corpus for training: filter, deduplicate, mix, encode.

Each stage is a function of (spark, docs, data_dir), where ``docs`` is what the
stage before it returned, written as a table. All but the last return the
columns of the documents table; the last returns token ids.

Null and empty texts have too few words and go in the first stage. Extra
columns are carried along; an empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm import byte_bpe, domain_mixing, jobs, line_dedup, quality_rules, simhash
from welltally.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    measured = docs.withColumn("_s", quality_rules.statistics(F.col("text")))
    stats = materialize(measured.select("doc_id", "_s.*"), "rule-statistics")
    model = quality_rules.fit(stats, jobs.read(spark, data_dir, "labels"))
    # The texts are measured again: that costs less than shuffling them.
    return measured.where(quality_rules.verdict(model, "_s.")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document with no words left goes."""
    cut = line_dedup.delete_repeated_passages(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, one with the smallest id.

    Rows delivered again under that id go, as do rows without an id if their
    group has another row.
    """
    groups = materialize(simhash.near_duplicate_groups(docs), "groups")
    # An id may stand for several texts, so rows are told by id and fingerprint.
    marked = docs.withColumn("_print", simhash.fingerprint(F.col("text")))

    def same(rows: DataFrame) -> Column:
        return marked["doc_id"].eqNullSafe(rows["_id"]) & marked["_print"].eqNullSafe(rows["_fp"])

    place = [F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_fp")]
    others = groups.where("not doc_id <=> component_id").select(*place).distinct()
    first = groups.where("doc_id <=> component_id")
    repeated = first.groupBy("component").count().where("count > 1").select("component")
    again = materialize(first.join(repeated, "component").select(*place, "component").distinct(), "repeated-rows")
    if again.isEmpty():
        return marked.join(others, same(others), "left_anti").select(*docs.columns)
    one_each = marked.join(again, same(again)).dropDuplicates(["component"]).select(*docs.columns)
    gone = others.unionByName(again.select("_id", "_fp"))
    return marked.join(gone, same(gone), "left_anti").select(*docs.columns).unionByName(one_each)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that domains reach their target shares."""
    labels = jobs.labelled_domains(jobs.read(spark, data_dir, "labels"))
    copies = domain_mixing.mix(docs, labels, jobs.DOMAIN_WEIGHTS).select("doc_id", "n_copies")
    changed = copies.where("n_copies <> 1").groupBy("doc_id").agg(F.max("n_copies").alias("_copies"))
    repeated = F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1))))
    return docs.join(changed, "doc_id", "left").select(*docs.columns, repeated.alias("_copy")).drop("_copy")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("domain mixing", mix_domains),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
