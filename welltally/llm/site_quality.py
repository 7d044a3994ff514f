"""Document quality with evidence from the sites that documents come from.

A classifier judges each document by its text. Its probabilities are summed per
host and per path below the host; a site's share of good documents is estimated
by empirical Bayes: a site with few documents is drawn towards its host, a host
with few towards the whole corpus, the more so the less sites differ. The
site's odds then serve as the prior for the document's own evidence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.llm.quality_rules import STATISTICS, features, statistics
from welltally.llm.softmax import SoftmaxClassifier
from welltally.session import materialize

FIT_ROWS = 20_000
CERTAIN = 0.001  # no classifier is surer than this
STRENGTHS = (1.0, 10_000.0)  # documents' worth of prior, at least and at most


def _inputs(columns: list[np.ndarray]) -> np.ndarray:
    shares = features(columns)
    words = np.log1p(np.asarray(columns[0], float))[:, None]
    return np.concatenate([np.sqrt(shares), words, words < np.log1p(20)], axis=1)


def fit_document_classifier(measured: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> SoftmaxClassifier | None:
    """Trained on at most ``FIT_ROWS`` labelled documents, chosen by the hash of
    their id. None if the labels don't hold both classes."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_good"))
    sample = measured.join(known, id_col).orderBy(F.xxhash64(id_col), id_col).limit(FIT_ROWS).toPandas()
    good = (sample["_good"].to_numpy() > 0).astype(float) if len(sample) else np.empty(0)
    if not 0 < good.sum() < len(good):
        return None
    rows = _inputs([sample[c].to_numpy() for c in STATISTICS])
    return SoftmaxClassifier(rows, np.stack([1 - good, good], axis=1), hidden=16)


def document_probability(model: SoftmaxClassifier | None) -> Column:
    """Probability that a document is good, from its statistics alone."""

    @F.arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        rows = _inputs([c.to_numpy(zero_copy_only=False) for c in columns])
        good = model.probabilities(rows)[:, 1] if len(rows) else np.empty(0)
        return pa.array(np.clip(good, CERTAIN, 1 - CERTAIN))

    return probability(*map(F.col, STATISTICS)) if model else F.lit(0.5)


def prior_strength(groups: DataFrame, share: Column) -> float:
    """How many documents the prior of a group counts for, by the method of
    moments: few if groups differ much from ``share``, many if they hardly do."""
    mean = F.col("good") / F.col("n")
    s = groups.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * (mean - share) ** 2).alias("between"),
        F.sum(share * (1 - share)).alias("noise"),
        F.sum(F.col("n") * share * (1 - share)).alias("spread"),
    ).first()
    excess = (s.between or 0) - (s.noise or 0)
    return float(np.clip(s.spread / excess if excess > 0 else np.inf, *STRENGTHS))


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = 0.5,
) -> DataFrame:
    """(id, host, path, document_probability, site_share, probability, kept) of every row.

    A null text has no words; documents without a host or path form a site of
    their own. Without labels of both classes every document gets probability
    one half and is kept.
    """
    measured = materialize(
        docs.select(
            id_col, host.cast("string").alias("host"), path.cast("string").alias("path"), statistics(F.col(text_col)).alias("s")
        ).select(id_col, F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "s.*"),
        "site-statistics",
    )
    model = fit_document_classifier(measured, labels, id_col, label_col)
    scored = materialize(measured.select(id_col, "host", "path", document_probability(model).alias("p")), "document-scores")

    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "site-counts")
    hosts = paths.groupBy("host").agg(*counts)
    total = hosts.agg(*counts).first()
    overall = F.lit(float(np.clip(total.good / total.n, CERTAIN, 1 - CERTAIN)) if total.n else 0.5)
    strength = prior_strength(hosts, overall)
    hosts = hosts.select("host", ((F.col("good") + strength * overall) / (F.col("n") + strength)).alias("host_share"))
    paths = paths.join(hosts, "host")
    strength = prior_strength(paths, F.col("host_share"))
    # A document is not evidence for itself: its own share is taken out.
    others = (F.col("good") - F.col("p") + strength * F.col("host_share")) / (F.col("n") - 1 + strength)
    odds = log_odds(F.col("p")) - log_odds(overall) + log_odds(F.col("site_share"))
    return (
        scored.join(paths, ["host", "path"])
        .withColumn("site_share", F.greatest(F.lit(CERTAIN), F.least(F.lit(1 - CERTAIN), others)))
        .withColumn("probability", 1 / (1 + F.exp(-odds)))
        .select(
            id_col,
            "host",
            "path",
            F.col("p").alias("document_probability"),
            "site_share",
            "probability",
            (F.col("probability") >= threshold if model else F.lit(True)).alias("kept"),
        )
    )
