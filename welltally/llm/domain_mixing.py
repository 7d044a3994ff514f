"""Mixes documents so that domains reach target shares of all tokens.

No document belongs to one domain for sure: a classifier trained on a labelled
table predicts how likely each is. Every document gets a rate, the number of
times it is expected in the mix. Rates start at one and are moved by projected
gradient steps until the domains' expected token totals match their targets;
no rate falls below zero. A step depends only on the totals, one short row, so
documents' rates are recomputed from the steps and never stored between them.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.session import materialize

FIT_ROWS = 10_000
MAX_STEPS = 20
TOLERANCE = 1e-3
MISS = 0.01  # a share further from its target is logged as a warning

log = logging.getLogger(__name__)


def words(text: Column) -> Column:
    """Lower-case words of a text, and runs of marks that follow them as words of their own."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s.,]+|(?<=\pL)(?=[^\pL\s.,])")


def fit_domains(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str) -> tuple[PipelineModel | None, list[str]]:
    """A word classifier trained on at most ``FIT_ROWS`` rows of ``labelled``
    (id, domain), chosen by the hash of their id, and the domains in order."""
    known = labelled.where(F.col("domain").isNotNull()).groupBy(id_col).agg(F.min("domain").alias("domain"))
    known = known.join(docs.select(id_col), id_col, "left_semi").orderBy(F.xxhash64(id_col), id_col)
    chosen = materialize(known.limit(FIT_ROWS), "domain-sample")
    domains = [r.domain for r in chosen.select("domain").distinct().orderBy("domain").collect()]
    if len(domains) < 2:
        return None, domains
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    rows = F.broadcast(chosen).join(docs.select(id_col, text_col), id_col).select(
        words(F.col(text_col)).alias("words"), number.alias("label")
    )
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 15, binary=True)
    model = LogisticRegression(featuresCol="counts", family="multinomial", regParam=1e-3, elasticNetParam=1.0, maxIter=40)
    return Pipeline(stages=[counts, model]).fit(materialize(rows, "domain-words")), domains


def domain_posteriors(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """(id, tokens, posteriors) of every row, and the domains in order. Tokens are words."""
    model, domains = fit_domains(docs, labelled, id_col, text_col)
    rows = docs.select(id_col, words(F.col(text_col)).alias("words"))
    tokens = F.size(F.filter("words", lambda w: w != "")).cast("double")
    if model is None:
        posteriors = F.array(F.lit(1.0))
        return rows.select(id_col, tokens.alias("tokens"), posteriors.alias("posteriors")), domains or ["all"]
    scored = model.transform(rows)
    return scored.select(id_col, tokens.alias("tokens"), vector_to_array("probability").alias("posteriors")), domains


def rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after ``steps``, from its posteriors."""
    out = F.lit(1.0)
    for step in steps:
        change = sum((F.col("posteriors")[i] * float(x) for i, x in enumerate(step)), F.lit(0.0))
        out = F.greatest(F.lit(0.0), out - change)
    return out


def fit_rates(rows: DataFrame, domains: list[str], weights: dict[str, float]) -> tuple[Column, dict[str, float]]:
    """The rate as a function of posteriors, and each domain's share in the mix.

    The domain with the largest target keeps its size, and the others are fitted to it.
    """
    n = len(domains)
    p = [F.col("posteriors")[i] for i in range(n)]
    sums = rows.agg(
        *(F.sum(F.col("tokens") * p[i]).alias(f"s{i}") for i in range(n)),
        *(F.sum(F.col("tokens") * p[i] * p[j]).alias(f"g{i}_{j}") for i in range(n) for j in range(n)),
    ).first()
    totals = np.array([sums[f"s{i}"] or 0.0 for i in range(n)])
    wanted = np.array([max(0.0, weights.get(d, 0.0)) for d in domains])
    if not totals.sum() or not wanted.sum():
        return F.lit(1.0), dict(zip(domains, (totals / max(totals.sum(), 1e-9)).tolist(), strict=True))
    target = wanted / wanted.max() * totals[wanted.argmax()]
    products = np.array([[sums[f"g{i}_{j}"] for j in range(n)] for i in range(n)])
    metric = np.linalg.pinv(products + 1e-9 * totals.sum() * np.eye(n))
    steps: list[np.ndarray] = []
    while np.abs(totals - target).max() > TOLERANCE * target.sum() and len(steps) < MAX_STEPS:
        steps.append(metric @ (totals - target))
        row = rows.agg(*(F.sum(F.col("tokens") * p[i] * rate(steps)) for i in range(n))).first()
        totals = np.array(row, float)
    return rate(steps), dict(zip(domains, (totals / max(totals.sum(), 1e-9)).tolist(), strict=True))


def report_shares(shares: dict[str, float], weights: dict[str, float]) -> None:
    """Log each domain's expected share of tokens beside its target, as a warning if one is missed."""
    wanted = {d: max(0.0, weights.get(d, 0.0)) for d in shares}
    targets = {d: w / (sum(wanted.values()) or 1.0) for d, w in wanted.items()}
    missed = any(abs(shares[d] - t) > MISS for d, t in targets.items())
    text = ", ".join(f"{d} {shares[d]:.4f} (target {t:.4f})" for d, t in targets.items())
    log.log(logging.WARNING if missed else logging.INFO, "Shares of tokens in the mix: %s", text)


def copies(rates: Column, id_col: str) -> Column:
    """Whole number of copies whose mean is the rate, by the hash of the id."""
    return F.floor(rates + F.pmod(F.xxhash64(F.lit("mix"), id_col), F.lit(1 << 20)) / F.lit(1 << 20)).cast("int")


def mix(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, tokens, posteriors, rate, n_copies) of every row of ``docs``.

    ``labelled`` gives the domain of some documents, ``weights`` each domain's
    target share of tokens (0 if missing). Only domains that some document of
    ``docs`` is labelled with count. A null text has no tokens. With
    fewer than two labelled domains every rate is one. The shares reached are
    logged beside their targets.
    """
    rows, domains = domain_posteriors(docs, labelled, id_col, text_col)
    rows = materialize(rows, "domain-posteriors")
    rates, shares = fit_rates(rows, domains, weights)
    report_shares(shares, weights)
    return rows.withColumn("rate", rates).withColumn("n_copies", copies(F.col("rate"), id_col))
