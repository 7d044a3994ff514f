"""Repeated strings, aligned tokenizers and whitened vectors against plain versions, on small rows made up here."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from welltally.llm import suffix_dedup, suffix_runs, whitening


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    rng = random.Random(1)
    for n_runs in (1, 2, 3, 5, 8):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(30))) for _ in range(n_runs)]
        left, out = [iter(r) for r in runs], []
        for run, shared in suffix_runs.merge_runs([suffix_runs.front_code(r) for r in runs]):
            text = next(left[run])
            assert not out or suffix_runs.common_prefix(out[-1], text) == shared
            out.append(text)
        assert out == sorted(sum(runs, []))


def without_repeats(texts: list[bytes], length: int) -> list[tuple]:
    """Looks up every string of every text."""
    seen, out = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1)), []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        starts = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((bytes(c for c, g in zip(t, gone, strict=True) if not g), len(t), sum(gone), starts))
    return out


def test_every_repeated_string_goes_whatever_the_neighbours(spark):
    rng, texts = random.Random(2), []
    base = [bytes(rng.choices(b"abcdefgh ", k=400)) for _ in range(12)]
    for _ in range(150):  # overlapping passages, joined at odd places
        text = b""
        for _ in range(rng.randrange(5)):
            at = rng.randrange(300)
            text += rng.choice(base)[at : at + rng.randrange(10, 200)] + bytes(rng.choices(b"xyz", k=rng.choice([0, 1, 3, 30])))
        texts.append(text)
    texts += [b"", b"a" * 500, b"ab" * 300, b"q" * 59, "é".encode() * 80, texts[3], texts[3]]
    rows = [*((i, t.decode(), "x") for i, t in enumerate(texts)), (None, None, "x"), (7, texts[7].decode(), "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept string")  # one row occurs twice
    want = sorted((r[0], *w) for r, w in zip(rows, without_repeats([(r[1] or "").encode() for r in rows], 60), strict=True) if r[0] is not None)
    for many in (512, 3):  # grams with few contexts, and with many
        out = suffix_dedup.remove_repeats(table, length=60, gram=20, many_contexts=many).collect()
        assert sorted((r[0], bytes(r[1]), *r[2:]) for r in out if r[0] is not None) == want
        assert [tuple(r)[2:] for r in out if r[0] is None] == [(0, 0, 0)]
    assert suffix_dedup.remove_repeats(table.limit(0)).count() == 0


def test_very_long_texts_repeat_across_their_segments(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=3000))
    start = suffix_dedup.SEGMENT - 1500  # the passage lies across two segments
    long = "".join(rng.choices("ijklmnop ", k=start)) + passage + "".join(rng.choices("ijklmnop ", k=90_000))
    out = suffix_dedup.remove_repeats(spark.createDataFrame([(1, long), (2, f"Q{passage}R")], "doc_id long, text string"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in out.collect()} == {1: (len(long), 3000, 1), 2: (3002, 3000, 1)}


def test_whitened_vectors_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 40)) * np.linspace(0.2, 1, 40)
    odd = [(None, vectors[0].tolist()), (1, None), (2, [float("nan")] * 40), (3, [float("inf")] + [0.0] * 39), (4, [None] * 40), (5, [1.0])]
    rows = [(100 + i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>").withColumn("n", F.lit("x"))
    x = np.floor(1024 * np.array([*vectors, vectors[0], vectors[0]])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    e, q = (m[..., ::-1] for m in np.linalg.eigh(centred.T @ centred / n))
    want, deviation = centred @ q[:, :8] / np.sqrt(e[:8]), ((n * x - sums) ** 2).sum(axis=1)
    out = whitening.whiten(table).toPandas()
    assert len(out) == 8 * n and set(out.n) == {n} and out.identity_error.max() < 1e-9
    for k in range(8):
        part = out[(out.component == k + 1) & (out.vec_id > 100)].sort_values("vec_id")
        assert part.explained.iloc[0] == pytest.approx(e[k] / e.sum(), rel=1e-9)
        assert [int(d) for d in part.deviation] == deviation[1:600].tolist()
        sign = np.sign(part.whitened.to_numpy() @ want[1:600, k])
        assert np.allclose(sign * part.whitened, want[1:600, k], atol=1e-8)


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in line) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
