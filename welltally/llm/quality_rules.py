"""Quality rules: two fixed rules, and an isolation forest on rule statistics.

Each text gets statistics such as symbols, capitals and repeated words per
word. A forest of random splits isolates texts with unusual statistics after
few splits; labelled documents tell how unusual a text may be.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.llm.isolation_forest import IsolationForest

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
FIT_ROWS = 20_000
USUAL_SHARE = 0.998
MAX_CLEAN_LOSS = 0.001
GOOD_WORTH = 10  # rejecting a good text costs as much as missing so many poor ones

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_twins", "n_letters"
)
SPACES, SYMBOLS, CAPITALS = b" \t\n\x0b\x0c\r", b"#*$%&|<>", bytes(range(65, 91))
MARKS = b"!?{}[]\\^~=+_@/"
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))


def words_in_repeats(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Number of words in windows of ``window`` words that occur at least twice."""
    n = len(words)
    if n <= window:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
    # Only windows whose every word occurs again can be repeated.
    again = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=n)[ids] > 1)])
    at = np.flatnonzero(again[window:] - again[:-window] == window)
    code = ids[at]
    for k in range(1, window):
        if len(at) < 2:
            return 0
        _, code, counts = np.unique(code * n + ids[at + k], return_inverse=True, return_counts=True)
        twice = counts[code] > 1
        at, code = at[twice], code[twice]
    covered = np.zeros(n + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_statistics(text: str) -> tuple[int, ...]:
    data = text.encode("utf-8")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    count = lambda chars: len(data) - len(data.translate(None, chars))
    return (
        len(words),
        len(text) - count(SPACES),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
        count(CAPITALS),
        count(MARKS),
        sum(map(bytes.__eq__, words, words[1:])),
        count(LETTERS),
    )


def statistics(text: Column) -> Column:
    """A struct of :data:`STATISTICS` per text. A null text has no words."""

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t.as_py()) for t in texts], np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], list(STATISTICS))

    return measure(F.coalesce(text, F.lit("")))


def base_failed(stats: str = "") -> Column:
    """Too few words, or too many of them in repeated windows."""
    words, repeated = F.col(f"{stats}n_words"), F.col(f"{stats}n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def features(columns: list[np.ndarray]) -> np.ndarray:
    """Shares that don't depend on a text's length, one row per text."""
    s = dict(zip(STATISTICS, (np.asarray(c, float) for c in columns), strict=True))
    words, letters = np.maximum(s["n_words"], 1), np.maximum(s["n_letters"], 1)
    return np.stack(
        [
            np.minimum(s["n_symbols"] / words, 1),
            np.minimum(s["n_marks"] / words, 1),
            s["n_capitals"] / letters,
            s["n_repeat_words"] / words,
            s["n_twins"] / words,
        ],
        axis=1,
    )


class QualityModel:
    """A fitted forest and the score above which texts are rejected.

    Values up to ``usual``, the level that nearly all good texts stay under,
    count alike, so that the forest splits on what exceeds it.
    """

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        # An observed value: one between the highest two would set the highest apart wherever labels are few.
        self.usual = np.quantile(rows[good], USUAL_SHARE, axis=0, method="higher") if good.any() else np.zeros(rows.shape[1])
        self.forest, self.threshold = IsolationForest(np.maximum(rows, self.usual)), np.inf

    def score(self, stats: str = "") -> Column:
        forest, usual = self.forest, self.usual

        @F.arrow_udf("double")
        def anomaly(*columns: pa.Array) -> pa.Array:
            return pa.array(forest.scores(np.maximum(features([c.to_numpy(zero_copy_only=False) for c in columns]), usual)))

        return anomaly(*(F.col(f"{stats}{name}") for name in STATISTICS))


def threshold(score: np.ndarray, good: np.ndarray, poor: np.ndarray) -> float:
    """The score above which texts are rejected, from the number of good and poor
    labelled ones per thousandth of a score, highest first.

    It rejects as many poor texts as it can, less ``GOOD_WORTH`` for each good one.
    Of the good ones at most ``MAX_CLEAN_LOSS`` may go; where that is less than one
    text, one may, so that a single odd text among few labels doesn't decide alone.
    """
    lost = np.cumsum(good)
    gain = np.where(lost <= max(1, MAX_CLEAN_LOSS * good.sum()), np.cumsum(poor) - GOOD_WORTH * lost, 0)
    return (float(score[gain.argmax()]) - 1) / 1000 if gain.max(initial=0) > 0 else np.inf


def fit(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Fit on ``measured`` (id and statistics) and ``labels`` (1: good, 0: poor).

    The trees see at most ``FIT_ROWS`` labelled documents, chosen by the hash of
    their id. The threshold then follows from all labelled documents (see
    ``threshold``). Without labelled documents nothing is rejected.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_good"))
    rows = measured.where(~base_failed()).join(known, id_col)
    sample = rows.orderBy(F.xxhash64(id_col), id_col).limit(FIT_ROWS).select("_good", *STATISTICS).toPandas()
    model = QualityModel(features([sample[c].to_numpy() for c in STATISTICS]), sample["_good"].to_numpy() > 0)
    # At most a thousand scores, whatever the number of documents.
    counts = (
        rows.select("_good", F.ceil(model.score() * 1000).alias("score")).groupBy("score").agg(
            F.count_if(F.col("_good") > 0).alias("good"), F.count_if(F.col("_good") <= 0).alias("poor")
        )
    ).toPandas().sort_values("score", ascending=False)
    model.threshold = threshold(*(counts[c].to_numpy() for c in ("score", "good", "poor")))
    return model


def verdict(model: QualityModel, stats: str = "") -> Column:
    """Whether a text is kept, from its statistics."""
    return ~base_failed(stats) & (model.score(stats) <= F.lit(float(model.threshold)))


def judge(rows: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``base_failed``, ``anomaly`` and ``kept`` to rows of statistics."""
    return rows.withColumns({"base_failed": base_failed(), "anomaly": model.score()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= F.lit(float(model.threshold)))
    )
