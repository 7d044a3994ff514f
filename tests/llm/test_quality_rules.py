"""Rule statistics against plain counts, and thresholds from few labels; all texts are made up here."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from welltally.llm import quality_rules


def plain_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, one after the other."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(repeated),
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", "\U0001f600", "\x1c", "\xa0|", " ", "  ", "\n", "\r\n", "\x0b", "\x85"]), max_size=120).map("".join))
def test_counts_equal_plain_ones(text):
    assert quality_rules.text_statistics(text)[:5] == plain_counts(text)


def test_counts_of_a_long_text():
    random.seed(1)
    text = " ".join(random.choice("abc") for _ in range(2000)) + "\n" + "x" * 2_000_000
    assert quality_rules.text_statistics(text)[:5] == plain_counts(text)


def test_threshold_weighs_good_texts_against_poor_ones():
    above = lambda good, poor: quality_rules.threshold(np.arange(900, 900 - len(good), -1), np.array(good), np.array(poor))
    assert above([0, 0, 300], [5, 5, 1]) == 0.898  # stops before the good ones
    assert above([1, 0, 300], [0, 28, 0]) == 0.898  # one odd good text among few labels
    assert above([1, 0, 300], [0, 8, 0]) == np.inf  # not worth a good text
    assert above([0, 2, 300], [1, 90, 0]) == 0.899  # two of 302 are too many
    assert above([0, 2, 2998], [1, 90, 0]) == 0.898
    assert above([], []) == above([9], [0]) == np.inf


def test_few_labels_are_enough(spark):
    random.seed(2)
    words = [f"word{i}" for i in range(500)]
    good = [" ".join(random.choices(words, k=80)) + random.choice(["", ".", " #1"]) for _ in range(90)]
    poor = [" ".join(w + random.choice(["", " $$$", " !!!", " |"]) for w in random.choices(words, k=60)) for _ in range(20)]
    rows = [*enumerate(good + poor), (900, None), (901, ""), (3, good[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("other"))
    stats = table.select("doc_id", quality_rules.statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(0, 110, 2)], "doc_id long, quality int")
    kept = quality_rules.judge(stats, quality_rules.fit(stats, labels)).where("kept").groupBy("doc_id").count().collect()
    found = {r.doc_id: r["count"] for r in kept}
    assert found.get(3) == 2 and len(found.keys() & range(90)) >= 88 and len(found.keys() & range(90, 110)) <= 2
    assert not found.keys() & {900, 901}
    none = stats.where("false")
    assert quality_rules.judge(none, quality_rules.fit(none, labels)).count() == 0
