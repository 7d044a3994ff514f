"""Fingerprints, links and groups of near copies against plain versions, on texts and fingerprints made up here."""

import random
import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from welltally.llm import simhash


def plain_fingerprint(text, n=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=4):
    """For each fingerprint the smallest position reachable over links, by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(["Ab", "É", "c", "\x85", "\U0001f600", " ", "\n", "\t "]), max_size=40).map("".join))
def test_fingerprints_equal_plain_ones(text):
    assert int(simhash.text_fingerprint(text, 4)) == plain_fingerprint(text)


def test_pivot_distances_lose_no_link():
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(rng.choice([0, 3, 10])):  # chains of near fingerprints
            for b in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                p ^= 1 << b
            prints.add(p)
    prints = sorted(prints)
    pivots = np.random.default_rng(0).integers(0, 1 << 64, 16, np.uint64, endpoint=False)
    to = simhash.bucket_links(np.array(prints, np.uint64), pivots, 4, rows=7)
    assert to.tolist() == [prints[g] for g in plain_groups(prints)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "ONE"]
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([3, 60, 400]))
        texts.append(" ".join(text))
        for _ in range(rng.choice([0, 1, 4])):
            text = [*text]
            text[rng.randrange(len(text))] = "new"
            texts.append(" ".join(text))
    rows = [(10 * i, t) for i, t in enumerate(texts)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [plain_fingerprint(t) for t in texts]
    want = {(10 * i, p, 10 * g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints), strict=True))}
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got} == want and len(got) == len(rows)
