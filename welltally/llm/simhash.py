"""SimHash near-duplicate groups, with pivot distance tables.

Documents whose 64-bit fingerprints differ in a few bits are linked, and
linked documents form groups. Only distinct fingerprints are compared:

1. Two fingerprints within ``max_bits`` of each other agree on at least one of
   ``max_bits + 1`` blocks of bits, so only those that share a block meet. A
   block value held by very many fingerprints is split again by blocks of the
   remaining bits, up to ``MAX_SPLITS`` times. No pair is lost by that.
2. In a bucket, each fingerprint's Hamming distances to many reference
   fingerprints are tabulated. By the triangle inequality a pair whose tables
   differ by more than ``max_bits`` in any column cannot be close; it is
   discarded. The few pairs left are verified on the fingerprints themselves.
3. A bucket reports one link per fingerprint (to the smallest one it is
   connected with there), never all pairs, so large groups of near copies stay
   linear. Links are then merged into groups across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.llm.components import connected_components
from welltally.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
BUCKET_ROWS = 512
MAX_SPLITS = 3
N_PIVOTS = 16
SEED = 42


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 if it has no words."""
    import xxhash

    words = text.encode("utf-8").lower().split()  # A-Z and ASCII white space only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(0, len(words) - shingle_words)] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        pairs = zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)], strict=True)
        hashes = np.array([digest(view[a:b], SEED) for a, b in pairs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(starts)).tolist())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit integers. A null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints(F.coalesce(text, F.lit("")))


def blocks(mask: int, n: int) -> list[int]:
    """``mask``'s bits cut into ``n`` masks of about equal size."""
    bits = [b for b in range(64) if mask >> b & 1]
    return [sum(1 << b for b in part.tolist()) for part in np.array_split(bits, n) if len(part)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def buckets(prints: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> Iterator[DataFrame]:
    """Tables of (bucket, prints) in which any two fingerprints of ``prints``
    (column ``fp``) within ``max_bits`` of each other share a bucket."""
    full = (1 << 64) - 1
    # A bucket is named by the bits fixed so far and their values.
    level = prints.select("fp", F.lit(0).cast("long").alias("fixed"))
    masks = [0]
    for splits in range(MAX_SPLITS):
        if not masks:
            return
        split = {fixed: [fixed | b for b in blocks(full & ~fixed, max_bits + 1)] for fixed in masks}
        choices = F.create_map(
            *(x for fixed, to in split.items() for x in (F.lit(_signed(fixed)), F.array(*map(F.lit, map(_signed, to)))))
        )
        level = level.select("fp", F.explode(choices[F.col("fixed")]).alias("fixed"))
        level = level.select("fp", "fixed", F.col("fp").bitwiseAND(F.col("fixed")).alias("value"))
        key = ["fixed", "value"]
        sizes = level.groupBy(*key).count()
        if splits == MAX_SPLITS - 1:
            yield level.groupBy(*key).agg(F.collect_set("fp").alias("prints")).where(F.size("prints") > 1)
            return
        large = materialize(sizes.where(F.col("count") > bucket_rows).select(*key), "simhash-large")
        small = level.join(large, key, "left_anti") if not large.isEmpty() else level
        yield small.groupBy(*key).agg(F.collect_set("fp").alias("prints")).where(F.size("prints") > 1)
        masks = [r.fixed & full for r in large.select("fixed").distinct().collect()]  # a few block masks
        level = level.join(large, key, "left_semi").select("fp", "fixed")


def bucket_links(prints: np.ndarray, pivots: np.ndarray, max_bits: int, rows: int = 256) -> np.ndarray:
    """For each fingerprint of a sorted bucket the smallest one it is connected
    with. Some rows at a time are compared, so memory grows with the bucket only."""
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    label = np.arange(len(prints))
    for start in range(0, len(prints), rows):
        close = np.ones((min(rows, len(prints) - start), len(prints) - start), bool)
        for column in table.T:
            close &= np.abs(column[start : start + rows, None] - column[start:]) <= max_bits
        a, b = (x + start for x in np.nonzero(np.triu(close, 1)))
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        for x, y in set(zip(label[a[near]].tolist(), label[b[near]].tolist(), strict=True)):
            low, high = sorted((label[x], label[y]))
            if low != high:
                label[label == high] = low
    return prints[label]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect every two fingerprints within ``max_bits``."""
    pivots = np.random.default_rng(SEED).integers(0, 1 << 64, N_PIVOTS, np.uint64, endpoint=False)

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def links(lists: pa.Array) -> pa.Array:
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        out, counts = [], []
        for x, y in zip(ends, ends[1:], strict=False):
            prints = np.sort(flat[x:y])
            to = bucket_links(prints, pivots, max_bits)
            linked = to != prints
            out.append((prints[linked], to[linked]))
            counts.append(int(linked.sum()))
        a, b = (np.concatenate([p[i] for p in out] or [np.empty(0, np.uint64)]).view(np.int64) for i in (0, 1))
        offsets = pa.array(np.cumsum([0, *counts]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]))

    found = None
    for table in buckets(prints, max_bits):
        part = materialize(table.select(F.explode(links("prints")).alias("l")).select("l.*").distinct(), "simhash-links")
        found = part if found is None else found.unionByName(part)
    return found


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (long), ``component_id``,
    the smallest id linked to it directly or through others, and ``component``,
    a number that tells groups apart even if ids are repeated or null.

    Texts without words have fingerprint 0 and are linked like any other. A
    null text counts as empty; a null id forms no smallest id unless its group
    has no other. Repeated rows are returned as often as they occur.
    """
    rows = materialize(
        docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints"
    )
    prints = materialize(
        rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("first_id")), "distinct-fingerprints"
    )
    groups = connected_components(fingerprint_links(prints.select("fp"), max_bits))
    members = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select(F.col("fp").alias("fingerprint"), "component_id", "component")
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id", "component")
