"""Removes every byte that lies in a long string (200 bytes) which also starts
elsewhere in the corpus.

Whether a string repeats shows in a sorted list of suffixes: a repeated one
shares its first 200 bytes with a neighbour. Sorting a suffix for every byte of
the corpus would multiply it by 200, so only suffixes that can settle something
are sorted, by a distributed merge sort (:mod:`suffix_runs`):

1. Every window of 200 bytes selects the gram of 64 bytes in it with the smallest
   hash, so equal windows select equal grams at the same place. Neighbouring
   windows mostly share their gram; together they are its context. Grams that
   occur once are done with: their windows are unique.
2. Contexts that are equal from end to end are counted, not sorted. What is left
   are grams with several different contexts, at the edges of repeated passages.
3. Of such a context, suffixes are taken where the set of contexts that agree
   with it to the left changes: one further right would have the same
   neighbours and a shorter match. Grams with very many contexts skip this step
   and give a suffix for every window.
4. Each task sorts its suffixes and front-codes them. Runs are exchanged by ranges
   of strings and merged, which yields the common prefixes of neighbours.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.llm.suffix_runs import common_prefix, front_code, merge_runs
from welltally.session import materialize

LENGTH = 200
GRAM = 64
SEGMENT = 1 << 20
# Contexts of one gram that a single task compares; beyond, all suffixes are sorted.
MANY_CONTEXTS = 512
RUN_STRINGS = 1 << 17
PART_BYTES = 16 << 20

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


class Contexts:
    """Finds the selected grams of a text and the windows that share each."""

    def __init__(self, length: int = LENGTH, gram: int = GRAM):
        self.length, self.gram = length, gram
        self.power, self.inverse = _powers(BASE, SEGMENT + length + 1), _powers(pow(BASE, -1, 1 << 64), SEGMENT + length + 1)
        self.code = np.random.default_rng(0).integers(0, 1 << 63, 256, dtype=np.uint64)

    def of_text(self, data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays (gram, context, start, back, n): hashes, first window, how far
        the gram lies behind it, and number of windows."""
        data = np.frombuffer(data, np.uint8)
        for start in range(0, max(len(data) - self.length + 1, 0), SEGMENT):
            gram, context, first, back, n = self._segment(data[start : start + SEGMENT + self.length - 1])
            yield gram, context, first + start, back, n

    def _segment(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        size, length, gram = len(data), self.length, self.gram
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.code[data] * self.power[:size], out=sums[1:])
        grams = (sums[gram:] - sums[:-gram]) * self.inverse[: size - gram + 1]
        grams = (grams ^ grams >> np.uint64(29)) * MIX[0]
        # Smallest gram of each window, the leftmost of equal ones: places break ties.
        places = np.uint64((1 << 21) - 1)
        least, width, span = grams & ~places | np.arange(len(grams), dtype=np.uint64), 1, length - gram + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        n_windows = size - length + 1
        least = np.minimum(least[:n_windows], least[span - width : span - width + n_windows])
        at = (least & places).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        n, at = np.diff(first, append=n_windows), at[first]
        shape = ((at - first) * 1024 + n).astype(np.uint64)
        context = (sums[first + n + length - 1] - sums[first]) * self.inverse[first]
        context = ((context ^ context >> np.uint64(31)) + shape) * MIX[1]
        return grams[at].view(np.int64), context.view(np.int64), first, at - first, n


def branching_starts(lefts: list[bytes]) -> list[set[int]]:
    """For each text before the gram, at what distances from the gram the set of
    other texts that agree with it changes; the text's own length is one."""
    order = sorted(range(len(lefts)), key=lambda i: lefts[i][::-1])
    turned = [lefts[i][::-1] for i in order]
    shared = list(map(common_prefix, turned, turned[1:]))
    starts = [{len(t)} for t in turned]
    for places, sides in ((range(1, len(turned)), shared), (range(len(turned) - 2, -1, -1), shared)):
        step, lower = places.step, []  # shared lengths with the texts passed, each below the ones after
        for i in places:
            n = sides[i - 1] if step > 0 else sides[i]
            while lower and lower[-1] >= n:
                lower.pop()
            lower.append(n)
            starts[i].update(lower)
    return [starts[i] for i in np.argsort(order)]


def _suffixes(group: dict, many: int) -> Iterator[tuple[bytes, int, int, int]]:
    """(string, gram, context, first window) of the suffixes to sort."""
    contexts = group["contexts"]
    if group["rivals"] > many:
        starts = [range(c["back"] - c["n"] + 1, c["back"] + 1) for c in contexts]
    else:
        starts = branching_starts([c["data"][: c["back"]] for c in contexts])
    for c, distances in zip(contexts, starts, strict=True):
        for distance in distances:
            first = c["back"] - distance
            if first < c["n"]:
                yield c["data"][first:], group["gram"], c["context"], first


RUN_SCHEMA = (
    "part int, shared binary, lengths binary, rests binary, ids binary, "
    "found array<struct<gram:long,context:long,first:int,stop:int>>"
)
FOUND = "gram long, context long, first int, stop int"
ID = np.dtype([("gram", "<i8"), ("context", "<i8"), ("first", "<i4"), ("open", "?")])


def joined_windows(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same windows with touching and overlapping stretches joined."""
    out: list[tuple[int, int]] = []
    for first, stop in sorted(windows):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((first, stop))
    return out


def _write_runs(strings: list[tuple], splitters: list[bytes], length: int) -> pa.RecordBatch:
    """Sort suffixes and cut them into front-coded runs, one for each range.

    Of equal strings one goes into the run, as a neighbour for others; that all
    of them repeat is known here already.
    """
    strings.sort()
    parts: dict[int, tuple[list, list]] = {}
    repeats: dict[tuple[int, int], list[tuple[int, int]]] = {}
    at = 0
    while at < len(strings):
        text, end = strings[at][0], at + 1
        while end < len(strings) and strings[end][0] == text:
            end += 1
        if end - at > 1:
            for _, gram, context, first in strings[at:end]:
                repeats.setdefault((gram, context), []).append((first, first + len(text) - length + 1))
        texts, ids = parts.setdefault(bisect_right(splitters, text[:length]), ([], []))
        texts.append(text)
        ids.append((*strings[at][1:], end - at == 1))
        at = end
    rows = [{"part": p, **front_code(texts), "ids": np.array(ids, ID).tobytes(), "found": []} for p, (texts, ids) in parts.items()]
    found = [
        {"gram": gram, "context": context, "first": first, "stop": stop}
        for (gram, context), windows in repeats.items()
        for first, stop in joined_windows(windows)
    ]
    rows.append({"part": None, "shared": None, "lengths": None, "rests": None, "ids": None, "found": found})
    return pa.RecordBatch.from_pylist(rows, _RUN_ARROW)


_FOUND_ARROW = pa.struct([("gram", pa.int64()), ("context", pa.int64()), ("first", pa.int32()), ("stop", pa.int32())])
_RUN_ARROW = pa.schema(
    [("part", pa.int32()), *((c, pa.binary()) for c in ("shared", "lengths", "rests", "ids")), ("found", pa.list_(_FOUND_ARROW))]
)


def merged_matches(runs: pa.Table, length: int = LENGTH) -> pa.Table:
    """Windows that repeat, from all runs of one range of strings."""
    columns = runs.to_pylist()
    ids = [iter(np.frombuffer(r["ids"], ID).tolist()) for r in columns]
    found, before, before_shared = [], None, 0

    def close(shared: int) -> None:
        """The suffix before is done once its other neighbour is known."""
        longest = max(before_shared, shared)
        if before and before[3] and longest >= length:
            found.append({"gram": before[0], "context": before[1], "first": before[2], "stop": before[2] + longest - length + 1})

    for run, shared in merge_runs(columns):
        close(shared)
        before, before_shared = next(ids[run]), shared
    close(0)
    return pa.Table.from_pylist(found, pa.schema(list(_FOUND_ARROW)))


def repeated_windows(groups: DataFrame, n_bytes: int, length: int = LENGTH, many: int = MANY_CONTEXTS) -> DataFrame:
    """(gram, context, first, stop): windows of a context that also start
    elsewhere. ``groups`` has gram, rivals (contexts of the gram) and contexts."""
    spark = groups.sparkSession
    n_parts = max(1, n_bytes // PART_BYTES)
    splitters: list[bytes] = []
    if n_parts > 1:  # a few strings for each range
        sample = groups.select(F.expr("contexts[0]").alias("c")).select(F.expr("substring(c.data, c.back % 50 + 1, 200)").alias("s"))
        rows = sample.orderBy(F.xxhash64("s")).limit(min(20 * n_parts, 100_000)).collect()
        strings = sorted(bytes(r.s)[:length] for r in rows)
        splitters = sorted({strings[len(strings) * i // n_parts] for i in range(1, n_parts)})

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings: list[tuple] = []
        for batch in batches:
            for at in range(batch.num_rows):
                strings += _suffixes(batch.slice(at, 1).to_pylist()[0], many)
                if len(strings) >= RUN_STRINGS:
                    yield _write_runs(strings, splitters, length)
                    strings = []
        if strings:
            yield _write_runs(strings, splitters, length)

    runs = materialize(groups.mapInArrow(sort, RUN_SCHEMA), "suffix-runs")
    known = runs.select(F.explode("found").alias("f")).select("f.*")
    sorted_runs = runs.where("part is not null").select("part", "shared", "lengths", "rests", "ids")
    return known.unionByName(sorted_runs.groupBy("part").applyInArrow(lambda t: merged_matches(t, length), FOUND))


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["_id"].eqNullSafe(b["_id"]) & (a["_mark"] == b["_mark"])


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    gram: int = GRAM,
    many_contexts: int = MANY_CONTEXTS,
) -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) of every row: the bytes that are
    left of its text, and what was removed.

    All copies of a repeated string go, the first one too. Texts are compared
    as UTF-8 bytes, so a cut may split a character and ``kept`` is binary. A null
    text counts as empty. Repeated rows are documents of their own, so their long
    texts repeat each other. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_data"))
    rows = rows.withColumn("_mark", F.xxhash64("_data"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Contexts(length, gram)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [(i, *arrays) for i, data in enumerate(part.column(2)) for arrays in finder.of_text(data.as_buffer())]
                if found:
                    owner = pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]))
                    arrays = [np.concatenate([f[i] for f in found]) for i in range(1, 6)]
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(owner), part.column(1).take(owner), *(pa.array(a).cast(t) for a, t in zip(arrays, types, strict=True))],
                        ["_id", "_mark", "gram", "context", "at", "back", "n"],
                    )

    id_type = rows.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, _mark long, gram long, context long, at long, back int, n int"
    selected = materialize(rows.select("_id", "_mark", "_data").mapInArrow(select, schema), "selected-grams")
    # Written before it is joined: Spark can then split the rows of a frequent gram over tasks.
    repeated = materialize(selected.groupBy("gram").count().where("count > 1").select("gram"), "grams")
    selected = materialize(selected.join(repeated, "gram"), "repeated-grams")

    place = F.struct("_id", "_mark", "at", "back", "n")
    contexts = selected.groupBy("gram", "context").agg(F.count("*").alias("copies"), F.min(place).alias("p"))
    contexts = materialize(contexts.select("gram", "context", "copies", "p.*"), "contexts")
    rivals = contexts.groupBy("gram").agg(F.count("*").alias("rivals")).where("rivals > 1")
    unsettled = (
        contexts.join(rivals, "gram")
        .groupBy("_id", "_mark")
        .agg(F.collect_list(F.struct("gram", "context", "at", "back", "n", "rivals")).alias("cuts"))
    )
    cut = rows.join(unsettled, _same(rows, unsettled)).select("_data", F.explode("cuts").alias("c"))
    data = F.expr(f"substring(_data, cast(c.at as int) + 1, c.n + {length - 1})")
    cut = materialize(cut.select("c.gram", "c.rivals", "c.context", "c.back", "c.n", data.alias("data")).distinct(), "context-texts")

    one = F.struct("context", "back", "n", "data")
    few = cut.where(F.col("rivals") <= many_contexts).groupBy("gram", "rivals").agg(F.collect_list(one).alias("contexts"))
    many = cut.where(F.col("rivals") > many_contexts).select("gram", "rivals", F.array(one).alias("contexts"))
    n_bytes = cut.agg(F.sum(F.length("data") * F.when(F.col("rivals") > many_contexts, 50).otherwise(3))).first()[0] or 0
    matches = repeated_windows(few.unionByName(many), n_bytes, length, many_contexts)

    whole = contexts.where("copies > 1").select("gram", "context", F.lit(0).alias("first"), F.col("n").alias("stop"))
    windows = whole.unionByName(matches).groupBy("gram", "context").agg(F.collect_set(F.struct("first", "stop")).alias("w"))
    windows = materialize(windows, "repeated-windows")
    spans = (
        selected.join(windows, ["gram", "context"])
        .select("_id", "_mark", F.transform("w", lambda w: F.struct((F.col("at") + w.first).alias("a"), (F.col("at") + w.stop + length - 1).alias("b"))).alias("s"))
        .groupBy("_id", "_mark")
        .agg(F.flatten(F.collect_list("s")).alias("spans"))
    )
    joined = rows.join(spans, _same(rows, spans), "left").select(rows["_id"], "_data", "spans.a", "spans.b")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, max(batch.num_rows, 1), 256):
                part, out = batch.slice(at, 256), []
                for text, a, b in zip(*(part.column(i) for i in (1, 2, 3)), strict=True):
                    text = text.as_py()
                    out.append((text, 0, 0) if not a.is_valid else without_spans(text, *(x.values.to_numpy() for x in (a, b))))
                kept, removed, n_spans = zip(*out, strict=True) if out else ((), (), ())
                lengths = [len(k) + r for k, r in zip(kept, removed, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (lengths, removed, n_spans))],
                    [id_col, "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return joined.mapInArrow(cut_out, f"`{id_col}` {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")


def without_spans(text: bytes, first: np.ndarray, stop: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and in how many runs they lay."""
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, stop, -1)
    gone = np.cumsum(depth[:-1]) > 0
    n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), n_spans
