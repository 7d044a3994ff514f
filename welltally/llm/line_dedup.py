"""Removes passages (runs of lines) that occurred earlier in the corpus.

Winnowing over line hashes, in words instead of fixed numbers of lines:

1. A gram is the shortest run of lines from a given line on that holds at least
   ``noise_words`` words; its hash covers its lines. Shorter repeats are noise.
2. A window is the shortest run from a line on with ``passage_words`` words. Of
   the grams inside it, the one with the smallest hash is a fingerprint. Any
   repeated passage of ``passage_words`` words contains a whole window, so both
   of its copies are sure to select the same gram.
3. Every fingerprint that occurs more than once is joined with its first
   occurrence (smallest document id, then line), and the match is extended line
   by line both ways. The later run is deleted.

Each deleted line equals an earlier one, so one copy of every line stays.
Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltally.session import materialize

NOISE_WORDS = 25
PASSAGE_WORDS = 50


def fingerprints(
    docs: DataFrame, id_col: str, text_col: str, noise_words: int = NOISE_WORDS, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """The selected grams: document (``doc``, ``mark``), first word ``at``,
    ``gram``, and the lines (``pos``, ``h``) ``before`` and ``after``, the
    gram's first line included in the latter."""
    line = F.btrim("raw", F.lit(" \t\r"))
    rows = (
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("mark"), F.posexplode(F.split(text_col, "\n", -1)))
        .withColumnRenamed("col", "raw")
        .select("doc", "mark", "pos", line.alias("line"))
        .where("line <> ''")
        .select(
            "doc",
            "mark",
            "pos",
            F.xxhash64("line").alias("h"),
            (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("n"),
        )
        .repartition("doc", "mark")
        .dropDuplicates(["doc", "mark", "pos"])
    )
    document = Window.partitionBy("doc", "mark")
    earlier = document.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    by_word = document.orderBy("at")
    reach = by_word.rangeBetween
    lines = F.collect_list(F.struct("pos", "h"))
    return (
        rows.withColumn("at", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumns(
            {
                "gram": F.xxhash64(F.collect_list("h").over(reach(0, noise_words - 1))),
                "gram_end": F.col("at") + F.sum("n").over(reach(0, noise_words - 1)),
                "window_end": F.col("at") + F.sum("n").over(reach(0, passage_words - 1)),
                "onward": lines.over(reach(0, 2 * passage_words - 1)),
                "before": lines.over(reach(-2 * passage_words, -1)),
            }
        )
        .withColumns(
            {
                "grams": F.collect_list(F.struct("gram", "at", "gram_end")).over(reach(0, passage_words - 1)),
                "next": F.lead("onward").over(by_word),
            }
        )
        # A gram that its document's end cuts short runs on past the window in another copy: only whole ones count.
        .withColumn("inside", F.filter("grams", lambda g: (g.gram_end <= F.col("window_end")) & (g.gram_end - g["at"] >= noise_words)))
        .withColumn("selected", F.when(F.expr(f"window_end - at >= {passage_words}"), F.array_min("inside")["at"]))
        .withColumn("chosen", F.array_contains(F.collect_set("selected").over(reach(1 - passage_words, 0)), F.col("at")))
        .where("chosen")
        .withColumn("own", F.array(F.struct("pos", "h")))
        .select("doc", "mark", "gram", "at", "before", F.concat("own", F.coalesce("next", F.slice("own", 1, 0))).alias("after"))
    )


def _agreeing(a: Column, b: Column) -> Column:
    """Number of leading lines that two arrays of (pos, h) share."""
    unequal = F.transform(F.arrays_zip(a.alias("x"), b.alias("y")), lambda p: ~p["x"]["h"].eqNullSafe(p["y"]["h"]))
    return F.coalesce(F.nullif(F.array_position(unequal, True), F.lit(0)) - 1, F.size(unequal)).cast("int")


def repeated_runs(prints: DataFrame) -> DataFrame:
    """(doc, mark, first_line, last_line) of every run that matches an earlier one."""
    place = F.struct("doc", "at", "mark")
    twice = prints.groupBy("gram").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    found = prints.join(twice.select("gram", "first"), "gram").withColumn("is_first", place.eqNullSafe(F.col("first")))
    origin = found.where("is_first").select("gram", F.reverse("before").alias("before1"), F.col("after").alias("after1"))
    return (
        found.where("not is_first")
        .withColumn("before", F.reverse("before"))
        .join(origin, "gram")
        .withColumns({"n_before": _agreeing(F.col("before"), F.col("before1")), "n_after": _agreeing(F.col("after"), F.col("after1"))})
        .select(
            "doc",
            "mark",
            F.when(F.col("n_before") > 0, F.try_element_at("before", "n_before")["pos"])
            .otherwise(F.col("after")[0]["pos"])
            .alias("first_line"),
            F.element_at("after", F.col("n_after"))["pos"].alias("last_line"),
        )
    )


def delete_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    noise_words: int = NOISE_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """``docs`` with later repeated passages cut from the text, and
    ``n_deleted_lines`` (int) added.

    Lines are compared without leading and trailing blanks; words are counted
    by the spaces between them. Every row is returned. Null and empty texts
    stay as they are. Rows with equal id and text are one document: both get
    the same result. Rows without an id come first in the order of documents.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, noise_words, passage_words), "line-fingerprints")
    deleted = (
        repeated_runs(prints)
        .groupBy(F.col("doc").alias("_doc"), F.col("mark").alias("_mark"))
        .agg(F.collect_set(F.struct("first_line", "last_line")).alias("_runs"))
        .withColumn("_gone", F.array_distinct(F.flatten(F.transform("_runs", lambda r: F.sequence(r.first_line, r.last_line)))))
        .drop("_runs")
    )
    joined = docs.join(
        deleted, F.col(id_col).eqNullSafe(F.col("_doc")) & (F.xxhash64(text_col) == F.col("_mark")), "left"
    )

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # The one-element array names the lines, so that a text is split only once.
    kept = F.transform(F.array(F.split(text_col, "\n", -1)), without)[0]
    return joined.withColumns(
        {
            text_col: F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(kept),
            "n_deleted_lines": F.coalesce(F.size("_gone"), F.lit(0)),
        }
    ).drop("_doc", "_mark", "_gone")
