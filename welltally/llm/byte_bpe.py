"""Byte-level BPE: encode whole texts to token ids, and decode ids to bytes.

A long text is cut into overlapping chunks that are encoded in parallel. A
chunk that starts in the middle of a word splits its first words differently
from its neighbour, but the two agree again from the first place where white
space follows another character: no match of the split pattern crosses it.
Each chunk therefore keeps what lies between two such seams, and the kept
pieces together hold exactly the text's own pre-tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# Pre-token pattern that belongs to the vocabulary's rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEAM = re.compile(r"(?<=\S)(?=[ \t\n\r])")
CHUNK_CHARS = 1 << 16


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary's rank file: one base64 token and its rank per line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return f.read()


def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=pattern,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def overlapping_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[tuple[int, str]]:
    """(number, chunk): each chunk starts ``chunk_chars`` after the one before
    and runs on into the next one up to the first seam there.

    A chunk without a seam of its own (a word longer than a chunk) is left out:
    the chunk before it covers it to the end.
    """
    seam = -1
    for number, start in enumerate(range(0, len(text), chunk_chars)):
        seam = max(seam, start) if number == 0 or seam > start else next_seam(text, start + 1)
        if number and seam > start + chunk_chars:
            continue
        seam = next_seam(text, start + chunk_chars + 1)
        yield number, text[start:seam]


def next_seam(text: str, at: int) -> int:
    found = SEAM.search(text, at)
    return found.start() if found else len(text)


def own_piece(number: int, chunk: str) -> str:
    """What is left of a chunk once its words agree with those of the chunk before."""
    return chunk[next_seam(chunk, 1) :] if number else chunk


def slices(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows in short arrays, so that results never hold a whole batch."""
    for batch in batches:
        for a in range(0, max(len(batch), 1), rows):
            yield batch.slice(a, rows)


def _encode(codec, texts: list[str]) -> pa.Array:
    ids = [codec.encode_to_numpy(t, disallowed_special=()) for t in texts]
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) for x in ids], out=offsets[1:])
    flat = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def encode_text(ranks, text: Column) -> Column:
    """Token ids (array<int>) of a text column; ``ranks`` is a broadcast rank file."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = encoding(ranks.value)
        for texts in slices(batches):
            yield _encode(codec, texts.to_pylist())

    return encode(F.coalesce(text, F.lit("")))


def encode_chunk(ranks, number: Column, chunk: Column) -> Column:
    """Token ids of each overlapping chunk's own piece."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = encoding(ranks.value)
        for numbers, chunks in batches:
            yield _encode(codec, list(map(own_piece, numbers.to_pylist(), chunks.to_pylist())))

    return encode(number, chunk)


def decode_tokens(ranks, ids: Column) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = encoding(ranks.value)
        for lists in slices(batches):
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
            yield pa.array(
                [codec.decode_bytes(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()
            )

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """(id, token_ids) of every row of ``docs``.

    Texts of one chunk have no seams and are encoded where they are read. The
    pieces of longer texts are spread over the cluster and put together again
    by their number. A null text counts as empty; a repeated row is returned
    as often as it occurs; other columns are ignored.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    is_long = F.octet_length("_text") > chunk_chars
    short = rows.where(~is_long).select("_id", encode_text(ranks, F.col("_text")).alias("token_ids"))

    id_sql = rows.schema["_id"].dataType.simpleString()
    id_type = to_arrow_type(rows.schema["_id"].dataType)

    def cut(batches):
        for batch in batches:
            for row, mark, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                for number, chunk in overlapping_chunks(text.as_py(), chunk_chars):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.as_py()], id_type), pa.array([mark.as_py()]), pa.array([number]), pa.array([chunk])],
                        ["_id", "_mark", "_number", "_chunk"],
                    )

    cuts = rows.where(is_long).select("_id", F.xxhash64("_text").alias("_mark"), "_text").mapInArrow(
        cut, f"_id {id_sql}, _mark long, _number long, _chunk string"
    )
    encoded = cuts.repartition("_id", "_mark", "_number").select(
        "_id", "_mark", "_number", encode_chunk(ranks, F.col("_number"), F.col("_chunk")).alias("_ids")
    )
    joined = encoded.groupBy("_id", "_mark").agg(
        F.array_sort(F.collect_set(F.struct("_number", "_ids"))).alias("_parts"),
        F.count_if(F.col("_number") == 0).alias("_copies"),
    )
    whole = joined.select(
        "_id",
        F.flatten(F.col("_parts._ids")).alias("token_ids"),
        F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))),
    ).drop("col")
    return short.unionByName(whole).withColumnRenamed("_id", id_col)


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Adds ``decoded`` (binary) to rows that have ``token_ids``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return encoded.withColumn("decoded", decode_tokens(ranks, F.col("token_ids")))
