"""Token-id files for training: one flat id array per file, documents found by
an Elias-Fano coded table of their boundaries.

Layout of a file::

    ids          every id of every document, end id included (2 or 4 bytes each)
    documents    Elias-Fano: document ids, less the smallest one
    boundaries   Elias-Fano: first id of each document, and the end of the last
    footer       lengths of both tables, id width, smallest document id,
                 number of leading documents without an id, magic

Files are written in ascending document order: the table is range-partitioned
by document id, and each task writes its own files.
"""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm import elias_fano, files
from welltally.llm.word_cache import WordCache, of_worker
from welltally.session import materialize

FOOTER = "<QQBqQ4s"
MAGIC = b"WTID"
IDS_PER_FILE = 1 << 28


def read_tokenizer(path: str | None = None) -> bytes:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as f:
        return f.read()


def word_cache(definition: bytes) -> WordCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(definition.decode("utf-8"))
    t.encode_special_tokens = True  # their strings in a text are ordinary text
    return WordCache(
        lambda texts: [x.ids for x in t.encode_batch_fast(texts, add_special_tokens=False)],
        "<u2" if t.get_vocab_size() <= 1 << 16 else "<u4",
    )


class FileWriter:
    """One file: ids go out as they come; boundaries and document ids at the end."""

    def __init__(self, folder: str, width: int):
        self.path, self.out = files.create(folder, ".ids")
        self.width, self.docs, self.ends = width, [], [0]

    def add(self, doc: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.docs.append(doc)
        self.ends.append(self.ends[-1] + len(ids) // self.width)

    def close(self) -> dict:
        unnamed = sum(x is None for x in self.docs)
        named = np.array(self.docs[unnamed:], np.int64)
        base = int(named[0]) if len(named) else 0
        docs = elias_fano.encode(named.astype(np.uint64) - np.uint64(base % (1 << 64)))
        ends = elias_fano.encode(np.array(self.ends))
        self.out.write(docs + ends + struct.pack(FOOTER, len(docs), len(ends), self.width, base, unnamed, MAGIC))
        self.out.close()
        return {"path": self.path, "n_docs": len(self.docs), "n_ids": self.ends[-1]}


class TokenFile:
    """Reads a file; ``ids(i)`` are the ids of its i-th document."""

    def __init__(self, path: str):
        self.file = files.open_input(path)
        at = self.file.size() - struct.calcsize(FOOTER)
        docs, ends, self.width, base, unnamed, magic = struct.unpack(
            FOOTER, self.file.read_at(struct.calcsize(FOOTER), at)
        )
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        at -= ends
        self.boundaries = elias_fano.EliasFano(self.file.read_at(ends, at))
        named = elias_fano.EliasFano(self.file.read_at(docs, at - docs)).values() + np.uint64(base % (1 << 64))
        self.docs = [None] * unnamed + named.astype(np.int64).tolist()

    def ids(self, i: int) -> np.ndarray:
        start, end = self.boundaries[i], self.boundaries[i + 1]
        return self.read(start, end)

    def read(self, start: int, end: int) -> np.ndarray:
        data = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}")


def write_token_files(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    tokenizer_path: str | None = None,
    ids_per_file: int = IDS_PER_FILE,
) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending
    order of ``id_col``. Returns the manifest: path, n_docs, n_ids and
    ``first_id`` (ids in all files before), one row per file in order.

    A null text counts as empty. Rows without a document id come first;
    repeated rows are written as often as they occur.
    """
    spark = docs.sparkSession
    folder = files.new_folder(spark, "token-ids")
    shared = spark.sparkContext.broadcast({"definition": read_tokenizer(tokenizer_path)})

    def write(batches):
        from pyspark import TaskContext

        encoder, part = of_worker(shared, word_cache), TaskContext.get().partitionId()
        end, out, done = np.array([end_id], encoder.dtype).tobytes(), None, []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                out = out or FileWriter(folder, encoder.dtype.itemsize)
                out.add(doc, encoder.encode(text.as_py()) + end)
                if out.ends[-1] >= ids_per_file:
                    done.append(out.close())
                    out = None
        if out:
            done.append(out.close())
        if done:
            yield pa.RecordBatch.from_pylist([{"part": part, "number": i, **x} for i, x in enumerate(done)])

    order = [F.col("_id").asc_nulls_first(), F.xxhash64("_text")]
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), order[0])
        .sortWithinPartitions(*order)
    )
    # Written once: running the tasks again would write new files.
    written = materialize(
        ordered.mapInArrow(write, "part long, number long, path string, n_docs long, n_ids long"), "token-files"
    )
    rows, first = [], 0
    for r in written.orderBy("part", "number").collect():  # one row per file
        rows.append((r.path, r.n_docs, r.n_ids, first))
        first += r.n_ids
    return spark.createDataFrame(rows, "path string, n_docs long, n_ids long, first_id long")


def read_token_files(spark: SparkSession, manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document in the files: its id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` over its ids as 4-byte integers."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                ends = file.boundaries.values().astype(np.int64)
                for a in range(0, len(file.docs), 4096):
                    b = min(a + 4096, len(file.docs))
                    sums = [
                        zlib.crc32(file.read(int(x), int(y)).astype("<u4"))
                        for x, y in zip(ends[a:b], ends[a + 1 : b + 1], strict=True)
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.docs[a:b], pa.int64()),
                            pa.array(ends[a:b] + row["first_id"]),
                            pa.array(np.diff(ends[a : b + 1])),
                            pa.array(sums, pa.int64()),
                        ],
                        [id_col, "start", "n_tokens", "ids_crc32"],
                    )

    n = max(1, manifest.count())
    return manifest.repartition(n, "path").mapInArrow(
        read, f"{id_col} long, start long, n_tokens long, ids_crc32 long"
    )
