"""Operators on documents, against plain versions on small rows made up here."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from welltally.llm import byte_bpe, domain_mixing, line_dedup, quality_rules, simhash, site_quality, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, pos int, h int, n int"


def prose(seed: int, n: int) -> str:
    """n words that no other seed gives."""
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:6] for i in range(n))


ODD_TEXTS = [None, "", " \n\t\n ", "one", "naïve 中文 text\x1c!\x85 x", "it's  we'll\n\n\n  they're 12,5%", "a" * 5000, "<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD_TEXTS, prose(1, 60), prose(1, 60), f"{prose(2, 40)}\n{prose(1, 60)}\n{prose(3, 9)}", "\n".join(prose(i, 7) for i in range(900))]
    rows = [(i, t, "en", None if i % 3 else "a", None, "x", 1, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], rows[8]], SCHEMA)  # two rows occur twice


def test_bpe_equals_whole_text_encoding_whatever_the_chunks(docs):
    codec = byte_bpe.encoding(byte_bpe.read_ranks())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for chunk in (7, 1000, 1 << 16):
        out = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, chunk_chars=chunk)).collect()
        assert sorted(r.doc_id for r in out) == sorted(r.doc_id for r in docs.collect())
        for r in out:
            assert r.token_ids == codec.encode_ordinary(texts[r.doc_id])
            assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_token_files_hold_all_documents_in_order(spark, docs):
    manifest = token_files.write_token_files(docs, ids_per_file=3000)
    out = token_files.read_token_files(spark, manifest).orderBy("start").collect()
    cache = token_files.word_cache(token_files.read_tokenizer())
    whole = token_files.word_cache(token_files.read_tokenizer())
    whole.encode_each, start = cache.encode_each, 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in out] == sorted(r.doc_id for r in docs.collect())
    for r in out:
        assert (r.start, r.n_tokens) == (start, len(cache.encode_each([texts[r.doc_id]])[0]) + 1)
        start += r.n_tokens


def test_words_encoded_alone_give_the_ids_of_the_whole_text():
    cache = token_files.word_cache(token_files.read_tokenizer())
    random = np.random.default_rng(3)
    parts = ["a", "word", " ", "  ", "\n", "\t", ".", ",", "'s", "'ll", "3", "_", "-", "é", "e\u0301", "²", "½", "中", "।", "\u00a0"]
    texts = ["".join(random.choice(parts, 40)) for _ in range(2000)]
    wanted = cache.encode_each(texts)
    assert all(np.array(ids, cache.dtype).tobytes() == cache.encode(t) for t, ids in zip(texts, wanted, strict=True))


def test_simhash_groups(docs):
    out = simhash.near_duplicate_groups(docs).collect()
    assert len(out) == docs.count()
    group = {r.doc_id: r.component_id for r in out}
    assert group[8] == group[9] == 8 and group[0] == group[1] == group[2] == 0
    assert group[11] == 11


def test_simhash_splits_large_buckets_without_losing_links(spark):
    import numpy as np

    base = np.random.default_rng(1).integers(0, 1 << 63, 60)
    prints = np.unique(np.concatenate([base, *(base[:20] ^ (1 << i | 1 << j) for i in range(0, 40, 5) for j in range(1, 60, 7))]))
    table = spark.createDataFrame([(int(x),) for x in prints], "fp long")
    links = set()
    for bucket in simhash.buckets(table, bucket_rows=8):
        for r in bucket.collect():
            links |= {(a, b) for a in r.prints for b in r.prints if a < b and (a ^ b).bit_count() <= 4}
    assert links == {(a, b) for a in prints.tolist() for b in prints.tolist() if a < b and (a ^ b).bit_count() <= 4}


def test_later_passages_are_cut_and_the_rest_stays(docs):
    out = {r.doc_id: r for r in line_dedup.delete_repeated_passages(docs).collect()}
    assert out[8].text == prose(1, 60) and out[9].text == ""
    assert out[10].text == f"{prose(2, 40)}\n{prose(3, 9)}" and out[10].n_deleted_lines == 1
    assert [out[i].text for i in range(8)] == ODD_TEXTS and out[11].n_deleted_lines == 0


def test_passages_that_end_a_document_are_found_in_the_middle_of_another(spark):
    passages = ["\n".join(prose(1000 * i + k, 7) for k in range(8)) for i in range(1, 81)]
    ending = [(i, f"{prose(-i - 1, 30)}\n{p}") for i, p in enumerate(passages)]
    between = [(100 + i, f"{prose(-i - 200, 30)}\n{p}\n" + "\n".join(prose(-1000 * i - k - 500, 7) for k in range(9))) for i, p in enumerate(passages)]
    out = line_dedup.delete_repeated_passages(spark.createDataFrame([*ending, *between], "doc_id long, text string"))
    assert {r.doc_id: r.n_deleted_lines for r in out.collect()} == {i: 8 * (i >= 100) for i, _ in [*ending, *between]}


def test_quality_rules_reject_odd_statistics_only(spark):
    good = [(i, prose(i, 80)) for i in range(300)]
    poor = [(i, prose(i, 80).replace(" ", " ### ")) for i in range(300, 330)]
    repeated = [(900, " ".join(["a b c d e f g h"] * 9)), (901, None), (902, "too short")]
    table = spark.createDataFrame([*good, *poor, *repeated], "doc_id long, text string")
    stats = table.select("doc_id", quality_rules.statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(330) if i % 3], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(stats, quality_rules.fit(stats, labels)).where("kept").collect()}
    assert kept == set(range(300))
    unlabelled = quality_rules.judge(stats, quality_rules.fit(stats, labels.limit(0)))
    assert unlabelled.where("kept").count() == 330


def test_sparse_sites_are_drawn_to_the_corpus(spark):
    # Site a is good, b is poor, c has one document that looks half good.
    rows = [(i, prose(i, 50), "a") for i in range(60)] + [(i, prose(i, 50).replace(" ", " $$ "), "b") for i in range(60, 120)]
    table = spark.createDataFrame([*rows, (500, prose(500, 50), "c"), (501, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    out = {r.doc_id: r for r in site_quality.site_quality(table, labels, F.col("source"), F.lit("x")).collect()}
    assert len(out) == 122 and out[3].kept and not out[70].kept
    assert out[70].site_share < out[500].site_share < out[3].site_share


def test_mix_reaches_targets(spark):
    rows = [(i, prose(i, 30) + (" vile" if i % 2 else " mild")) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "b" if i % 2 else "a") for i in range(0, 300)], "doc_id long, domain string")
    out = domain_mixing.mix(table, labels, {"a": 0.8, "b": 0.2})
    assert out.count() == 401
    share = out.agg(F.sum(F.expr("tokens * rate * posteriors[0]")) / F.sum(F.expr("tokens * rate"))).first()[0]
    assert share == pytest.approx(0.8, abs=0.01)
    assert out.where("n_copies < 0 or rate < 0").count() == 0


def test_copies_keep_the_share_of_a_domain_with_low_rates(spark):
    rows = [(i, prose(i, 30) + (" vile" if i % 2 else " mild")) for i in range(4000)]
    labels = spark.createDataFrame([(i, "b" if i % 2 else "a") for i in range(600)], "doc_id long, domain string")
    out = domain_mixing.mix(spark.createDataFrame(rows, "doc_id long, text string"), labels, {"a": 0.97, "b": 0.03})
    share = out.agg(F.sum(F.expr("tokens * n_copies * (doc_id % 2)")) / F.sum(F.expr("tokens * n_copies"))).first()[0]
    assert share == pytest.approx(0.03, abs=0.01)


def test_rare_domains_reach_their_target(spark, caplog):
    rows = [(i, prose(i, 30) + (" mild" if i % 40 else " vile")) for i in range(4000)]
    labels = spark.createDataFrame([(i, "a" if i % 40 else "b") for i in range(2000)], "doc_id long, domain string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    with caplog.at_level("INFO", domain_mixing.__name__):
        out = domain_mixing.mix(table, labels, {"a": 0.8, "b": 0.2})
    share = out.agg(F.sum(F.expr("tokens * n_copies * posteriors[1]")) / F.sum(F.expr("tokens * n_copies"))).first()[0]
    assert share == pytest.approx(0.2, abs=0.01)
    assert [r.levelname for r in caplog.records] == ["INFO"] and "b 0.2" in caplog.text
    domain_mixing.report_shares({"a": 0.9, "b": 0.1}, {"a": 0.8, "b": 0.2})
    assert caplog.records[-1].levelname == "WARNING"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, domain string")
    assert byte_bpe.encode_documents(none).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(none)).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert line_dedup.delete_repeated_passages(none).count() == 0
    assert site_quality.site_quality(none, labels, F.col("source"), F.col("lang")).count() == 0
    assert domain_mixing.mix(none, labels, {"a": 1.0}).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    import corpus_pipeline

    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(5, a), (5, a), (7, a), (None, a), (None, b), (None, b), (6, c), (6, d), (8, d)]
    out = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(5, a), (None, b), (6, c), (6, d)], key=str)
    out = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows[1:4], "doc_id long, text string"), "")
    assert list(map(tuple, out.collect())) == [(5, a)]


def test_pipeline_keeps_columns(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "odd")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "token_ids"]
    assert 0 < out.select("doc_id").distinct().count() < documents.count()
