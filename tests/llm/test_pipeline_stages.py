"""Stages of the corpus pipeline on small tables. All texts and credentials are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "x") for i, t in texts], SCHEMA)


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices([f"w{k}" for k in range(500)], k=n))


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_each_group_stays(spark):
    unique = [(k, prose(k)) for k in range(5)]
    copies = [(10 + k, unique[k % 2][1] + " again") for k in range(6)]
    docs = table(spark, [*unique, *copies, (90, None), (91, "")])
    found = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == sorted([*unique, (90, None), (91, "")], key=str)


def test_texts_that_share_an_id_are_kept_apart(spark):
    a, b, c = prose(1), prose(2), prose(3)
    found = corpus_pipeline.keep_one_of_each(spark, table(spark, [(1, a), (1, b), (None, c), (None, c), (2, b), (None, None)]), "")
    assert sorted((r.text or "" for r in found.collect())) == sorted(["", a, b, c])
    assert corpus_pipeline.keep_one_of_each(spark, table(spark, []), "").count() == 0


def test_benchmark_text_is_dropped_and_secrets_are_masked(spark, scratch):
    passage = prose(7, 30)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table(spark, [(1, f"x {passage} y"), (2, prose(8)), (3, "password = abcdefghijkl"), (4, None)])
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, scratch)
    assert [i for i, _ in kept(clean)] == [2, 3, 4]
    masked = corpus_pipeline.mask_secrets(spark, clean, scratch)
    assert masked.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}[3] == ("[secret]", 8)
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.tokenize(spark, masked, scratch).collect()}
    assert tokens[4] == 0 and tokens[2] > 60


def test_good_documents_are_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert found.columns == docs.columns and 0.5 * docs.count() < found.count() < docs.count()
