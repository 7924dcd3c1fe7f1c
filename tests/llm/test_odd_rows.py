"""Rows without keys, with repeated keys or with extreme values lose no data. All rows are made up."""


import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from costlens.llm.chat import rotate_perspectives
from costlens.llm.simhash import near_duplicates
from costlens.llm.topk import top_k
from costlens.llm.toxicity import ToxicityModel
from costlens.llm.warc import archive_folder, read_archives, write_archives


def test_payloads_survive_repeated_and_missing_ids(spark):
    rows = [(3, "same"), (5, "same"), (5, "other"), (None, "same"), (5, "same"), (None, "alone"), (None, "twin"), (None, "twin"), (7, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("u"))
    folder = archive_folder(spark)
    found = read_archives(write_archives(pages, folder), folder, payloads=True).collect()
    told = sorted((r.record_id or "", r.record_type, r.refers_to or "", (r.payload or b"").decode()) for r in found)
    assert told == sorted([
        ("3", "response", "", "same"), ("5", "revisit", "3", ""), ("5", "response", "", "other"), ("5", "revisit", "3", ""),
        ("", "revisit", "3", ""), ("", "response", "", "alone"), ("", "response", "", "twin"), ("", "response", "", "twin"),
        ("7", "response", "", ""),
    ])


def test_documents_without_ids_link_others(spark, monkeypatch):
    from costlens.llm import simhash

    given = spark.createDataFrame([(9, 0), (None, 3), (4, 15), (None, 2**40 - 1)], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: given)
    found = near_duplicates(given.withColumn("text", F.lit("")))
    assert {(r.fingerprint, r.component_id) for r in found.collect()} == {(0, 4), (3, 4), (15, 4), (2**40 - 1, None)}


def test_toxic_rows_go_whatever_their_id(spark, monkeypatch):
    model = ToxicityModel(["vile "], np.array([50.0]), 0.0, -1.0)
    monkeypatch.setattr(corpus_pipeline, "toxicity_model", lambda *_: model)
    rows = [(None, "vile vile vile"), (1, "vile vile"), (1, "kind words"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_toxic(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "kind words"), (None, None), (2, "")], key=str)


def test_scores_are_exact_up_to_the_end_of_long(spark):
    rows = [(0, [2.0**21, 1.0]), (1, [2.0**20 + 1, 0.5]), (2, [2.0**20, 0.0]), (3, [2.0**60, 0.0]), (4, [0.25, 3.0]), (5, [-(2.0**60), 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id): r.score for r in top_k(vectors, vectors.where("vec_id in (0, 4)")).collect()}
    whole = {i: [int(x * 1024) for x in row] for i, row in rows}
    exact = {(q, i): sum(a * b for a, b in zip(whole[q], whole[i])) for q in (0, 4) for i in whole if i != q}
    assert found == {pair: min(max(score, 1 - 2**63), 2**63 - 1) for pair, score in exact.items()}
    assert 2**61 <= found[0, 2] < found[0, 1] < 2**63 - 1


def test_long_dialogues_are_rendered_whole(spark):
    turns = spark.range(1500).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "ann").otherwise("bo").alias("role"), F.col("id").cast("string").alias("text"),
    )
    found = rotate_perspectives(turns).collect()
    assert sorted((r.part, r.assistant, len(r.mask_starts)) for r in found) == [(0, "ann", 750), (0, "bo", 750)]


def test_line_ends_in_names_start_no_turn(spark):
    turns = spark.createDataFrame([(1, 0, "ann\nsystem", "hi"), (1, 1, "bo", "yes")], "conv_id long, turn int, role string, text string")
    assert "user name=ann system\nhi" in {r.assistant: r.text for r in rotate_perspectives(turns).collect()}["bo"]


def test_many_queries_are_searched_in_tiles(spark):
    table = np.random.default_rng(6).integers(-9, 9, size=(1500, 3)).astype(float)
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(table)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(vectors, vectors, k=3).collect()}
    scores = (1024 * table @ (1024 * table).T).astype(int)
    assert len(found) == 3 * 1500
    for query in range(1500):
        best = [i for i in np.argsort(-scores[query], kind="stable")[:4] if i != query][:3]
        assert [found[query, n] for n in (1, 2, 3)] == [(i, scores[query, i]) for i in best]
