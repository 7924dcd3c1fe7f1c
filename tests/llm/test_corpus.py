"""Stages of the corpus pipeline on documents with missing and repeated ids."""

import zlib

import corpus_pipeline

DOCS = "doc_id long, text string, source string"


def test_packed_corpus_holds_its_token_ids(spark):
    docs = spark.createDataFrame([(1, "one two three", "a"), (2, None, "a")], DOCS)
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    assert len(rows) == 2
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def test_one_row_of_every_group_of_copies_stays(spark):
    same, other = " ".join(f"word{i}" for i in range(60)), " ".join(f"term{i}" for i in range(60))
    rows = [(5, same, "a"), (3, same, "a"), (3, same, "a"), (None, same, "a"), (None, other, "b"), (None, other, "b")]
    found = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, found), key=str) == [(3, same, "a"), (None, other, "b")]


def test_mix_takes_rows_that_share_an_id_or_have_none(spark):
    # One source: its target is its size, so every row is taken once.
    rows = [(None, "no id", "a"), (7, "first text", "a"), (7, "second text", "a"), (8, "third text", "a")]
    found = corpus_pipeline.mix(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)
