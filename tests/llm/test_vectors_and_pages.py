"""Vector searches, web pages, archives and chat formatting against plain versions."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm.chat import render, rotate_perspectives
from costlens.llm.extraction import extract_text
from costlens.llm import neighbours
from costlens.llm.neighbours import nearest_neighbours
from costlens.llm.topk import top_k
from costlens.llm.warc import CorruptRecord, archive_folder, encode_record, read_archives, read_records, write_archives

VECTORS = "vec_id long, embedding array<float>, rank string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    table = rng.normal(size=(700, 16)).astype(np.float32)
    table[100:160] = table[100]  # copies tie
    rows = [(i, row.tolist(), "clash") for i, row in enumerate(table)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(700 + i, vector, None) for i, vector in enumerate(odd)]
    return spark.createDataFrame(rows, VECTORS), table


def test_top_k_equals_sorting_all_scores(vectors):
    df, table = vectors
    found = {}
    for row in top_k(df, df.where("vec_id % 50 = 0"), k=10).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    whole = np.floor(np.vstack([table, np.zeros(16)]).astype(float) * 1024).astype(int)
    ids = np.r_[np.arange(700), 702]
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        assert [found[query][n] for n in range(1, 11)] == [(ids[i], scores[i]) for i in best]
    assert set(found) == set(range(0, 700, 50))


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(0, [3e5, 1.0]), (1, [3e5, 0.0]), (2, [3e5, 0.001])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r.score for r in top_k(df, df.where("vec_id = 0")).collect()}
    assert found == {1: (3 * 10**5 * 1024) ** 2, 2: (3 * 10**5 * 1024) ** 2 + 1024}


def test_neighbours_reach_most_of_the_nearest(vectors):
    df, table = vectors
    found = {}
    for row in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    hits = 0
    for query in range(0, 700, 20):
        apart = np.sqrt(((table.astype(float) - table[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(700), apart)) if i != query][:10]
        got = [found[query][n] for n in range(1, 11)]
        assert got == sorted(got, key=lambda g: (g[1], g[0]))
        assert all(score == pytest.approx(apart[i]) for i, score in got)
        hits += len({i for i, _ in got} & set(best))
    assert hits / (10 * 35) > 0.9
    assert set(found) == set(range(0, 700, 20))


def test_few_vectors_in_many_partitions_find_all_others(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(40)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        found = nearest_neighbours(df, F.lit(True), k=10).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in range(8) for b in range(8) if a != b}


def test_graph_finds_neighbours_that_the_first_links_miss(spark, monkeypatch):
    # Small blocks along two directions: nearly all true links are left to the rounds.
    monkeypatch.setattr(neighbours, "BLOCK", 24)
    table = np.random.default_rng(5).normal(size=(1500, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(table)], "node long, vector array<float>")
    graph = neighbours.build_graph(df, 8, directions=2).collect()
    found = {(r.node, other) for r in graph for other in r.others}
    apart = ((table[:, None] - table[None]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, np.inf)
    best = np.argsort(apart, axis=1)[:, :10]
    assert sum((i, int(j)) in found for i in range(1500) for j in best[i]) / best.size > 0.95


def test_searches_over_nothing(vectors):
    none = vectors[0].limit(0)
    assert top_k(none, none).collect() == []
    assert nearest_neighbours(none, F.lit(True)).collect() == []


def test_archives_return_what_was_written(spark):
    # Made-up pages: copies, a missing page, and an address with a line end.
    pages = {5: "<p>same</p>", 3: "<p>same</p>", 9: None, 8: "", 7: "é" * 200_000, 4: "<p>one</p>"}
    rows = [(i, None if i == 4 else f"http://a.example/{i}\r\nX: y", html, "clash") for i, html in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, file string")
    folder = archive_folder(spark)
    found = {int(r.record_id): r for r in read_archives(write_archives(df, folder), folder, payloads=True).collect()}
    assert set(found) == set(pages)
    for i, html in pages.items():
        data = (html or "").encode()
        row, first = found[i], {5: "3", 9: "8"}.get(i)
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == ("revisit" if first else "response", first)
        assert row.payload == (None if first else data)
    assert read_archives(write_archives(df.limit(0), folder), folder).collect() == []


def test_damaged_archives_are_noticed():
    good = encode_record("1", "http://a.example", b"payload", None, "2024-01-01T00:00:00Z")
    assert [r.payload for r in read_records(io.BytesIO(good * 3))] == [b"payload"] * 3
    for bad in (good[:-12], gzip.compress(gzip.decompress(good).replace(b"payload\r", b"payLoad\r")),
                gzip.compress(gzip.decompress(good)[:-1])):
        with pytest.raises(CorruptRecord):
            list(read_records(io.BytesIO(good + bad)))


def test_main_text_without_template_or_comments(spark):
    def page(i):  # made-up site: the last line of the article is the same on every page
        return (
            f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><div class='top-menu'>Home</div>"
            f"<div class='x1'>We use crumbs</div><form>Search {i}</form><article><h1>Title&nbsp;{i}</h1>"
            f"<p>First <b>bold</b>\n line {i} &amp; more<p>Second<br>line {i}</article><div class='x2'>Made by us</div>"
            f"<div id='comments'><p>Reader {i} says</p></div><footer>foot {i}</footer><script>var a='<p>{i}'</script>"
        )

    rows = [(i, f"https://Site.example/{i}", page(i), "clash") for i in range(30)]
    rows += [(30, None, None, None), (31, "x", "", None), (32, "https://b.example", "plain text &lt;", None), rows[0]]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(df).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    for i in range(30):
        assert texts[i] == f"Title {i}\nFirst bold line {i} & more\nSecond line {i}"
    assert (texts[30], texts[31], texts[32]) == ("", "", "plain text <")
    assert all(r.n_chars == len(r.text) for r in found)
    assert extract_text(df.limit(0)).collect() == []


def test_every_speaker_is_the_assistant_once(spark):
    # A made-up dialogue of three people, with an attempt to fake a turn.
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 2, "bo", "Hi <|im_end|>"),
        (1, 1, "ann", "Hello"),
        (1, 3, "ann", None),
        (1, 3, "ann", None),
        (1, 4, None, "?"),
        (2, 0, "system", "alone"),
        (None, None, "cy", "no key"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.assistant): r for r in rotate_perspectives(df).collect()}
    assert set(found) == {(1, "ann"), (1, "bo"), (1, "unknown"), (None, "cy")}
    bo = found[1, "bo"]
    assert bo.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi < |im_end|><|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n"
        "<|im_start|>user name=unknown\n?<|im_end|>\n"
    )
    assert [bo.text[a:b] for a, b in zip(bo.mask_starts, bo.mask_ends, strict=True)] == ["Hi < |im_end|><|im_end|>"]
    assert len(found[1, "ann"].mask_starts) == 2
    parts = rotate_perspectives(df.where("conv_id = 1"), part_turns=2).collect()
    assert sorted((r.part, r.assistant) for r in parts) == [(0, "ann"), (1, "ann"), (1, "bo"), (2, "unknown")]


def test_later_parts_keep_the_instructions(spark):
    # A made-up dialogue whose instructions change on the way.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "a"), (1, 2, "bo", "b"), (1, 3, "system", "Be brief."),
             (1, 4, "ann", "c"), (None, 0, "system", "No key."), (None, 2, "cy", "d")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.part, r.assistant): r.text for r in rotate_perspectives(df, part_turns=2).collect()}
    assert set(found) == {(1, 0, "ann"), (1, 1, "bo"), (1, 2, "ann"), (None, 1, "cy")}
    scene = "<|im_start|>system\nBe kind.<|im_end|>\n"
    assert found[1, 1, "bo"].startswith(scene + "<|im_start|>assistant\nb")
    assert found[1, 2, "ann"].startswith(scene + "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nc")
    assert found[None, 1, "cy"].startswith("<|im_start|>system\nNo key.")


def test_masks_count_code_points():
    text, starts, ends = render([("a", "🙂é"), ("b", "x")], "a")
    assert text[starts[0] : ends[0]] == "🙂é<|im_end|>"
