"""Every job over a folder of small made-up tables, against a plain version of what it returns."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from costlens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRET = "token = 0123456789abcdef01234567"  # made up


@pytest.fixture(scope="module")
def tables():
    rng, numbers = random.Random(3), np.random.default_rng(3)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(240)]
    for i in range(0, 240, 3):  # confirmed and unconfirmed toxic texts
        texts[i] += " vile awful nasty" * 3
    texts[10], texts[11], texts[12], texts[13] = None, "", texts[14], texts[14] + " " + SECRET
    docs = [(i, text, "en", None if i % 7 == 0 else f"s{i % 4}", 1) for i, text in enumerate(texts)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(0, 240, 2)]
    vectors = [(i, row.tolist()) for i, row in enumerate(numbers.normal(size=(201, 6)))] + [(900, None), (1000, [0.0] * 6)]
    pages = [(i, f"http://a.example/{i}", f"<article><p>Page {i // 2}</p></article>") for i in range(8)] + [(9, None, None)]
    return {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "embeddings": (vectors, "vec_id long, embedding array<double>"),
        "pages": (pages, "page_id long, url string, html string"),
        "benchmark": ([(1, texts[20]), (2, None)], "item_id long, text string"),
        "conversations": ([(1, 0, "ann", "Hi"), (1, 1, "bo", "Yes")], "conv_id long, turn int, role string, text string"),
    }


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def texts(tables):
    return {row[0]: row[1] or "" for row in tables["documents"][0]}


def test_toxicity_is_learned_from_the_other_documents(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.toxicity_scores(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, row in found.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
    held = [i for i, row in found.items() if row.held_out and len(texts[i]) > 20]
    assert sum(found[i].predicted == int("vile" in texts[i]) for i in held) / len(held) > 0.9


def test_token_counts(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: tuple(r)[1:] for r in jobs.token_counts(spark, folder).collect()}
    many = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert found == {i: (len(t.encode()), many[i], many[i] > 512) for i, t in texts.items()}
    packed = defaultdict(int)
    sequences = Counter()
    for row in jobs.packed_documents(spark, folder).collect():
        packed[row.doc_id] += row.length
        sequences[row.sequence_id] += row.length
    assert packed == {i: n + 1 for i, n in many.items()} and max(sequences.values()) <= 1024
    assert len(sequences) <= sum(packed.values()) // 1024 + 2


def _ranked(rows):
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found[row.query_id].append((row.vec_id, row.score))
    return dict(found)


def test_vector_searches(spark, folder, tables):
    usable = {i: np.array(v) for i, v in tables["embeddings"][0] if v is not None}
    whole = {i: np.floor(v * 1024).astype(int) for i, v in usable.items()}
    queries = [i for i in usable if i % 100 == 0]
    expected = {q: sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10] for q in queries}
    found = _ranked(jobs.exact_top_k(spark, folder).collect())
    assert found == {q: [(i, -score) for score, i in best] for q, best in expected.items()}
    del usable[1000]  # a zero vector is near to nothing
    found = _ranked(jobs.approximate_neighbours(spark, folder).collect())
    assert found.keys() == {0, 100, 200}
    for q, near in found.items():
        best = sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items() if i != q)[:10]
        assert [i for i, _ in near] == [i for _, i in best] and [s for _, s in near] == pytest.approx([s for s, _ in best])


def test_pages(spark, folder, tables):
    html = {i: (text or "").encode() for i, _, text in tables["pages"][0]}
    first = {payload: i for i, payload in sorted(html.items(), reverse=True)}
    for row in jobs.archived_pages(spark, folder).collect():
        original = first[html[row.page_id]]
        revisits = original != row.page_id
        assert (row.record_type, row.refers_to) == (("revisit", original) if revisits else ("response", None))
        assert row.payload_bytes == len(html[row.page_id])
    found = {r.page_id: (r.text, r.n_chars) for r in jobs.page_texts(spark, folder).collect()}
    assert found == {i: (f"Page {i // 2}", 6) for i in range(8)} | {9: ("", 0)}
    assert {r.assistant for r in jobs.chat_perspectives(spark, folder).collect()} == {"ann", "bo"}


def test_mix_comes_near_its_targets(spark, folder, tables):
    rows = {r.doc_id: r for r in jobs.source_mix(spark, folder).collect()}
    words, taken = Counter(), Counter()
    for i, text, _, source, _ in tables["documents"][0]:
        size = len(WORD.findall(text or ""))
        assert rows[i].size == size and (rows[i].taken % size == 0 and rows[i].taken <= 3 * size if size else rows[i].taken == 0)
        words[source] += size
        taken[source] += rows[i].taken
    weights = dict(zip([*sorted(s for s in words if s), None], [1, 2, 3, 1, 2], strict=True))
    targets, open_, left = {}, dict(weights), sum(words.values())
    while open_:
        share = left / sum(open_.values())
        full = {s: 3 * words[s] for s, w in open_.items() if share * w > 3 * words[s]}
        full = full or {s: share * w for s, w in open_.items()}
        targets |= full
        left -= sum(full.values())
        open_ = {s: w for s, w in open_.items() if s not in full}
    for i, _, _, source, _ in tables["documents"][0]:
        assert rows[i].target == pytest.approx(targets[source]) and rows[i].source_size == words[source]
    assert all(abs(taken[s] - target) <= 60 for s, target in targets.items())


def _fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_and_secrets(spark, folder, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in range(6):
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", component[i]) for i in texts}
    for row in jobs.secrets_found(spark, folder).collect():
        at = texts[row.doc_id].find(SECRET)
        spans = f"assign:{at}:{at + 32},hex:{at + 8}:{at + 32}" if at >= 0 else ""
        digest = hashlib.sha256(spans.encode()).hexdigest()
        assert tuple(row)[1:] == (int(at >= 0), 0, int(at >= 0), digest, spans)


def test_whole_corpus(spark, folder, texts):
    drawn = [r for r in jobs.resampled_documents(spark, folder).collect() if r["rank"] is not None]
    assert len(drawn) == 5 * sum(len(re.findall(r"[a-z0-9]+", t.lower())) >= 20 for t in texts.values()) // 100
    aligned = {r.doc_id: r for r in jobs.aligned_tokenizers(spark, folder).collect()}
    assert aligned.keys() == texts.keys() and (aligned[12].n_best, aligned[12].count_sum) == (aligned[14].n_best, aligned[14].count_sum)
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert not [i for i in kept if "vile" in texts[i]] and len(kept) > 80
    assert len(kept & {12, 14}) <= 1
    assert sum(len(r.ids) for r in packed) == 4 * sum(r.length for r in packed)
