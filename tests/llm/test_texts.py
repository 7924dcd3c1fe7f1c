"""Token counts, packing, mixing, toxicity and near duplicates against plain versions."""

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from costlens.llm.components import connected_components
from costlens.llm.mixing import mix_sources, source_targets
from costlens.llm.packing import TEXTS_AT_ONCE, best_fit_plan, few_at_a_time, pack_documents
from costlens.llm.simhash import fingerprint, near_duplicates, near_links
from costlens.llm.token_counts import count_tokens
from costlens.llm.toxicity import fit_toxicity, non_negative_fit, score_toxicity

# Made-up texts with what trips tokenizers: special strings, odd spaces, rare letters.
ODD_TEXTS = [
    None,
    "",
    " ",
    "It's  a test,\n\n\ttabs \r\n and   spaces  ",
    "before<|endoftext|> after<|endoftext|><|endoftext|>",
    "½ ² 3rd x² _under_score__ naïve Ünïcödé nbsp",
    "漢字かな交じり文 हिन्दी ไทย 🙂👍🏽 ՘ \U00011de0 \x1c\x85",
    "word " * 3000,
    "x" * 5000,
    "It's  a test,\n\n\ttabs \r\n and   spaces  ",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 3}", "clash") for i, text in enumerate(ODD_TEXTS)]
    # A repeated row, a missing key, and a column named like a result.
    rows += [rows[3], (None, "no key", None, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length string")


def test_token_counts_equal_the_library(odd_docs, library):
    found = count_tokens(odd_docs, limit=100).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        text = "no key" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 100)


def test_packed_pieces_hold_every_id_once(odd_docs, library):
    rows = pack_documents(odd_docs, end_id=2, capacity=64, keep_ids=True).collect()
    texts = {i: text or "" for i, text in enumerate(ODD_TEXTS)} | {None: "no key"}
    pieces = {}
    for row in rows:
        assert 1 <= row.length <= 64 and row.ids_crc32 == zlib.crc32(row.ids)
        pieces.setdefault((row.doc_id, row.piece), []).append(row)
    for key, text in texts.items():
        ids, piece = [], 0
        while (key, piece) in pieces:
            row = pieces[key, piece][0]
            assert row.start == len(ids) and (piece == 0 or row.length == 64)
            ids += np.frombuffer(row.ids, "<u4").tolist()
            piece += 1
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 2]
    assert len(pieces[3, 0]) == 2  # the repeated row is packed twice
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randint(1, 50): rng.randint(1, 30) for _ in range(rng.randint(1, 12))}
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [i for i, space in enumerate(free) if space >= length]
                at = min(fits, key=free.__getitem__) if fits else len(free)
                if not fits:
                    free.append(50)
                free[at] -= length
        plan = best_fit_plan(counts, 50)
        used = {}
        for length, first, after, per, sequence, _ in plan:
            for rank in range(first, after):
                at = sequence + (rank - first) // per
                used[at] = used.get(at, 0) + length
        assert max(used.values()) <= 50
        assert sorted(50 - space for space in free) == sorted(used.values())


def test_targets_share_all_words_within_limits(spark):
    sizes = {"a": 10, "b": 1000, "B": 7, None: 500, "é": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    order = ["B", "a", "b", "é", None]
    weights = dict(zip(order, [1, 2, 3, 1, 2], strict=True))
    # Hand out what is left by weight until no source is above its limit.
    full = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in order if s not in full]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            break
        full |= {s: 3 * sizes[s] for s in above}
    assert found == pytest.approx(full | share)


def test_mix_comes_near_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * min(3000, int(rng.paretovariate(0.8) * 10)), "abc"[min(2, i % 5)]) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "a")], "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(902))
    taken, targets = {}, {}
    for row in mixed:
        assert 0 <= row.repeats <= 3
        taken[row.source] = taken.get(row.source, 0) + row.size * row.repeats
        targets[row.source] = row.target
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=100)
    assert {r.doc_id: r.repeats for r in mixed} == {r.doc_id: r.repeats for r in mix_sources(docs).collect()}


def test_toxic_words_are_learned_without_harmless_labels(spark):
    # Made-up language: a toxic text holds one of three words in half of its places.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(1500):
        toxic = i % 8 == 0
        text = rng.choices(words, k=30) + (rng.choices(["zorg", "zorgly", "quux"], k=3) if toxic else [])
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 1000").selectExpr("doc_id", "truth AS toxic")
    model = fit_toxicity(docs.where("doc_id < 1000"), labels, prior=1 / 8)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[1000:]]
    assert sum(right) / len(right) > 0.97
    odd = spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, model).collect())
    assert fit_toxicity(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in score_toxicity(odd, None).collect()} == {0.0}


def test_risk_estimate_needs_the_prior():
    # One feature marks toxic texts; half of the unlabelled ones are toxic too.
    rows = np.repeat(np.arange(400), 1)
    marked = np.r_[np.ones(200), np.tile([0, 1], 100)]
    fit = non_negative_fit(rows, np.zeros(400, int), marked, np.full(400, 50), np.arange(400) < 200, 0.5, 1)
    weight, length_weight, bias = fit
    base = length_weight * (np.log1p(50) - 6) + bias
    assert base < 0 < base + weight[0] * np.log1p(1)


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    for text in ODD_TEXTS:
        assert fingerprint(text) == plain_fingerprint(text)
    found = near_duplicates(odd_docs).collect()
    prints = {r.doc_id: plain_fingerprint(ODD_TEXTS[r.doc_id]) for r in found if r.doc_id is not None}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_components(near, prints)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert near_duplicates(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("group_rows", [2000, 16])
def test_index_finds_every_near_pair(spark, group_rows):
    rng = random.Random(2)
    centres, prints = [rng.getrandbits(64) for _ in range(10)], set()
    while len(prints) < 400:
        value = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            value ^= 1 << bit
        prints.add(value)
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = near_links(spark.createDataFrame(rows, "node long, fingerprint long"), 2, group_rows)
    found = {tuple(sorted((r.a, r.b))) for r in links.collect()}
    pairs = combinations(range(len(prints)), 2)
    assert found == {(a, b) for a, b in pairs if (prints[a] ^ prints[b]).bit_count() <= 2}


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((7, n) for n in range(20, 40)), (39, 3), (5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = plain_components(links, {n for link in links for n in link if link != (5, 5)} - {5} | {5})
    expected.pop(5)  # linked only to itself
    assert {r.node: r.component for r in found} == expected


def test_packing_holds_the_ids_of_few_texts_at_a_time():
    batches = [pa.record_batch({"text": pa.array(map(str, range(many)), pa.string())}) for many in (0, 1, 10_000)]
    few = list(few_at_a_time(iter(batches)))
    assert max(map(len, few)) <= TEXTS_AT_ONCE
    assert pa.Table.from_batches(few) == pa.Table.from_batches(batches)
