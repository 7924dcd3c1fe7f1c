"""SimHash near-duplicates through a hierarchical index in Gray order.

Fingerprints are first dealt out by masked bit patterns. Two fingerprints that
differ in at most `distance` bits agree on at least one of `distance` + 1 parts
of their bits, so they meet under that part's pattern; a pattern that too many
fingerprints share is split once more by the parts of its remaining bits.

Under a pattern, the fingerprints are sorted by their rank in the Gray code,
where neighbours share long runs of bits. Runs that share their first bits form
the upper nodes of an index. Pairs of nodes are compared from the top down by
the bits that each level adds, and a pair whose differences add up to more than
`distance` is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.components import connected_components
from costlens.session import materialize

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
# Shingles of a long text are hashed this many at a time.
BLOCK = 1 << 16
# Fingerprints under one pattern beyond which it is split.
GROUP_ROWS = 2_000
LEVEL_BITS = 8
# Rows of whole groups that a task compares at a time.
SEARCH_ROWS = 100_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit SimHash of `text`: each bit as in most of its shingles' hashes.

    Letters A-Z are lower-cased and words are split at ASCII white space. A text
    with fewer words than a shingle is one shingle; without any word it is 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(width)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    left = many = len(found) - width + 1
    ones = np.zeros(64, np.int64)
    while left:
        block = np.fromiter(hashes, ">u8", min(left, BLOCK))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        left -= len(block)
    return int.from_bytes(np.packbits(2 * ones > many).tobytes(), "big")


def fingerprints(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS
) -> DataFrame:
    """The key and fingerprint (as a signed long) of every row of `docs`."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["key", "fingerprint"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The position of each unsigned 64-bit number in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(groups: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of fingerprints of one group that differ in at most `distance` bits."""
    order = np.lexsort((gray_rank(prints), groups))
    groups, prints = groups[order], prints[order]
    # The top nodes are the groups; each is compared with itself.
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    left = right = np.arange(len(starts))
    apart = np.zeros(len(starts), np.int64)
    for bits in range(LEVEL_BITS, 65, LEVEL_BITS):
        # The nodes of this level: runs that share their group and first `bits` bits.
        pattern = prints >> np.uint64(64 - bits)
        edges = (groups[1:] != groups[:-1]) | (pattern[1:] != pattern[:-1])
        nodes = np.flatnonzero(np.r_[True, edges])
        first = np.searchsorted(nodes, starts)
        many = np.diff(np.r_[first, len(nodes)])
        # Every child of a left node meets every child of the right node.
        pairs = many[left] * many[right]
        parent = np.repeat(np.arange(len(left)), pairs)
        place = np.arange(len(parent)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        a = first[left[parent]] + place // many[right[parent]]
        b = first[right[parent]] + place % many[right[parent]]
        added = (pattern[nodes[a]] ^ pattern[nodes[b]]) & np.uint64((1 << LEVEL_BITS) - 1)
        total = apart[parent] + np.bitwise_count(added)
        keep = (total <= distance) & (a <= b)
        starts, left, right, apart = nodes, a[keep], b[keep], total[keep]
    other = left != right
    return order[starts[left[other]]], order[starts[right[other]]]


def _refine(mask: int, parts: int) -> list[int]:
    """`mask` together with each of `parts` parts of the bits that it lacks."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _deal(rows: DataFrame, masks: list[int], parts: int) -> DataFrame:
    """Put each row under the finer patterns of its mask, one of `masks`."""
    finer = F.create_map(
        *(F.lit(x) for m in masks for x in (_signed(m), [_signed(f) for f in _refine(m, parts)]))
    )
    return rows.select("node", "fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).withColumn(
        "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def near_links(prints: DataFrame, distance: int = DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """All pairs of fingerprints that differ in at most `distance` bits, as links of nodes.

    `prints` has node and fingerprint, each fingerprint once. A pair may come
    out more than once.
    """
    parts, masks = distance + 1, [0]
    rows, settled = prints.withColumn("mask", F.lit(0).cast("long")), []
    while True:
        rows = _deal(rows, masks, parts)
        masks = [finer for mask in masks for finer in _refine(mask, parts)]
        crowded = materialize(
            rows.groupBy("mask", "pattern").count().where(F.col("count") > group_rows), "crowded"
        )
        if not crowded.head(1):
            settled.append(rows)
            break
        settled.append(rows.join(crowded, ["mask", "pattern"], "left_anti"))
        rows = rows.join(crowded, ["mask", "pattern"], "left_semi")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns], axis=1))
            if sum(map(len, held)) >= SEARCH_ROWS:
                table = np.concatenate(held)
                last = np.flatnonzero((table[:, :2] != table[-1, :2]).any(axis=1))
                end = last[-1] + 1 if len(last) else 0  # the last group may go on
                held = [table[end:]]
                yield compare(table[:end])
        if held:
            yield compare(np.concatenate(held))

    def compare(table: np.ndarray) -> pa.RecordBatch:
        changes = (table[1:, :2] != table[:-1, :2]).any(axis=1)
        group = np.r_[0, np.cumsum(changes)][: len(table)]
        # Most patterns belong to one fingerprint only.
        several = np.bincount(group, minlength=1)[group] > 1
        node, prints, group = table[several, 2], table[several, 3].view(np.uint64), group[several]
        a, b = near_pairs(group, prints, distance) if len(group) else (group, group)
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    dealt = settled[0]
    for more in settled[1:]:
        dealt = dealt.unionByName(more)
    return (
        dealt.select("mask", "pattern", "node", "fingerprint")
        .repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern")
        .mapInArrow(search, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """Per row of `docs`: its key, fingerprint (signed long) and component_id.

    Documents are linked if their fingerprints differ in at most `distance`
    bits; component_id is the smallest key that links lead to, the document's
    own included. Keys are whole numbers. Null and empty texts have fingerprint
    0 and are linked like any other. Rows with a null key link others too; the
    component_id is null where no row of a component has a key.
    """
    hashed = materialize(
        fingerprints(docs, text, key, words).withColumnRenamed(key, "_key"), "fingerprints"
    )
    # Copies share a fingerprint, which is a node of its own, with or without a key.
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("_key").cast("long").alias("least")), "nodes")
    links = near_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), distance)
    rooted = materialize(
        distinct.withColumnRenamed("fingerprint", "node")
        .join(connected_components(links), "node", "left")
        .select("node", "least", F.coalesce("component", "node").alias("root")),
        "components",
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(smallest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    return hashed.join(classes, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")
