"""Alignment of two tokenizers: which tokens of one stand for which of the other.

Both tokenizers cut a text into runs of bytes. Where both end a token at the same
byte, the text falls into groups, and tokens of one group are linked. How many
documents link a pair of ids says how firmly the two belong together.

Equal texts are aligned once. The texts are shuffled whole, so copies meet and leave
one text with a count; pairs count as often as their text occurs, and the measures
go back to all documents through a digest of the text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.copies import join_copies
from costlens.llm.pretokens import PretokenCache, PretokenEncoder, little_endian, tokenizer_file
from costlens.session import materialize

PIECES_NAME = "piece_bpe_32k.model"
# Ids per vocabulary: a pair of ids is one number, a * ID_SPACE + b.
ID_SPACE = 1 << 20
# What stands before an id in the groups `a,a|b,b;a|b`: a new group, the same side, the other side.
MARKS = ";,|"
# Characters of text that are aligned together. As a text has one at least, they
# bound the texts too, which are numbered in the bits above a pair's.
BLOCK_CHARS = 1 << 20
# Pairs of ids in the broadcast table, 17 bytes each; the others are joined.
TABLE_PAIRS = 500_000
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes follow
    in order from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer and a sentence-piece one, with the bytes of their tokens."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.encoder = PretokenEncoder(bytes_path, special=False)
        self.cache = PretokenCache(self._checked_ids)
        with open(bytes_path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = byte_of_character()
        special = {token["content"] for token in spec.get("added_tokens") or []}
        self.left = [b""] * self.encoder.tokenizer.get_vocab_size()
        for token, i in self.encoder.tokenizer.get_vocab().items():
            self.left[i] = token.encode() if token in special else bytes(byte[c] for c in token)

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.right = [
            bytes([int(self.pieces.id_to_piece(i)[3:5], 16)])
            if self.pieces.is_byte(i)
            else self.pieces.id_to_piece(i).replace("\u2581", " ").encode()
            for i in range(self.pieces.get_piece_size())
        ]
        self.left_lengths, self.right_lengths = (np.array(list(map(len, side))) for side in (self.left, self.right))
        # Every id with each of the marks that may stand before it.
        self.size = max(len(self.left), len(self.right))
        self.marked = [f"{mark}{i}" for mark in MARKS for i in range(self.size)]

    def _checked_ids(self, piece: str) -> bytes | None:
        """The ids of a pre-token; None if they don't hold its bytes."""
        ids = self.encoder.ids(piece)
        return little_endian(ids) if b"".join(map(self.left.__getitem__, ids)) == piece.encode() else None

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids of `text` after a space; None if either loses or changes a byte."""
        if not text:
            return None
        spaced = " " + text
        a = list(map(self.cache.__getitem__, self.encoder.split(spaced)))
        b = self.pieces.encode(text)
        if None in a or b"".join(map(self.right.__getitem__, b)) != spaced.encode():
            return None
        return np.frombuffer(b"".join(a), "<u4").astype(np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def worker_pair(bytes_path: str, pieces_path: str) -> TokenizerPair:
    """Python workers outlive their tasks, and so does this."""
    return TokenizerPair(bytes_path, pieces_path)


def _counted(keys: np.ndarray, many: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs (or the sum of its `many`)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    if many is None:
        return keys[starts], np.diff(np.r_[starts, len(keys)])
    return keys[starts], np.add.reduceat(many[order], starts) if len(keys) else many


def align(texts: list[tuple[np.ndarray, np.ndarray]], pair: TokenizerPair) -> Iterator[tuple]:
    """Per text, given as both tokenizers' ids: n_groups, n_links, the groups' digest, its pairs and how often each is linked.

    The texts are laid end to end: both tokenizers end a token where a text ends,
    so no group reaches over it.
    """
    if not texts:
        return
    a, b = (np.concatenate([ids[side] for ids in texts]) for side in (0, 1))
    ends_a, ends_b = np.cumsum(pair.left_lengths[a]), np.cumsum(pair.right_lengths[b])
    common = ends_a[ends_b[np.minimum(np.searchsorted(ends_b, ends_a), len(ends_b) - 1)] == ends_a]
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    last = np.searchsorted(common, ends_a[np.cumsum([len(ids[0]) for ids in texts]) - 1])

    # The groups as text: every id brings the mark before it.
    first_a, first_b = np.r_[True, group_a[1:] != group_a[:-1]], np.r_[True, group_b[1:] != group_b[:-1]]
    count_a, count_b = (np.bincount(group, minlength=len(common)) for group in (group_a, group_b))
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + (np.cumsum(count_b) - count_b)[group_a]] = a + pair.size * np.where(first_a, 0, 1)
    written[np.arange(len(b)) + np.cumsum(count_a)[group_b]] = b + pair.size * np.where(first_b, 2, 1)

    # A group links each of its ids with each of the other side's, as often as both occur.
    keys_a, many_a = _counted(group_a * ID_SPACE + a)
    keys_b, many_b = _counted(group_b * ID_SPACE + b)
    start_b = np.searchsorted(keys_b, np.arange(len(common) + 1) * ID_SPACE)
    width = np.diff(start_b)[keys_a // ID_SPACE]
    row_a = np.repeat(np.arange(len(keys_a)), width)
    row_b = np.arange(len(row_a)) - np.repeat(np.cumsum(width) - width, width) + start_b[keys_a // ID_SPACE][row_a]
    text = np.searchsorted(last, keys_a[row_a] // ID_SPACE)
    linked = (text * ID_SPACE + keys_a[row_a] % ID_SPACE) * ID_SPACE + keys_b[row_b] % ID_SPACE
    linked, often = _counted(linked, many_a[row_a] * many_b[row_b])
    rows = np.searchsorted(linked, np.arange(len(texts) + 1) * ID_SPACE**2)
    linked %= ID_SPACE**2

    begin = at = 0
    for (left, right), end, row, next_row in zip(texts, (last + 1).tolist(), rows, rows[1:], strict=False):
        until = at + len(left) + len(right)
        groups = "".join(map(pair.marked.__getitem__, written[at:until].tolist()))[1:]
        digest = hashlib.sha256(groups.encode()).hexdigest()
        yield end - begin, int(often[row:next_row].sum()), digest, linked[row:next_row], often[row:next_row]
        begin, at = end, until


ALIGNED = (
    "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, often array<long>"
)


def align_texts(texts: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """The alignment of every row of `texts` (digest, copies, text) whose bytes both tokenizers keep."""
    names = [column.split()[0] for column in ALIGNED.split(", ")]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held, size = worker_pair(bytes_path, pieces_path), [], 0
        for batch in batches:
            for digest, copies, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = pair.encode(text)
                if ids is not None:
                    held.append((digest, copies, ids))
                    size += len(text)
                if size >= BLOCK_CHARS:
                    yield block(held, pair)
                    held, size = [], 0
        if held:
            yield block(held, pair)

    def block(held: list[tuple], pair: TokenizerPair) -> pa.RecordBatch:
        found = align([ids for _, _, ids in held], pair)
        rows = [
            (digest, copies, len(a), len(b), *measures)
            for (digest, copies, (a, b)), measures in zip(held, found, strict=True)
        ]
        schema = pa.schema(
            zip(names, [pa.binary(), *[pa.int64()] * 5, pa.string(), *[pa.list_(pa.int64())] * 2], strict=True)
        )
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)],
            schema=schema,
        )

    return texts.select("digest", "copies", "text").mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no other pair of its first id is linked by more."""
    counts = (
        aligned.select("copies", F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.sum("copies").alias("count"))
        .withColumn("a", F.expr(f"pair div {ID_SPACE}"))
    )
    counts = materialize(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def frequent_cutoff(counts: DataFrame, entries: int) -> int:
    """The least count that keeps the pairs with at least that many documents within `entries`.

    Counts are told apart by their size to one part in eight, which leaves few to add up.
    """
    size = F.floor(F.log2("count") * 8)
    kept, cutoff = 0, None
    for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("many"), F.min("count").alias("least")).orderBy(
        F.desc("size")
    ).collect():
        kept += row["many"]
        if kept > entries:
            break
        cutoff = row["least"]
    return (1 << 62) if cutoff is None else cutoff


def measure_links(aligned: DataFrame, counts: DataFrame, entries: int) -> DataFrame:
    """Per digest: n_best and count_sum over its links.

    Frequent pairs are looked up in a broadcast table of at most `entries`; only
    links of the rare others are shuffled to their counts.
    """
    cutoff = frequent_cutoff(counts, entries)
    table = counts.where(F.col("count") >= cutoff).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(
        tuple(table[name].to_numpy() for name in ("pair", "count", "best"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            pairs, often = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            row = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            place = np.searchsorted(known, pairs)
            place[place == len(known)] = 0
            hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)]
            if hit.any():
                np.add.at(sums[0], row[hit], often[hit] * best[place[hit]])
                np.add.at(sums[1], row[hit], often[hit] * count[place[hit]])
            cuts = np.r_[0, np.cumsum(np.bincount(row[~hit], minlength=len(batch)))]
            rare = [
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values[~hit])) for values in (pairs, often)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums), *rare],
                names=["digest", "n_best", "count_sum", "pairs", "often"],
            )

    looked_up = materialize(
        aligned.select("digest", "pairs", "often").mapInArrow(
            look_up, "digest binary, n_best long, count_sum long, pairs array<long>, often array<long>"
        ),
        "links",
    )
    rare = (
        looked_up.select("digest", F.explode(F.arrays_zip("pairs", "often")).alias("link"))
        .select("digest", "link.*")
        .withColumnRenamed("pairs", "pair")
        .join(counts.where(F.col("count") < cutoff), "pair")
        .select(
            "digest",
            F.when(F.col("best"), F.col("often")).otherwise(0).alias("n_best"),
            (F.col("often") * F.col("count")).alias("count_sum"),
        )
    )
    known = looked_up.select("digest", "n_best", "count_sum")
    return known.unionByName(rare).groupBy("digest").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )


def align_tokenizers(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    bytes_path: str | None = None,
    pieces_path: str | None = None,
    entries: int = TABLE_PAIRS,
) -> DataFrame:
    """Per row of `docs`: its key, and how its text aligns between the two tokenizers.

    n_a and n_b count tokens, n_groups the runs between common ends, n_links the
    pairs of tokens in one group, n_best those whose pair of ids is linked in as
    many documents as any other of its first id, and count_sum adds up the
    documents of all links' pairs. groups_sha256 is the digest of the groups as
    text (`a1,a2|b1;a3|b2,b3`).

    Both tokenizers read the text after a space, with special strings as plain
    text. A null or empty text, and one whose bytes either tokenizer does not
    keep, has no tokens: all counts are 0 and the digest is empty. Repeated rows
    count as documents of their own; null keys are kept, and other columns are
    not read.
    """
    bytes_path = tokenizer_file(bytes_path)
    pieces_path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_NAME)
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = materialize(docs.select("key", digest), "digests")
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = materialize(align_texts(texts.select(digest, "copies", "text"), bytes_path, pieces_path), "aligned")
    links = measure_links(aligned, materialize(pair_counts(aligned), "pair-counts"), entries)
    measured = materialize(
        aligned.join(links, "digest").select("digest", "copies", *MEASURES, "groups_sha256"), "measures"
    )
    found = join_copies(rows, measured, rows.count())
    return found.select(
        F.col("key").alias(key),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in MEASURES),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
