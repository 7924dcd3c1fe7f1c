"""Best-fit packing of documents into training sequences of a fixed length.

The packing is planned over a histogram: how many pieces there are of each
length. Best fit places whole runs of equal pieces at once, so the plan's size
depends on the sequence length and not on the number of documents. Every piece
then takes the slot planned for its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.pretokens import little_endian, tokenizer_file, worker_encoder, worker_ids
from costlens.session import materialize

CAPACITY = 1024
# Pieces of one length are ranked in buckets of about this many rows.
BUCKET_ROWS = 50_000
MIN_BUCKETS = 256
# Texts whose ids a worker holds at a time.
TEXTS_AT_ONCE = 500


def few_at_a_time(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def cut_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    text: str = "text",
    key: str = "doc_id",
    path: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenized pieces of every document, at most `capacity` ids each.

    A document's ids are those of its text (null: empty) followed by `end_id`.
    A longer document is cut into pieces of `capacity` ids, the first of which
    may be shorter. Returns the key, piece (from 0), start (ids before it),
    length, and ids_crc32 over the ids as little-endian unsigned 32-bit
    numbers; with `keep_ids` also those bytes as `ids`.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = tokenizer_file(path)
        encoder, encoded, end = worker_encoder(file), worker_ids(file), little_endian([end_id])
        for batch in few_at_a_time(batches):
            rows, starts, numbers, lengths, sums, ids = [], [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                pieces = encoder.split(value.as_py() or "")
                data = b"".join(map(encoded.__getitem__, pieces)) + end
                total = len(data) // 4
                first = total % capacity or capacity
                bounds = [0, *range(first, total + 1, capacity)]
                for number, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(data[4 * a : 4 * b]))
                    if keep_ids:
                        ids.append(data[4 * a : 4 * b])
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(numbers, pa.int32()),
                *(pa.array(x, pa.int64()) for x in (starts, lengths, sums)),
            ]
            names = ["key", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(ids, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = rows.mapInArrow(cut, schema + (", ids binary" if keep_ids else ""))
    return pieces.withColumnRenamed("key", key)


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Best-fit-decreasing over a histogram {length: pieces}.

    Returns runs (length, first_rank, next_rank, per_sequence, sequence, offset):
    pieces of `length` with ranks from first_rank to below next_rank lie
    `per_sequence` to a sequence, from `sequence` on, starting at `offset`.
    """
    runs: list[tuple[int, ...]] = []
    spaces: list[int] = []  # the free lengths that open sequences have, ascending
    sequences: dict[int, list[tuple[int, int]]] = {}  # free length: (first sequence, how many)

    def leave_open(free: int, first: int, many: int) -> None:
        if free and many:
            if not sequences.get(free):
                sequences[free] = []
                insort(spaces, free)
            sequences[free].append((first, many))

    used = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                new = -(-left // (capacity // length))
                leave_open(capacity, used, new)
                used += new
                continue
            free = spaces[at]
            first, many = sequences[free].pop()
            if not sequences[free]:
                spaces.pop(at)
            fits = free // length
            whole = min(many, left // fits)
            # Sequences take as many pieces as fit; if fewer are left, one takes those.
            per, filled = (fits, whole) if whole else (left, 1)
            runs.append((length, rank, rank + per * filled, per, first, capacity - free))
            rank, left = rank + per * filled, left - per * filled
            leave_open(free - per * length, first, filled)
            leave_open(free, first + filled, many - filled)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ()) -> DataFrame:
    """Give every row of `pieces` a place: adds sequence_id and offset.

    `pieces` has a `length` from 1 to `capacity`; `order` names the columns that
    tell its rows apart. Rows that are equal in them each get a place of their
    own. Places in a sequence follow each other without gaps. Sequence numbers
    are dense from 0. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        best_fit_plan(counts, capacity),
        "_length long, _first long, _next long, _per long, _sequence long, _offset long",
    )
    # Ranks: count rows by length and hash bucket, add up the buckets before,
    # then number the rows inside each bucket. No length meets in one task.
    buckets = max(MIN_BUCKETS, max(counts.values(), default=0) // BUCKET_ROWS)
    keys = order or tuple(pieces.columns)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = (
        dealt.groupBy(F.col("length").alias("_l"), F.col("_bucket").alias("_b"))
        .agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("_l").orderBy("_b")) - F.col("_n"))
        .drop("_n")
    )
    inside = Window.partitionBy("length", "_bucket").orderBy(*keys)
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(before, (F.col("length") == F.col("_l")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    # The plan has a few runs for each length, however many documents there are.
    placed = ranked.join(
        F.broadcast(plan),
        (F.col("length") == F.col("_length"))
        & (F.col("_rank") >= F.col("_first"))
        & (F.col("_rank") < F.col("_next")),
    )
    return placed.selectExpr(
        *(f"`{c}`" for c in pieces.columns if c not in ("sequence_id", "offset")),
        "_sequence + (_rank - _first) div _per AS sequence_id",
        "_offset + (_rank - _first) % _per * length AS offset",
    )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    text: str = "text",
    key: str = "doc_id",
    path: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack whole documents into as few sequences of `capacity` ids as best fit finds.

    Returns the pieces of `cut_documents` with their sequence_id and offset.
    Null and empty texts are documents of one id, `end_id`. Repeated rows are
    packed as often as they occur. Other columns of `docs` are not read.
    """
    pieces = materialize(cut_documents(docs, end_id, capacity, text, key, path, keep_ids), "pieces")
    return pack_pieces(pieces, capacity, (key, "piece"))
