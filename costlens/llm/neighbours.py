"""Approximate nearest neighbours on a graph built by NN-descent.

The graph links every vector to near ones. It starts from blocks of vectors that
follow each other along random directions. Each round of NN-descent then lets a
vector's neighbours meet, since a neighbour of a neighbour is likely to be a
neighbour too, and keeps the nearest links. Links that met before are not compared
again. Rounds go on until hardly any link changes, so their number follows the
table and not a setting.

Queries search the graph greedily: they look at all links of the near vectors that
they know, and keep the nearest, until no link leads to a nearer one.

A vector travels as one row with its links, so a round takes three shuffles and a
step of the search two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.ranking import number_rows
from costlens.llm.vectors import QueryChunk, query_chunks, usable
from costlens.session import materialize

# Neighbours that the graph keeps for each vector.
DEGREE = 20
# Links to a vector that a round looks at beside the vector's own links.
INCOMING = 12
# Neighbours that each member of a neighbourhood is offered in a round.
OFFERS = 8
# The graph is done when no more than this share of its links is new.
SETTLED = 0.01
# Random directions for the first graph, and vectors compared at a time.
DIRECTIONS = 6
BLOCK = 2048
# Nearest vectors that a search keeps, and whose links it follows.
BEAM = 128

# A vector with its links, nearest first, and whether each is new. Offers of links come
# as rows without a vector.
LINKS = "others array<long>, gaps array<float>, fresh array<boolean>"


def _matrix(column: pa.Array, rows: int, kind: type = np.float32) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of `left` and of `right`, also for stacks of both."""
    a, b = (np.einsum("...ij,...ij->...i", x, x) for x in (left, right))
    return np.maximum(a[..., :, None] + b[..., None, :] - 2 * (left @ np.swapaxes(right, -1, -2)), 0)


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Lists of the given lengths, filled with `values` one after another."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted `batches` again, such that no value of the first column is torn apart."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if len(batch):
            groups = batch.column(0).to_numpy()
            end = int(np.searchsorted(groups, groups[-1]))
            if end:
                yield batch.slice(0, end)
            rest = batch.slice(end)
    if rest is not None and len(rest):
        yield rest


def _flat_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, other, gap and freshness of every link in a batch of (node, vector, *LINKS)."""
    row = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
    return row, *(batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3, 4))


def _best_links(
    node: np.ndarray, other: np.ndarray, gap: np.ndarray, fresh: np.ndarray, many: int
) -> tuple[np.ndarray, ...]:
    """The `many` nearest links of each node in order, each once; a link known already is not fresh."""
    order = np.lexsort((fresh, other, node))
    node, other, gap, fresh = node[order], other[order], gap[order], fresh[order]
    first = np.r_[True, (node[1:] != node[:-1]) | (other[1:] != other[:-1])][: len(node)] & (node != other)
    node, other, gap, fresh = node[first], other[first], gap[first], fresh[first]
    order = np.lexsort((other, gap, node))
    node, other, gap, fresh = node[order], other[order], gap[order], fresh[order]
    keep = np.arange(len(node)) - np.searchsorted(node, node) < many
    return node[keep], other[keep], gap[keep], fresh[keep]


def _merge(rows: DataFrame, degree: int, kind: str) -> DataFrame:
    """One row per vector with its `degree` nearest links, out of vectors and offers of links."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            nodes = batch.column(0).to_numpy()
            row, other, gap, fresh = _flat_links(batch)
            node, other, gap, fresh = _best_links(nodes[row], other, gap, fresh, degree)
            own = batch.filter(batch.column(1).is_valid())
            ids = own.column(0).to_numpy()
            counts = np.searchsorted(node, ids, "right") - np.searchsorted(node, ids)
            yield pa.RecordBatch.from_arrays(
                [own.column(0), own.column(1), *(_lists(counts, values) for values in (other, gap, fresh))],
                names=["node", "vector", "others", "gaps", "fresh"],
            )

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(merged, f"node long, vector {kind}, {LINKS}")


def first_graph(vectors: DataFrame, size: int, degree: int, directions: int, seed: int = 7) -> DataFrame:
    """Every vector with its nearest neighbours inside blocks along random directions.

    `vectors` has node and vector, all of `size` components. A block holds BLOCK
    vectors that follow each other, wherever Spark keeps them.
    """
    axes = np.random.default_rng(seed).normal(size=(directions, size))
    kind = vectors.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = _matrix(batch.column(1), len(batch)) @ axes.T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(np.full(len(batch), directions), along.ravel())], names=["node", "along"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            blocks, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            table = _matrix(batch.column(2), len(batch))
            edges = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True])
            for start, end in zip(edges, edges[1:], strict=False):
                near = min(degree, end - start - 1)
                if near:
                    apart = _squares(table[start:end], table[start:end])
                    np.fill_diagonal(apart, np.inf)
                    best = np.argpartition(apart, near - 1, axis=1)[:, :near]
                    counts = np.full(end - start, near)
                    yield _offers(
                        nodes[start:end], counts, nodes[start:end][best].ravel(), np.take_along_axis(apart, best, 1).ravel()
                    )

    placed = vectors.mapInArrow(place, "node long, along array<double>")
    ordered = number_rows(
        placed.select("node", F.posexplode("along").alias("direction", "along")), "direction", "along", "node"
    )
    total = max(vectors.count(), 1)
    # Every direction has `total` places in a row, which its blocks share evenly.
    many = -(-total // BLOCK)
    block = F.expr(f"direction * {many}L + (place - direction * {total}L) * {many}L div {total}L")
    blocks = ordered.select("node", block.alias("block")).join(vectors, "node")
    offers = (
        blocks.select("block", "node", "vector")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(compare, f"node long, {LINKS}")
    )
    return _merge(_alone(vectors).unionByName(offers, allowMissingColumns=True), degree, kind)


def _alone(vectors: DataFrame) -> DataFrame:
    """Vectors without links."""
    return vectors.selectExpr(
        "node", "vector", "cast(array() AS array<long>) others", "cast(array() AS array<float>) gaps",
        "cast(array() AS array<boolean>) fresh",
    )


def _offers(node: np.ndarray, counts: np.ndarray, other: np.ndarray, gap: np.ndarray) -> pa.RecordBatch:
    columns = [_lists(counts, x) for x in (other, gap.astype(np.float32), np.ones(len(other), bool))]
    return pa.RecordBatch.from_arrays([pa.array(node), *columns], names=["node", "others", "gaps", "fresh"])


def with_incoming(graph: DataFrame, incoming: int, degree: int) -> DataFrame:
    """Every vector of `graph` with its own links and its nearest `incoming` ones."""
    kind = graph.schema["vector"].dataType.simpleString()
    link = F.explode(F.arrays_zip("others", "gaps", "fresh")).alias("link")
    asked = graph.select("node", link).selectExpr(
        "link.others AS node", "array(node) AS others", "array(link.gaps) AS gaps", "array(link.fresh) AS fresh"
    )
    return _merge(graph.unionByName(asked, allowMissingColumns=True), degree + incoming, kind)


def descend(graph: DataFrame, degree: int, incoming: int, offers: int) -> DataFrame:
    """One round of NN-descent: the members of each neighbourhood meet, the nearest links stay."""
    kind = graph.schema["vector"].dataType.simpleString()
    width = degree + incoming

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector goes to those that it is linked with."""
        for batch in batches:
            row, middle, gap, fresh = _flat_links(batch)
            counts = batch.column(2).value_lengths().to_numpy()
            gaps = np.full((len(batch), degree), np.inf, np.float32)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            own = place < degree
            gaps[row[own], place[own]] = gap[own]
            # An offer is only worth making if it beats the farthest link, or fills a gap.
            farthest = gaps[:, -1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(middle), pa.array(gap), pa.array(batch.column(0).to_numpy()[row]),
                    pa.array(farthest[row]), pa.array(fresh), batch.column(1).take(pa.array(row)),
                ],
                names=["middle", "gap", "node", "farthest", "fresh", "vector"],
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            middle, nodes, farthest, fresh = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            table = _matrix(batch.column(4), len(batch))
            groups, first, many = np.unique(middle, return_index=True, return_counts=True)
            changed = np.add.reduceat(fresh, first, dtype=np.int64) > 0
            first, many = first[changed & (many > 1)], many[changed & (many > 1)]
            for at in range(0, len(first), 512):
                start, count = first[at : at + 512], many[at : at + 512]
                # Neighbourhoods as one stack; rows past a neighbourhood's end are void.
                place = start[:, None] + np.arange(width)
                void = np.arange(width) >= count[:, None]
                place[void] = 0
                apart = _squares(table[place], table[place])
                apart[np.broadcast_to(void[:, None, :], apart.shape)] = np.inf
                apart[:, np.arange(width), np.arange(width)] = np.inf
                apart[~(fresh[place][:, :, None] | fresh[place][:, None, :])] = np.inf
                best = np.argpartition(apart, offers, axis=2)[:, :, :offers]
                gap = np.take_along_axis(apart, best, 2)
                better = (gap < farthest[place][:, :, None]) & ~void[:, :, None]
                other = nodes[np.take_along_axis(np.broadcast_to(place[:, None, :], apart.shape), best, 2)]
                counts = better.sum(axis=2)
                some = counts > 0
                yield _offers(nodes[place[some]], counts[some], other[better], gap[better])

    nearest = Window.partitionBy("middle").orderBy("gap", "node")
    met = (
        with_incoming(graph, incoming, degree)
        .mapInArrow(introduce, f"middle long, gap float, node long, farthest float, fresh boolean, vector {kind}")
        .withColumn("_n", F.row_number().over(nearest))
        .where(F.col("_n") <= width)
        .select("middle", "node", "farthest", "fresh", "vector")
    )
    known = graph.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
    return _merge(known.unionByName(met.mapInArrow(meet, f"node long, {LINKS}"), allowMissingColumns=True), degree, kind)


def build_graph(
    vectors: DataFrame, size: int, degree: int = DEGREE, directions: int = DIRECTIONS, settled: float = SETTLED
) -> DataFrame:
    """Every vector (node, vector) with links to about its `degree` nearest."""
    graph = materialize(first_graph(vectors, size, degree, directions), "graph")
    while True:
        fresh = F.sum(F.size(F.filter("fresh", lambda x: x)))
        new, links = graph.agg(F.coalesce(fresh, F.lit(0)), F.coalesce(F.sum(F.size("others")), F.lit(0))).first()
        if new <= settled * links:
            return graph
        graph = materialize(descend(graph, degree, INCOMING, OFFERS), "graph")


def search_graph(graph: DataFrame, chunk: QueryChunk, starts: DataFrame, beam: int = BEAM) -> DataFrame:
    """The `beam` nearest vectors that greedy search finds for each query: query, node, apart.

    `graph` has node, vector and the links to follow; `starts` has (query, node) to
    begin with, where query is a row number of the chunk.
    """
    shared = graph.sparkSession.sparkContext.broadcast(chunk.matrix)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query = batch.column(0).to_numpy()
            gap = shared.value[query] - _matrix(batch.column(2), len(batch), np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.sqrt((gap * gap).sum(axis=1))), batch.column(3)],
                names=["query", "node", "apart", "others"],
            )

    def keep_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of each query, and without a distance what their links lead to."""
        for batch in _whole_groups(batches):
            queries, nodes, aparts = (batch.column(i).to_numpy() for i in range(3))
            edges = np.flatnonzero(np.r_[True, queries[1:] != queries[:-1], True])
            new = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
            kept = []
            for start, end in zip(edges, edges[1:], strict=False):
                order = start + np.lexsort((nodes[start:end], aparts[start:end]))[:beam]
                links = batch.column(3).take(pa.array(order[new[order]])).flatten().to_numpy()
                ahead = np.setdiff1d(links, nodes[start:end])
                far = np.full(len(ahead), np.nan)
                kept.append((np.full(len(order) + len(ahead), queries[start]), np.r_[nodes[order], ahead], np.r_[aparts[order], far]))
            query, node, apart = map(np.concatenate, zip(*kept, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(node), pa.array(apart, from_pandas=True)], names=["query", "node", "apart"]
            )

    found = materialize(starts.selectExpr("query", "node", "cast(null AS double) apart"), "beam")
    while found.where("apart IS NULL").head(1):
        ahead = found.where("apart IS NULL").select("query", "node").join(graph, "node")
        met = ahead.select("query", "node", "vector", "others").mapInArrow(
            measure, "query int, node long, apart double, others array<long>"
        )
        known = found.where("apart IS NOT NULL")
        rows = known.unionByName(met, allowMissingColumns=True).repartition("query").sortWithinPartitions("query")
        found = materialize(rows.mapInArrow(keep_nearest, "query int, node long, apart double"), "beam")
    return found


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = BEAM,
) -> DataFrame:
    """About the k nearest rows, by Euclidean distance, of each row where `is_query` holds.

    Returns query_id, rank (from 1), vec_id and score, the exact distance; ties
    go to the smaller id. A row is never its own result. Vectors that are null,
    empty, zero or hold null or non-finite components take no part, and only
    vectors of one length are compared. A query with fewer than k candidates
    gets them all.
    """
    spark = vectors.sparkSession
    clean = materialize(
        vectors.where(usable(vector, zero=False)).select(
            F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query")
        ).where("id IS NOT NULL"),
        "vectors",
    )
    # Equal vectors are one node of the graph. Of its rows, no result needs
    # more than the k smallest ids beside the query's own.
    smallest = Window.partitionBy("vector").orderBy("id")
    rows = clean.select("id", "vector").withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= k + 1)
    classes = materialize(
        rows.groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_set("id")).alias("ids")),
        "classes",
    )
    answers = None
    graphs: dict[int, DataFrame] = {}
    degree = max(DEGREE, 2 * k)
    for chunk in query_chunks(clean.where("is_query").select("id", "vector")):
        size = chunk.matrix.shape[1]
        if size not in graphs:
            same = classes.where(F.size("vector") == size).select("node", "vector")
            graph = with_incoming(build_graph(same, size, degree), INCOMING, degree)
            graphs[size] = materialize(graph.select("node", "vector", "others"), "graph")
        names = spark.createDataFrame([(n, int(i)) for n, i in enumerate(chunk.ids)], "query int, query_id long")
        own = clean.join(F.broadcast(names), F.col("id") == F.col("query_id")).select("query", "vector")
        starts = own.join(classes, "vector").select("query", "node")
        near = search_graph(graphs[size], chunk, starts, max(beam, 2 * k))
        ranked = (
            near.join(classes.select("node", "ids"), "node")
            .select("query", "apart", F.explode("ids").alias("vec_id"))
            .join(F.broadcast(names), "query")
            .where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("apart", "vec_id")))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("apart").alias("score"))
        )
        answers = ranked if answers is None else answers.unionByName(ranked)
    if answers is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return answers
