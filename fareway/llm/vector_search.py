"""Exact search for the vectors with the largest inner products.

The rows are dealt to routing vectors and stored as M-trees of bounded size.
A query first searches the tree around its nearest routing vector.  What it
finds there limits how far it has to look, so it goes on only to those trees
that can hold something better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.llm.metric_tree import Page, distances, grow, on_sphere, search
from fareway.llm.shipping import ship_by_value
from fareway.workspace import materialize, new_run_dir, read_table

SCALE = 256
BEST = 5
QUERY_EVERY = 50
TREE_ROWS = 16_384
MOST_CELLS = 1024  # routing vectors, which every task holds
BLOCK_QUERIES = 20_000

PAGES = "cell int, piece int, page int, points binary, to_parent binary, items binary, radii binary"
TREE = ["cell", "piece"]


@dataclass(frozen=True)
class VectorIndex:
    """Stored trees: the longest vector's squared length, the vectors' size, and the cells' routing vectors and radii."""

    path: str
    square: float
    size: int
    centres: np.ndarray
    radii: np.ndarray
    best: int


def whole_numbers(vector: Column | str, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is null or has a missing or non-finite one."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    limit = F.lit(float("inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    # Rounding down by the remainder keeps numbers beyond a long's range.
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.when(usable, F.transform(scaled, lambda x: x - F.pmod(x, F.lit(1.0))))


def as_matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    rows = column.to_pylist() if any(n != size for n in column.value_lengths().to_pylist()) else None
    if rows is None:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
    return np.array([row[:size] + [0.0] * (size - len(row)) for row in rows], float).reshape(len(rows), size)


def dealer(centres: np.ndarray, square: float, size: int):
    """The function that finds the cell of every row (id, vector) and its distance to the cell's centre."""

    def deal(batches):
        for batch in batches:
            away = distances(on_sphere(as_matrix(batch.column(1), size), square), centres)
            cell = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(away[np.arange(len(cell)), cell]), *batch.columns],
                ["cell", "away", "vec_id", "vector"],
            )

    return deal


def grower(centres: np.ndarray, square: float, size: int):
    """The function that turns the rows of each tree, which come together, into its pages."""

    def pages_of(key, batches):
        ids = np.concatenate([b.column(2).to_numpy() for b in batches])
        vectors = np.concatenate([as_matrix(b.column(3), size) for b in batches])
        pages = grow(on_sphere(vectors, square), ids, centres[key[0]])
        rows = [
            (*key, n, p.points.tobytes(), p.to_parent.tobytes(), p.items.astype("<i8").tobytes(), None if p.radii is None else p.radii.tobytes())
            for n, p in enumerate(pages)
        ]
        names = [field.split()[0] for field in PAGES.split(", ")]
        kinds = [pa.int32()] * 3 + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def build(batches):
        key, held = None, []
        for batch in batches:
            keys = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    if held and tuple(keys[a].tolist()) != key:
                        yield pages_of(key, held)
                        held = []
                    key = tuple(keys[a].tolist())
                    held.append(batch.slice(a, b - a))
        if held:
            yield pages_of(key, held)

    return build


def build_index(vectors: DataFrame, best: int = BEST, tree_rows: int = TREE_ROWS) -> VectorIndex | None:
    """Store all ``vectors`` (vec_id, vector of whole numbers) for searches of up to ``best`` rows; None if there is no row.

    Of equal vectors only the ``best + 1`` smallest ids can ever be found, so
    no more are stored, however many there are.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    known = vectors.agg(F.max(length).alias("square"), F.max(F.size("vector")).alias("size"), F.count("*").alias("n")).first()
    if not known.n:
        return None
    square, size = known.square or 1.0, known.size
    cells = min(MOST_CELLS, -(-known.n // tree_rows))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).select("vector").collect()
    centres = np.array([row.vector + [0.0] * (size - len(row.vector)) for row in chosen], float).reshape(len(chosen), size)
    centres = np.unique(on_sphere(centres, square), axis=0)

    same = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = vectors.select("vec_id", "vector", same.alias("place")).where(F.col("place") <= best + 1)
    dealt = materialize(
        few.select("vec_id", "vector").mapInArrow(
            dealer(centres, square, size), "cell int, away double, vec_id long, vector array<double>"
        ),
        f"{folder}/dealt",
    )
    cell = dealt.groupBy("cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / tree_rows).alias("pieces"))
    cell = materialize(cell, f"{folder}/cells")  # a row for each routing vector
    pieces = dealt.join(F.broadcast(cell), "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), "pieces").cast("int").alias("piece"), "vec_id", "vector"
    )
    grouped = pieces.repartition(*TREE).sortWithinPartitions(*TREE)
    grouped.mapInArrow(grower(centres, square, size), PAGES).write.parquet(f"{folder}/pages")
    radii = np.full(len(centres), -np.inf)  # a centre without rows is never visited
    for row in cell.collect():
        radii[row.cell] = row.radius
    return VectorIndex(f"{folder}/pages", square, size, centres, radii, best)


def router(index: VectorIndex, first: bool):
    """The function that sends queries (id, vector, reach) to their nearest cell, or to all within reach."""
    centres, radii, size, slack = index.centres, index.radii, index.size, 1e-6 * np.sqrt(index.square)

    def route(batches):
        for batch in batches:
            points = np.column_stack([as_matrix(batch.column(1), size), np.zeros(len(batch))])
            away = distances(points, centres)
            if first:
                row, cell = np.arange(len(batch)), np.where(np.isfinite(radii), away, np.inf).argmin(axis=1)
            else:
                row, cell = np.nonzero(away - radii <= batch.column(2).to_numpy()[:, None] + slack)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), *batch.take(pa.array(row)).columns], ["cell", "query_id", "vector", "reach"]
            )

    return route


def searcher(index: VectorIndex):
    """The function that answers the queries of each tree, which come after its pages."""
    centres, square, size, k = index.centres, index.square, index.size, index.best

    def answer(batches):
        tree, pages = None, {}
        for batch in batches:
            found = []
            names = batch.schema.names
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                row = dict(zip(names, row))
                key = row["cell"], row["piece"], row["block"]
                if key != tree:
                    tree, pages = key, {}
                if row["page"] >= 0:
                    points = np.frombuffer(row["points"]).reshape(-1, size + 1)
                    radii = None if row["radii"] is None else np.frombuffer(row["radii"])
                    pages[row["page"]] = Page(points, np.frombuffer(row["to_parent"]), np.frombuffer(row["items"], "<i8"), radii)
                elif pages:
                    query = np.array(row["vector"] + [0.0] * (size - len(row["vector"])))
                    hits = search(pages, centres[key[0]], query, row["query_id"], k, square, row["reach"])
                    found += [(row["query_id"], vec_id, score) for score, vec_id in hits]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return answer


def nearest_rows(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """(query_id, rank, vec_id, score): the best rows of the index for every query (query_id, vector of whole numbers).

    A row with the query's own id is left out.  Ties go to the smaller
    vec_id.  Scores beyond a long's range count as its largest or smallest.
    """
    spark, folder = queries.sparkSession, new_run_dir(queries.sparkSession, "search")
    queries = materialize(queries.select("query_id", "vector"), f"{folder}/queries")
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    pages = spark.read.parquet(index.path)
    trees = pages.where("page = 0").select(*TREE)
    with_pages = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    routed = "cell int, query_id long, vector array<double>, reach double"

    def answers(queries: DataFrame) -> DataFrame:
        """What the queries (cell, piece, query_id, vector, reach) find in their trees."""
        placed = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
        both = with_pages.unionByName(placed.withColumn("page", F.lit(-1)), allowMissingColumns=True)
        order = [*TREE, "block", F.col("page") < 0]
        return both.repartition(*TREE, "block").sortWithinPartitions(*order).mapInArrow(
            searcher(index), "query_id long, vec_id long, score long"
        )

    endless = queries.withColumn("reach", F.lit(float("inf")))
    home = endless.mapInArrow(router(index, True), routed).withColumn("piece", F.lit(0))
    found = materialize(answers(home), f"{folder}/found")
    # Distance to the last of enough rows found so far.
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    last = found.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(F.col("n") >= index.best)
    reach = F.sqrt(F.greatest(length + index.square - 2 * F.col("score"), F.lit(0.0)))
    limited = queries.join(last, "query_id", "left").select(
        "query_id", "vector", F.coalesce(reach, F.lit(float("inf"))).alias("reach")
    )
    onward = limited.mapInArrow(router(index, False), routed).join(trees, "cell")
    seen = home.select("query_id", "cell", "piece")
    rest = answers(onward.join(seen, ["query_id", *TREE], "left_anti"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.unionByName(rest).withColumn("rank", place).where(F.col("rank") <= index.best)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_vectors(
    vectors: DataFrame, every: int = QUERY_EVERY, best: int = BEST, scale: int = SCALE, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) whose id ``every`` divides, the ``best`` others by inner product.

    Components are scaled and rounded down to whole numbers first.  Rows
    without an id, and vectors that are null or hold a null or non-finite
    component, take no part; shorter vectors count as ending in zeros.  Rows
    that repeat an id count once, with the smallest vector.  Other columns are
    ignored; an empty table gives an empty result.
    """
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers("embedding", scale).alias("vector"))
    usable = whole.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usable = materialize(usable, new_run_dir(vectors.sparkSession, "whole"))
    index = build_index(usable, best, tree_rows)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return nearest_rows(index, usable.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id"))


def embeddings_nearest(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth row."""
    return search_vectors(read_table(spark, root, "embeddings"))


ship_by_value(__name__)
