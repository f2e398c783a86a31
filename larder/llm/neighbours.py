"""Nearest neighbours by inner product along shifted space-filling curves.

The vectors are rotated at random, and each curve orders them by the Hilbert index of
a few of the rotated coordinates, shifted by its own offset. A query is compared with the
vectors near its place on each curve; the candidates of all curves merge, and their exact
inner products decide.

How far to look depends on the data. Exact neighbours of a bounded sample of queries show how
far apart neighbours lie on the curve that brings them closest, and the window is the distance
that holds the wanted share of them. On clustered vectors it is a small part of a curve. On vectors
without structure it grows until most of the table is compared, since no order helps there. Queries
that find too few vectors search again with wider windows, in the end among all vectors.

Cases: vectors that are null, empty, zero or hold null or non-finite components take no part,
nor do rows without an id or vectors of a length other than the most common one. Of several rows with
one id, the largest vector counts. Ties go to the smaller id. With few vectors every query gets all others.
Repeated rows count once, an empty table gives an empty result, and other columns are not read.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.inputs import table
from larder.session import stored

CURVES = 16
COORDINATES = 4
BITS = 12
#: Share of true neighbours that the windows of the sampled queries must hold.
WINDOW_RECALL = 0.96
SAMPLED_QUERIES = 200
#: Vectors between two quantiles of a curve in large tables. Ranges are at least two quantiles long.
ROWS_PER_MARK = 5000
#: Candidates, and queries, compared in one block at most, on average over the parts of a range.
BLOCK = 50_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of grid cells (rows of integers below 2**bits) on the Hilbert curve.

    Walks down the levels of the curve and keeps, for each row, how the current sub-cube is
    reflected and rotated: the Gray code of the corner gives the place on that level.
    """
    rows, dims = cells.shape
    entry, turn = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    index, full = np.zeros(rows, np.int64), (1 << dims) - 1

    def rotated(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        return ((x >> by) | (x << (dims - by))) & full

    for level in range(bits - 1, -1, -1):
        corner = sum(((cells[:, d] >> level) & 1) << d for d in range(dims))
        place = rotated(corner ^ entry, (turn + 1) % dims)
        for shift in (1, 2, 4, 8):  # from the Gray code to the number
            place ^= place >> shift
        index = (index << dims) | place
        before = np.maximum(0, (place - 1) // 2 * 2)
        start = np.where(place == 0, 0, before ^ (before >> 1))
        odd = np.where(place % 2 == 1, place, np.maximum(place - 1, 0))
        step = np.where(place == 0, 0, np.log2((~odd & (odd + 1)).clip(1)).astype(np.int64)) % dims
        entry ^= rotated(start, (dims - (turn + 1) % dims) % dims)
        turn = (turn + step + 1) % dims
    return index


def _curves(width: int, scale: float, seed: int = 11):
    """A function from vectors to their places on every curve."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
    shifts = rng.uniform(0, 1, (CURVES, COORDINATES))

    def places(vectors: np.ndarray) -> np.ndarray:
        turned = vectors @ rotation / scale  # most coordinates lie between -3 and 3
        out = np.empty((len(vectors), CURVES), np.int64)
        for curve in range(CURVES):
            some = turned[:, [(curve * COORDINATES + i) % width for i in range(COORDINATES)]]
            cells = ((some + 3 + shifts[curve]) / 7 * (1 << BITS)).clip(0, (1 << BITS) - 1).astype(np.int64)
            out[:, curve] = hilbert_index(cells, BITS)
        return out

    return places


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, most: int) -> pd.DataFrame:
    """Each query's best rows, without the query itself, by exact inner product and then by id."""
    out = []
    for at in range(0, len(queries), 256):
        some, ids = queries[at:at + 256], query_ids[at:at + 256]
        near = some @ rows.T
        near[ids[:, None] == row_ids] = -np.inf
        last = np.partition(near, -most, axis=1)[:, -most] if near.shape[1] > most else np.full(len(some), -np.inf)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0)))
        for n, (query, row) in enumerate(zip(some, near)):
            found = np.flatnonzero((row >= last[n] - slack[n]) & (row > -np.inf))
            score = (rows[found] * query).sum(1)  # the same sum for equal vectors, which a matrix product doesn't promise
            order = np.lexsort((row_ids[found], -score))[:most]
            out.append(pd.DataFrame({"query_id": ids[n], "vec_id": row_ids[found[order]], "score": score[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": query_ids, "vec_id": query_ids, "score": 0.0})[:0]


def _parts(rows: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range of each curve, into how many parts its candidates and the queries that look into it are cut.

    Equal vectors share one place on every curve, so one range can hold most of a table.
    """
    around = np.pad(queries, ((0, 0), (1, 1)))
    return -(-rows // BLOCK), -(-(around[:, :-2] + queries + around[:, 2:]) // BLOCK)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the rows that can take part."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (common["n"] if common else 0))
    return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def nearest(vectors: DataFrame, is_query: Column, most: int = 20) -> DataFrame:
    """The `most` nearest rows found for each query row: (query_id, rank, vec_id, score)."""
    spark, found_type = vectors.sparkSession, "query_id long, vec_id long, score double"
    rows = stored(usable(vectors), "vectors")
    width, total, scale = rows.agg(F.max(F.size("embedding")), F.count("*"), F.avg(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    places = _curves(width, (scale / width) ** 0.5)

    @F.pandas_udf("array<long>")
    def place(column: pd.Series) -> pd.Series:
        return pd.Series(list(places(_matrix(column)))) if len(column) else pd.Series([], dtype=object)

    placed = stored(rows.withColumn("place", place("embedding")).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "placed")
    # Places become shares of the table through quantiles of each curve, which are as many as the table needs.
    marked = max(1000, total // ROWS_PER_MARK)
    steps = [i / marked for i in range(marked + 1)]
    wide = placed.select(*[F.col("place")[c].alias(f"c{c}") for c in range(CURVES)])
    marks = np.array(wide.agg(*[F.percentile_approx(c, steps, 10 * marked) for c in wide.columns]).first(), np.int64)

    def shares(column: pd.Series) -> np.ndarray:
        spots = np.stack(column.to_numpy())
        return np.stack([(np.searchsorted(m, s, "left") + np.searchsorted(m, s, "right")) / (2 * marked + 2) for m, s in zip(marks, spots.T)], 1)

    # Exact neighbours of a few queries show how wide the windows must be.
    sample = placed.where("is_query").orderBy(F.xxhash64("vec_id")).limit(SAMPLED_QUERIES).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    some, some_ids = _matrix(sample["embedding"]), sample["vec_id"].to_numpy()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _best(some, some_ids, _matrix(batch["embedding"]), batch["vec_id"].to_numpy(), most)

    exact = _ranked(placed.select("vec_id", "embedding").mapInPandas(scan, found_type), most)
    pairs = exact.join(placed.select("vec_id", "place"), "vec_id").select("query_id", "place").toPandas()
    own = dict(zip(some_ids, shares(sample["place"])))
    apart = np.abs(np.stack([own[q] for q in pairs["query_id"]]) - shares(pairs["place"])).min(1) if len(pairs) else np.ones(1)
    window = float(np.quantile(apart, WINDOW_RECALL)) + 2 / marked

    # Each curve is cut into ranges as long as the window; a query looks into its own and its neighbours.
    ranges, wanted = max(1, int(1 / window)), min(most, total - 1)
    found = stored(_search(placed, shares, ranges, most), "neighbours")
    while ranges > 1:
        enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= wanted).select("vec_id")
        short = placed.where("is_query").select("vec_id").join(enough, "vec_id", "left_anti")
        if short.isEmpty():
            break
        ranges //= 4
        again = placed.join(short.withColumn("short", F.lit(True)), "vec_id", "left").withColumn("is_query", F.coalesce("short", F.lit(False))).drop("short")
        found = found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
        found = stored(found.unionByName(_search(again, shares, max(1, ranges), most)), "neighbours")
    return found


def _search(placed: DataFrame, shares: Callable[[pd.Series], np.ndarray], ranges: int, most: int) -> DataFrame:
    """The best rows for each query of `placed`, from its own range and the two beside it on every curve."""
    spark = placed.sparkSession

    def spots(column: pd.Series) -> np.ndarray:
        return np.minimum((shares(column) * ranges).astype(np.int64), ranges - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = np.zeros((2, CURVES, ranges), np.int64)
        for batch in batches:
            if len(batch):
                at = np.arange(CURVES), spots(batch["place"])
                np.add.at(sizes[0], at, 1)
                np.add.at(sizes[1], at, batch["is_query"].to_numpy(np.int64)[:, None])
        curve, spot = np.nonzero(sizes[0])
        yield pd.DataFrame({"curve": curve, "spot": spot, "n": sizes[0][curve, spot], "queries": sizes[1][curve, spot]})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                curve = np.tile(np.arange(CURVES), len(batch))
                again = np.repeat(np.arange(len(batch)), CURVES)
                rows = batch.iloc[again][["vec_id", "embedding"]]
                yield rows.assign(curve=curve, spot=spots(batch["place"]).ravel())

    counted = placed.select("place", "is_query").mapInPandas(count, "curve int, spot long, n long, queries long")
    counted = counted.groupBy("curve", "spot").agg(F.sum("n").alias("n"), F.sum("queries").alias("queries")).toPandas()
    sizes = np.zeros((2, CURVES, ranges), np.int64)
    sizes[:, counted["curve"], counted["spot"]] = counted[["n", "queries"]].to_numpy().T
    parts, query_parts = _parts(*sizes)
    curve, spot = np.nonzero(parts * query_parts)
    cut = spark.createDataFrame(
        list(zip(curve.tolist(), spot.tolist(), parts[curve, spot].tolist(), query_parts[curve, spot].tolist())),
        "curve int, spot long, parts int, query_parts int")
    cut = F.broadcast(cut)  # one row for each range, of which there is one for thousands of vectors

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def one_of(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    # Queries go to three ranges of each curve, so that the many other vectors need to go to one only.
    dealt_type = "vec_id long, embedding array<double>, curve int, spot long"
    asks = placed.where("is_query").mapInPandas(deal, dealt_type).withColumn(
        "spot", F.explode(F.array(F.col("spot") - 1, F.col("spot"), F.col("spot") + 1)))
    asks = asks.join(cut, ["curve", "spot"]).select(
        "curve", "spot", "vec_id", "embedding", one_of("query_parts").alias("query_part"), every("parts").alias("part"))
    looks = placed.mapInPandas(deal, dealt_type).join(cut, ["curve", "spot"]).select(
        "curve", "spot", "vec_id", "embedding", one_of("parts").alias("part"), every("query_parts").alias("query_part"))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(_matrix(queries["embedding"]), queries["vec_id"].to_numpy(), _matrix(rows["embedding"]), rows["vec_id"].to_numpy(), most)

    key = ["curve", "spot", "part", "query_part"]
    return _ranked(asks.groupBy(*key).cogroup(looks.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double"), most)


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
