"""Short codes of vectors: product quantization in whole numbers, with pivots that save distance evaluations.

Components become whole numbers, vectors are cut into equal parts, and each part position gets a
codebook by rounds of assigning parts to their nearest entry and moving entries to the mean of their
parts. Everything that decides is exact integer arithmetic, so results do not depend on how rows are
spread over tasks.

Assignment follows LAESA. The distances from every part to a few fixed pivots are computed once and
stored. In each round only the few distances between pivots and entries are new; by the triangle
inequality their differences to the stored ones are lower bounds of the distance from part to entry.
Entries are tried in the order of their bounds, and those whose bound exceeds the best distance so
far are never evaluated.

A round sends one sum per entry and component from each task; only the finished codebooks reach the driver.

Cases: vectors that are null or empty, or hold null or non-finite components, get no code, and neither do those
with a component of LARGEST or more in size, for which 64-bit sums could overflow, or with another length
than the first vector by id. Rows with equal ids are all coded. Fewer vectors than entries give smaller codebooks.
Rows without an id come last, rows without a label form one class. Other columns, whatever their names, are not read.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import table
from larder.session import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Whole numbers per unit of a component.
SCALE = 4096
LARGEST = 16_384
PIVOTS = 4


def farthest_first(points: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` of the points that lie far from each other, beginning with the first one."""
    chosen, nearest = [0], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < most and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None, :] - others[None, :, :]) ** 2).sum(2).astype(np.float64))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each point the nearest entry (ties to the lower index), the squared distance, and how many distances were evaluated."""
    between = distances(entries, pivots)
    bounds = np.zeros((len(points), len(entries)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - between[None, :, pivot]), out=bounds)
    bounds -= 1e-9 * (1 + bounds + between.max())  # more than square roots can be off
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), len(entries))
    open_rows, evaluated = np.arange(len(points)), 0
    for turn in range(len(entries)):
        entry = order[open_rows, turn]
        hopeful = bounds[open_rows, entry] <= np.sqrt(best[open_rows].astype(np.float64))
        open_rows, entry = open_rows[hopeful], entry[hopeful]  # later bounds are no smaller
        if not len(open_rows):
            break
        evaluated += len(open_rows)
        squares = ((points[open_rows] - entries[entry]) ** 2).sum(1)
        better = (squares < best[open_rows]) | ((squares == best[open_rows]) & (entry < found[open_rows]))
        best[open_rows[better]], found[open_rows[better]] = squares[better], entry[better]
    return found, best, evaluated


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, numbers) of the usable vectors; all have the same length."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    # NaN is larger than all numbers, and a null component makes forall null.
    usable = F.forall(x, lambda v: F.abs(v) < LARGEST) & (F.size(x) > 0)
    rows = vectors.where(usable).select("vec_id", "label", F.transform(x, lambda v: F.floor(v * SCALE).cast("int")).alias("numbers"))
    first = rows.select(F.struct(F.col("vec_id").isNull(), "vec_id", "numbers").alias("v")).agg(F.size(F.min("v").getField("numbers")).alias("size")).first()
    return rows.where(F.size("numbers") == F.lit(first["size"]))


def _parts(column: pd.Series, parts: int) -> np.ndarray:
    """Part position, row, component."""
    return np.stack(column.to_numpy()).astype(np.int64).reshape(len(column), parts, -1).transpose(1, 0, 2)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of `vectors` (vec_id, embedding, label), and the codebooks by part, entry and component.

    The vectors' length must be a multiple of `parts`. Returns vec_id, label, code (two hex digits per part)
    and error (the squared distances to the entries, summed).
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(entries).toPandas()
    if not len(first):
        return spark.createDataFrame([], "vec_id long, label string, code string, error long"), None
    books = _parts(first["numbers"], parts)
    pivots = [farthest_first(book, PIVOTS) for book in books]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = [distances(own, p) for own, p in zip(_parts(batch["numbers"], parts), pivots)]
            yield batch.assign(to_pivots=[*np.concatenate(far, 1)])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    label = kinds["label"]
    rows = stored(rows.mapInPandas(measure, f"vec_id {kinds['vec_id']}, label {label}, numbers array<int>, to_pivots array<double>"), "measured")

    def assigned(batch: pd.DataFrame, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Of each part position: the parts, their entries and squared distances."""
        far, at = np.stack(batch["to_pivots"].to_numpy()), 0
        for own, p, book in zip(_parts(batch["numbers"], parts), pivots, books):
            found, squares, _ = nearest_entries(own, far[:, at:at + len(p)], p, book)
            at += len(p)
            yield own, found, squares

    def sums(books: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for part, (own, found, _) in enumerate(assigned(batch, books)):
                    np.add.at(total[part], found, own)
                    count[part] += np.bincount(found, minlength=books.shape[1])[:, None]
            yield pd.DataFrame({"spot": np.arange(books.size), "total": total.ravel(), "count": count.ravel()})
        return add

    for _ in range(rounds):
        moved = rows.select("numbers", "to_pivots").mapInPandas(sums(books), "spot int, total long, count long")
        # One row per number of the codebooks, whatever the number of vectors.
        new = moved.groupBy("spot").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).where("count > 0").toPandas()
        flat = books.ravel().copy()
        flat[new["spot"]] = new["total"].to_numpy() // new["count"].to_numpy()
        books = flat.reshape(books.shape)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, found, squares = zip(*assigned(batch, books))
            codes = [bytes(c).hex() for c in np.stack(found, 1).astype(np.uint8)]
            yield batch[["vec_id", "label"]].assign(code=codes, error=np.sum(squares, 0))

    return rows.mapInPandas(encode, f"vec_id {kinds['vec_id']}, label {label}, code string, error long"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code for every usable vector of `embeddings`, with its error and that of all vectors of its label."""
    codes, books = vector_codes(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    codes = stored(codes, "codes")
    digest = hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, codes["label"].eqNullSafe(errors["same_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
