"""Near-duplicate removal by one-permutation MinHash.

A document is the set of its four-word shingles; words are what stands between ASCII white space,
with A-Z in lower case. Two documents are linked if their sets have a Jaccard similarity of at
least 0.8, and connected documents form a group, of which the one with the smallest doc_id stays.

One hash per shingle gives the whole signature: the hash range is cut into bins, each bin keeps its
smallest hash, and an empty bin borrows from the first filled one in an order of its own (optimal
densification). Neighbouring bins form bands. Documents that agree in a whole band meet in a bucket, where
all are compared with the bucket's first document only, so that candidates grow with the number of
documents and not with the square of a bucket. Every candidate is verified on the full sets.

A bucket whose documents are all connected by then is done. In the others, documents of different
groups may still be similar to each other without being similar to the first one. Each is compared with the few that
its signature agrees with best, which connects most of them; only then are all pairs verified that still
belong to different groups and may be similar by their signatures, found in blocks of bounded size.

Cases: a null text counts as empty. Texts with fewer than four words have one shingle, all their
words. Texts without a word are linked to nothing. Repeated rows are copies of each other, of which one
stays; rows without a doc_id come last. Texts of any length are read whole. Other columns, whatever
their names, are not read. An empty table gives an empty result.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import components
from larder.llm.inputs import table, with_row_ids
from larder.llm.words import WordRows, kept
from larder.session import stored

WORDS = 4
#: Per cent of the union that the intersection must reach.
SIMILAR = 80
#: A pair at the threshold shares one of 25 bands of 5 bins with a probability of 0.99995.
BANDS, BINS = 25, 5
#: Bins of the signature that estimates how similar two documents are. It keeps two bits of each bin, so that bins with different
#: hashes agree by chance in one of four. Similar documents agree in more bins than AGREEING: the 0.85 expected at the threshold,
#: less five standard deviations.
SKETCH, AGREEING = 1024, 0.794
#: Documents compared with one centre, or with each other, in one piece of work.
STAR, BLOCK = 500, 2000
#: Documents of other groups that each one is compared with before all that are left.
NEAREST = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in words), np.uint64)


def shingles(texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    known = kept("byte words", lambda: WordRows(_word_hashes))
    # Bytes are split at ASCII white space and lowered in A-Z only.
    for numbers in known.texts((t or "").encode("utf-8", "surrogatepass").lower() for t in texts):
        hashes = known.rows[numbers]
        wide = min(WORDS, len(hashes))
        total = np.full(len(hashes) - wide + 1 if wide else 0, wide, np.uint64)
        for i in range(wide):
            total = (total ^ (total >> np.uint64(32))) * _MIX + hashes[i:i + len(total)]
        yield np.unique((total ^ (total >> np.uint64(29))) * _MIX)


def _lenders(bins: int) -> np.ndarray:
    """For each bin, the order in which it asks all bins for a value."""
    rng = np.random.default_rng(1)
    return np.stack([rng.permutation(bins) for _ in range(bins)])


def signature(shingle_set: np.ndarray, lenders: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, borrowed where the bin is empty. The set must not be empty."""
    bins = len(lenders)
    spots = ((shingle_set >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(spots, prepend=np.uint64(bins)))  # hashes are sorted, and so are their bins
    filled, least = np.zeros(bins, bool), np.zeros(bins, np.uint64)
    filled[spots[first]], least[spots[first]] = True, shingle_set[first]
    empty = np.flatnonzero(~filled)
    least[empty] = least[lenders[empty, filled[lenders[empty]].argmax(1)]]
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A key per band of each signature."""
    bands = signatures.reshape(-1, BANDS, BINS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(BINS):
        key = (key ^ (key >> np.uint64(31))) * _MIX + bands[:, :, i]
    return key.view(np.int64)


def summary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Size and digest of each text's shingle set, and its band keys."""
    lenders = _lenders(BANDS * BINS)
    for texts in batches:
        sets = list(shingles(texts))
        signs = np.stack([signature(s, lenders) if len(s) else np.zeros(len(lenders), np.uint64) for s in sets])
        yield pd.DataFrame({
            "n_shingles": [*map(len, sets)], "set": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "bands": [*band_keys(signs)]})


def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A long signature of each text: the first bit of every bin, then the second of every bin. The texts must have words."""
    lenders = _lenders(SKETCH)
    # Each bin has a factor of its own, because bins that borrow the same hash must not all agree by the same chance.
    factors = np.random.default_rng(2).integers(0, 1 << 64, SKETCH, np.uint64) | np.uint64(1)
    for texts in batches:
        hashes = (signature(s, lenders) * factors for s in shingles(texts))
        yield pd.Series([np.packbits([h >> np.uint64(63), h >> np.uint64(62) & np.uint64(1)]).tobytes() for h in hashes])


def _sketches(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), SKETCH // 32)


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of bins in which the signatures of each row agree."""
    first, second = np.split(a ^ b, 2, axis=1)
    return 1 - np.bitwise_count(first | second).sum(1, dtype=np.int64) / SKETCH


def may_be_similar(n_a: pd.Series, n_b: pd.Series, sketch_a: pd.Series, sketch_b: pd.Series) -> pd.Series:
    """Whether the sizes and signatures of two sets allow for the wanted similarity."""
    sizes = 100 * np.minimum(n_a, n_b) >= SIMILAR * np.maximum(n_a, n_b)
    return sizes & (agreement(_sketches(sketch_a), _sketches(sketch_b)) >= AGREEING)


def _in_parts(df: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Add `part` and `parts`: the members of each group, cut by a hash into parts of about `most`."""
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    return df.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(member), "parts").cast("int"))


def _tasks(df: DataFrame, rows: int) -> int:
    return df.count() // rows + 1


def compare_stars(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of each star in (a, part, b, text), where the centre is the row with a = b."""
    rows = rows.sort_values(["a", "part"], ignore_index=True)
    sets = list(shingles(rows["text"]))
    sizes = np.array([*map(len, sets)])
    a, b = rows["a"].to_numpy(), rows["b"].to_numpy()
    linked = np.zeros(len(rows), bool)
    starts = np.flatnonzero((rows[["a", "part"]].diff() != 0).any(axis=1))
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        centre = sets[start + int(np.argmax(a[start:end] == b[start:end]))]
        for i in range(start, end):
            spots = np.minimum(np.searchsorted(centre, sets[i]), len(centre) - 1)
            shared = np.count_nonzero(centre[spots] == sets[i])
            linked[i] = a[i] != b[i] and 100 * shared >= SIMILAR * (len(centre) + sizes[i] - shared)
    return rows.loc[linked, ["a", "b"]]


def verify(edges: DataFrame, members: DataFrame) -> DataFrame:
    """The edges (a, b) whose documents are similar, judged on the full shingle sets.

    Each centre `a` meets its neighbours in parts, so a centre with very many of them is no single task.
    """
    # Stored, because each is read more than once below.
    stars = stored(_in_parts(stored(edges, "edges"), "a", "b", STAR), "star-parts")
    centres = stars.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("b")).distinct()
    rows = stored(stars.select("a", "part", "b").union(centres), "stars")
    texts = rows.join(members.select(F.col("row_id").alias("b"), "text"), "b")
    task = F.pmod(F.xxhash64("a", "part"), F.lit(_tasks(rows, 2000)))
    return texts.groupBy(task.alias("task")).applyInPandas(lambda r: compare_stars(r), "a long, b long")


def pair_up(rows: pd.DataFrame, nearest: int | None) -> pd.DataFrame:
    """Pairs of different groups in each block of (key, left, right, part, row_id, root, n_shingles, bands, sketch) that may be similar.

    Near copies share many buckets. A pair is looked at only in the bucket of the first band that both have in common: there
    it has been compared already if one of the two is the bucket's first document, and is found here otherwise. With `nearest`, each row is paired with no more than so many others, those that its signature agrees with best.
    """
    rows = rows.sort_values(["key", "left", "right", "part", "row_id"], ignore_index=True)
    ids, roots, sizes, part = (rows[c].to_numpy() for c in ("row_id", "root", "n_shingles", "part"))
    keys, bands, sketches, found = rows["key"].to_numpy(), np.stack(rows["bands"]), _sketches(rows["sketch"]), []
    starts = np.flatnonzero((rows[["key", "left", "right"]].diff() != 0).any(axis=1))
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        split = rows["left"][start] != rows["right"][start]
        for i in range(start, end - 1):
            if split and part[i] == rows["right"][start]:
                break
            at = np.arange(start + int(np.searchsorted(part[start:end], rows["right"][start])) if split else i + 1, end)
            at = at[(roots[at] != roots[i]) & (100 * np.minimum(sizes[at], sizes[i]) >= SIMILAR * np.maximum(sizes[at], sizes[i]))]
            agreeing = agreement(sketches[at], sketches[i:i + 1])
            at, agreeing = at[agreeing >= AGREEING], agreeing[agreeing >= AGREEING]
            here = bands[i, (bands[at] == bands[i]).argmax(1)] == keys[i]
            at, agreeing = at[here], agreeing[here]
            if nearest and len(at) > nearest:
                at = at[np.argpartition(-agreeing, nearest)[:nearest]]
            found.append(np.stack([np.minimum(ids[i], ids[at]), np.maximum(ids[i], ids[at])]))
    a, b = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def _mixed(keys: DataFrame, links: DataFrame) -> DataFrame:
    """The rows (key, row_id, a) of buckets that hold documents of different groups, with their group `root`."""
    groups = components(links).withColumnRenamed("node", "row_id")
    rooted = stored(keys.join(groups, "row_id", "left").withColumn("root", F.coalesce("root", "row_id")), "rooted")
    mixed = rooted.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return rooted.join(mixed.select("key"), "key")


def unconnected(keys: DataFrame, links: DataFrame, members: DataFrame, nearest: int | None = None) -> DataFrame:
    """Pairs (a, b) that share a bucket and may be similar, but belong to different groups so far (see pair_up)."""
    # The first row of a bucket has been compared with all others.
    rest = _mixed(keys.where("a != row_id"), links).select("key", "row_id", "root")
    rest = stored(_in_parts(rest, "key", "row_id", BLOCK), "unconnected")
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rest = rest.withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))
    rest = rest.join(members.select("row_id", "n_shingles", "bands", "sketch"), "row_id")
    task = F.pmod(F.xxhash64("key", "left", "right"), F.lit(_tasks(rest, 20_000)))
    columns = ["key", "left", "right", "part", "row_id", "root", "n_shingles", "bands", "sketch"]
    return rest.groupBy(task.alias("task")).applyInPandas(lambda r: pair_up(r[columns], nearest), "a long, b long").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents that are connected through similar ones.

    `docs` has doc_id, text and a unique row_id that is the same at each reading. Returns row_id, doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept (true for one row of each group).
    """
    describe = F.pandas_udf(summary, "n_shingles long, set binary, bands array<long>").asNondeterministic()
    rows = stored(docs.select("row_id", "doc_id", describe("text").alias("s")).select("row_id", "doc_id", "s.*"), "signatures")
    # The first row by id stands for all documents with the same shingles.
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")
    same = stored(rows.where("set is not null").groupBy("set").agg(F.min(rank).alias("first")), "classes")
    classes = stored(rows.drop("doc_id", "set").join(same.select("first.row_id"), "row_id"), "class-signatures")

    keys = classes.select("row_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("row_id").alias("a"), F.max("row_id").alias("b")).where("a != b").select("key", "a")
    keys = stored(keys.join(shared, "key"), "buckets")
    # Texts are dealt out once; what follows reads only those of documents that share a bucket.
    shared = keys.select("row_id").distinct().join(classes, "row_id")
    members = docs.select("row_id", "text").hint("merge").join(shared, "row_id")
    members = stored(members.withColumn("sketch", F.pandas_udf(sketch, "binary")("text")), "members")

    stars = keys.where("a != row_id").select("a", F.col("row_id").alias("b")).distinct()
    for c in "ab":
        stars = stars.join(members.select(F.col("row_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")), c)
    possible = F.pandas_udf(may_be_similar, "boolean")("n_a", "n_b", "sketch_a", "sketch_b")
    links = stored(verify(stars.where(possible).select("a", "b"), members), "links")
    for nearest in (NEAREST, None):
        links = links.union(stored(verify(unconnected(keys, links, members, nearest), members), "links"))
    groups = components(links).withColumnRenamed("node", "row_id")

    heads = same.withColumn("row_id", F.col("first.row_id")).join(groups, "row_id", "left").withColumn("root", F.coalesce("root", "row_id"))
    heads = heads.join(heads.groupBy("root").agg(F.min("first").alias("head")), "root").select("set", "head")
    return rows.select("row_id", "doc_id", "n_shingles", "set").join(heads, "set", "left").select(
        "row_id", "doc_id", "n_shingles", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        F.coalesce(F.col("row_id") == F.col("head.row_id"), F.lit(True)).alias("kept"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to and whether it stays."""
    docs = with_row_ids(table(spark, data_dir, "documents").select("doc_id", "text"))
    return near_copies(docs).select("doc_id", "n_shingles", "component_id", "kept")
