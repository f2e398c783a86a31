"""Near-duplicate documents: a join on the Jaccard similarity of word n-grams.

A document is the set of its five-word shingles; words are white-space separated, in lower
case, and only their letters and digits count. Documents with equal sets form one class
and are compared once.

Candidates come from a MinHash LSH forest. Every class has a long signature, cut into the paths of
several prefix tries. Paths are dealt out by subtree and sorted, so that classes below one node stand next to
each other. The search starts at the deepest level, where only very similar classes meet. The agreement of the signatures
that meet shows how many similar pairs there are at each degree of similarity, and so what share of them this level
misses. The matched prefix is shortened until the expected recall reaches the target: data whose copies differ
by a few words stop deep in the tries, data with many pairs near the threshold go further up.

Classes below one node whose signatures agree enough are connected, and connected classes form a family. All pairs of a
family are then verified on the shingle sets themselves, in blocks; only counts and spanning links leave a block.

Cases: texts with fewer than five words have one shingle, all their words. Texts without any word
are linked to nothing, not even to each other. Repeated rows are copies of each other.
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

WORDS = 5
SIMILAR = 0.8
#: Share of the similar pairs that are expected to meet below some node.
RECALL = 0.9995
TREES = 20
DEEPEST = 8
#: Signatures that agree less than this cannot belong to similar sets: five standard deviations below the threshold.
AGREEING = 0.6
#: Classes of one family that are compared in one task.
BLOCK = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def expected_recall(met: dict[float, int], at: int, depth: int, similar: float, trees: int = TREES) -> float:
    """The share of similar pairs that meet at `depth`, given how many met at depth `at` by their similarity.

    A pair of similarity s meets in trees * s ** at of the tries on average, so those that met show how many pairs there
    are. One further pair at the threshold is always assumed, so that few pairs give no false confidence.
    """
    s = np.array([similar, *met])
    pairs = np.array([1.0, *met.values()]) / np.append(1.0, trees * s[1:] ** at)
    return float(1 - (pairs * (1 - s ** depth) ** trees).sum() / pairs.sum())


def _word_hashes(words: list[str]) -> np.ndarray:
    """A hash of each word's letters and digits in lower case; 0 if it has none."""
    plain = (w if w.isalnum() else "".join(filter(str.isalnum, w)) for w in map(str.lower, words))
    digests = b"".join(hashlib.blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest() if w else bytes(8) for w in plain)
    return np.frombuffer(digests, np.uint64)


def shingles(texts, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    known = kept("words", lambda: WordRows(_word_hashes))
    for numbers in known.texts(texts):
        hashes = known.rows[numbers]
        hashes = hashes[hashes != 0]
        size = max(1, len(hashes) - words + 1) if len(hashes) else 0
        total = np.zeros(size, np.uint64)
        for i in range(min(words, len(hashes))):
            total = (total ^ (total >> np.uint64(32))) * _MIX + hashes[i:i + size]
        yield np.unique((total ^ (total >> np.uint64(29))) * _MIX)


def signature(shingle_set: np.ndarray, size: int) -> np.ndarray:
    """`size` minimum hashes of the set."""
    factors = (np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    least = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingle_set), 4096):
        part = shingle_set[at:at + 4096]
        least = np.minimum(least, ((factors[:, None] * part) >> np.uint64(32)).astype(np.uint32).min(1))
    return least


def _connected(signs: np.ndarray, agreeing: float, met: np.ndarray) -> np.ndarray:
    """For each signature, the first one that it is connected with through signatures that agree enough.

    Adds to `met` how many pairs were compared for each number of values that agree.
    """
    root, open_rows = np.arange(len(signs)), np.arange(len(signs))
    while len(open_rows):
        first, waiting, open_rows = open_rows[0], [open_rows[0]], open_rows[1:]
        while waiting and len(open_rows):
            equal = (signs[open_rows] == signs[waiting.pop()]).sum(1)
            met += np.bincount(equal, minlength=len(met))
            near = equal >= agreeing * signs.shape[1]
            root[open_rows[near]] = first
            waiting.extend(open_rows[near])
            open_rows = open_rows[~near]
    return root


def _blocks(df: DataFrame, group: str, member: str, sizes: DataFrame, most: int, dealt_over: int) -> DataFrame:
    """Deal out groups so that each pair of members meets in a block: adds `left` and `right` (this block's two parts), `part` and `task`.

    A group of up to `most` members is one block, and such blocks share `dealt_over` tasks. A larger one is cut into
    parts, and every two parts meet in a task of their own, so that a task holds no more however large a group is.
    """
    df = df.join(sizes.withColumn("parts", F.ceil(F.col("size") / most).cast("int")), group)
    df = df.withColumn("part", F.pmod(F.xxhash64(member), "parts").cast("int"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    df = df.withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))
    alone, shared = F.xxhash64(group, "left", "right"), F.pmod(F.xxhash64(group), F.lit(dealt_over))
    return df.withColumn("task", F.when(F.col("parts") > 1, alone).otherwise(shared)).drop("other", "parts", "size")


def meeting(classes: DataFrame, depth: int, dealt_over: int) -> DataFrame:
    """Links (a, b) of classes (row_id, signs) that share the first `depth` steps of a path and agree enough.

    Rows without `a` tell how many pairs (`met`) were compared that agree in `equal` values.
    """
    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            signs = np.frombuffer(b"".join(rows["signs"]), np.uint32).reshape(len(rows), TREES, DEEPEST).astype(np.uint64)
            key = np.broadcast_to(np.arange(TREES, dtype=np.uint64), (len(rows), TREES)).copy()
            for level in range(depth):
                key = (key ^ (key >> np.uint64(31))) * _MIX + signs[:, :, level]
            yield pd.DataFrame({"prefix": key.ravel().view(np.int64), "row_id": np.repeat(rows["row_id"].to_numpy(), TREES)})

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["prefix", "left", "right", "row_id"], ignore_index=True)
        ids = rows["row_id"].to_numpy()
        signs = np.frombuffer(b"".join(rows["signs"]), np.uint32).reshape(len(rows), -1)
        starts = np.flatnonzero((rows[["prefix", "left", "right"]].diff() != 0).any(axis=1))
        ends = np.append(starts[1:], len(rows))
        root, met = np.arange(len(rows)), np.zeros(signs.shape[1] + 1, np.int64)
        two = starts[ends == starts + 2]  # most nodes have two classes below them
        for some in np.array_split(two, len(two) // 10_000 + 1):
            equal = (signs[some] == signs[some + 1]).sum(1)
            met += np.bincount(equal, minlength=len(met))
            root[some + 1] -= equal >= AGREEING * signs.shape[1]
        for start, end in zip(starts[ends > starts + 2], ends[ends > starts + 2]):
            root[start:end] = start + _connected(signs[start:end], AGREEING, met)
        linked, equal = root != np.arange(len(rows)), np.flatnonzero(met)
        links = pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}, dtype="Int64").drop_duplicates()
        return pd.concat([links, pd.DataFrame({"equal": equal, "met": met[equal]}, dtype="Int64")])[["a", "b", "equal", "met"]]

    keys = stored(classes.mapInPandas(prefixes, "prefix long, row_id long"), "prefixes")
    shared = keys.groupBy("prefix").agg(F.count("*").alias("size")).where("size > 1")
    dealt = _blocks(keys, "prefix", "row_id", shared, 20 * BLOCK, dealt_over).join(classes, "row_id")
    return stored(dealt.groupBy("task").applyInPandas(connect, "a long, b long, equal long, met long"), "meeting")


def families(classes: DataFrame, similar: float, recall: float, dealt_over: int) -> tuple[DataFrame, int]:
    """Classes (row_id, signs) that may be similar, as (node, root), and the depth at which they were found."""
    depth = DEEPEST
    while True:
        found = meeting(classes, depth, dealt_over)
        counts = found.where("a is null").groupBy("equal").agg(F.sum("met").alias("met")).collect()  # a row per number of values
        # The values of the prefix agree in any case and tell nothing about the pair.
        met = {(r["equal"] - depth) / (TREES * DEEPEST - depth): r["met"] for r in counts}
        met = {s: n for s, n in met.items() if s >= similar}
        if depth == 1 or expected_recall(met, depth, depth, similar) >= recall:
            return components(found.where("a is not null").select("a", "b")), depth
        depth = max((d for d in range(1, depth) if expected_recall(met, depth, d, similar) >= recall), default=1)


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each left set with each right set."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    spots = [[(n, np.searchsorted(both, s[np.isin(s, both, assume_unique=True)])) for n, s in enumerate(side)] for side in (left, right)]
    rows = [np.concatenate([np.full(len(at), n) for n, at in side]) for side in spots]
    columns = [np.concatenate([at for _, at in side]) for side in spots]
    order = [np.argsort(c, kind="stable") for c in columns]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(both), 2048):
        dense = []
        for side, r, c, o in zip((left, right), rows, columns, order):
            some = o[np.searchsorted(c, start, sorter=o):np.searchsorted(c, start + 2048, sorter=o)]
            part = np.zeros((len(side), 2048), np.float32)
            part[r[some], c[some] - start] = 1
            dense.append(part)
        total += dense[0] @ dense[1].T
    return total


def verify(members: pd.DataFrame, similar: float) -> pd.DataFrame:
    """Compare all pairs of a block on their shingle sets.

    Rows of (row_id, part, left, right, copies, text). Returns, per class, the number of
    documents that this block links it to, and links that connect the same classes.
    """
    members = members.sort_values(["part", "row_id"], ignore_index=True)
    ids, copies, part = (members[c].to_numpy() for c in ("row_id", "copies", "part"))
    sets = list(shingles(members["text"]))
    sizes = np.array([*map(len, sets)])
    one_part = members["left"][0] == members["right"][0]
    split = 0 if one_part else int(np.searchsorted(part, members["right"][0]))
    rows, columns = (slice(None), slice(None)) if one_part else (slice(split), slice(split, None))
    if not len(sizes[rows]) or not len(sizes[columns]):
        return pd.DataFrame({"a": ids[:0], "b": ids[:0], "links": copies[:0]})
    shared = _shared_counts(sets[rows], sets[columns])
    linked = shared >= similar * (sizes[rows][:, None] + sizes[columns][None, :] - shared) - 1e-6
    if one_part:
        np.fill_diagonal(linked, False)
        counts = linked @ copies
    else:
        counts = np.concatenate([linked @ copies[columns], copies[rows] @ linked])
    out = [pd.DataFrame({"a": ids, "b": ids, "links": counts})]
    heads, tails = np.arange(len(ids))[rows], np.arange(len(ids))[columns]
    root = np.arange(len(ids))
    for n, near in zip(heads, linked):  # a spanning forest of the links
        group = np.unique(root[np.append(tails[near], n)])
        if len(group) > 1:
            root[np.isin(root, group)] = group[0]
    joined = root != np.arange(len(ids))
    out.append(pd.DataFrame({"a": ids[joined], "b": ids[root[joined]], "links": 0}))
    return pd.concat(out)


def near_copies(docs: DataFrame, similar: float = SIMILAR, recall: float = RECALL) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `similar`.

    `docs` has doc_id, text and a unique row_id that is the same at each reading. Returns for
    every row: row_id, doc_id, class_id (the smallest doc_id that it is connected with), links (the number of
    documents that it is linked to) and kept (true for one row of each connected group).
    """
    @F.pandas_udf("set binary, signs binary")
    def summary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([
                (hashlib.blake2b(s.tobytes(), digest_size=16).digest(), signature(s, TREES * DEEPEST).tobytes()) if len(s) else (None, None)
                for s in shingles(texts)], columns=["set", "signs"])

    rows = stored(docs.select("row_id", "doc_id", summary.asNondeterministic()("text").alias("s")).select("row_id", "doc_id", "s.*"), "signatures")
    # The first row by id stands for its class; rows without words are classes of their own.
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")
    same = rows.where("set is not null").groupBy("set").agg(F.min(rank).alias("first"), F.count("*").alias("copies"))
    same = stored(same.select("set", "first", F.col("first.row_id").alias("row_id"), "copies"), "classes")
    classes = rows.select("row_id", "signs").join(same.select("row_id"), "row_id")
    dealt_over = rows.count() // 4000 + 1
    family, _ = families(stored(classes, "class-signatures"), similar, recall, dealt_over)

    sizes = family.groupBy("root").agg(F.count("*").alias("size"))
    members = _blocks(family.withColumnRenamed("node", "row_id"), "root", "row_id", sizes, BLOCK, dealt_over)
    members = members.join(same.select("row_id", "copies"), "row_id").join(docs.select("row_id", "text"), "row_id")

    def verify_all(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([verify(block, similar) for _, block in rows.groupby(["root", "left", "right"])])

    found = stored(members.groupBy("task").applyInPandas(verify_all, "a long, b long, links long"), "verified")
    links = found.groupBy(F.col("a").alias("row_id")).agg(F.sum("links").alias("others"))
    groups = components(found.where("a != b").select("a", "b")).withColumnRenamed("node", "row_id")
    classes = same.join(groups, "row_id", "left").join(links, "row_id", "left")
    classes = classes.withColumn("root", F.coalesce("root", "row_id"))
    heads = classes.groupBy("root").agg(F.min("first").alias("head"))
    classes = classes.join(heads, "root").select("set", "head", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    return rows.select("row_id", "doc_id", "set").join(classes, "set", "left").select(
        "row_id", "doc_id", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce(F.col("row_id") == F.col("head.row_id"), F.lit(True)).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near copies and the number of documents that it is linked to."""
    docs = with_row_ids(table(spark, data_dir, "documents").select("doc_id", "text"))
    return near_copies(docs).select("doc_id", "class_id", "links", "kept")
