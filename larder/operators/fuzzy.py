"""Best-match similarity joins between product name keys.

Keys with the same words in any order score 100, which nothing can beat: an
equality join resolves them first, and only the other left keys are compared.

Exact mode considers every pair that could reach the threshold. Pairs are never
materialised as rows: both sides are reduced to distinct keys, cut into tiles
of bounded size by key length (a pair whose lengths differ too much cannot
reach the threshold) and by hash, and each (left tile, right tile) is scored
inside one Python task. There, bit signatures bound the score of all pairs by the
characters and neighbouring characters that they share; the LCS is computed only
for the few that remain. Only the best right key per left key leaves a task.

Most left keys have a good match that differs in a word or two. An equality join on
the remaining words finds one first, and in the tiles only pairs that score at least
as much are looked for. The signatures are still compared for each pair of compatible
length, about two nanoseconds apiece.

Blocked mode compares fewer: candidates are pairs sharing one of each key's
rarest informative tokens. The keys of a token meet in tiles of the same kind.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.similarity import pair_lcs, possible_pair_blocks
from larder.functions.text import WEAK_WORDS, sorted_tokens
from larder.session import materialize

MIN_KEY_LENGTH = 5
THRESHOLD = 75
# Most keys of one side in a tile.
TILE = 20_000
# Key lengths are banded together if they differ by less than this factor.
BAND = 1.2

_WEAK = frozenset(WEAK_WORDS)

# Keys of more words lose one word at most when a first match is looked for, as their pairs of words are many.
PAIRED_WORDS = 8

MATCH_SCHEMA = T.StructType([
    T.StructField("lkey", T.StringType()),
    T.StructField("rkey", T.StringType()),
    T.StructField("rid", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _compatible(la: int, lb: int, threshold: int) -> bool:
    """Can two keys of these lengths reach the threshold? (LCS <= shorter length)"""
    return 200 * min(la, lb) >= threshold * (la + lb)


def _best_in_block(lkeys, lsorted, rkeys, rsorted, rids, li, rj, threshold: int | np.ndarray) -> pd.DataFrame:
    """Score the given pairs, apply the rejection rules, keep each left key's best. The threshold may be one per left key."""
    lcs = pair_lcs(lsorted, rsorted, li, rj)
    la = np.array([len(s) for s in lsorted], dtype=np.int64)[li]
    lb = np.array([len(s) for s in rsorted], dtype=np.int64)[rj]
    keep = np.nonzero(200 * lcs >= np.broadcast_to(threshold, len(lkeys))[li] * (la + lb))[0]
    place = np.empty(len(rids), dtype=np.int64)
    place[sorted(range(len(rids)), key=rids.__getitem__)] = np.arange(len(rids))
    # Each left key's pairs from the best on, so that the first one that no rule rejects is its match.
    keep = keep[np.lexsort((place[rj[keep]], -200.0 * lcs[keep] / (la + lb)[keep], li[keep]))]
    starts = np.flatnonzero(np.diff(li[keep], prepend=-1))
    best: dict[int, tuple[float, str, int]] = {}
    for start, end in zip(starts, [*starts[1:], len(keep)]):
        for k in keep[start:end]:
            i, j, total, common = int(li[k]), int(rj[k]), int(la[k] + lb[k]), int(lcs[k])
            ltok, rtok = lkeys[i].split(" "), rkeys[j].split(" ")
            if 2 * common < total and len(ltok) == 1 and len(rtok) == 1:
                continue
            shared = set(ltok) & set(rtok)
            if 200 * common < 85 * total and shared and shared <= _WEAK:
                continue
            best[i] = (200.0 * common / total, rids[j], j)
            break
    rows = [(lkeys[i], rkeys[j], rid, s) for i, (s, rid, j) in best.items()]
    return pd.DataFrame(rows, columns=["lkey", "rkey", "rid", "score"])


def _pick_best(scored: DataFrame) -> DataFrame:
    """Across tiles: highest score per left key, ties to the smallest right id."""
    w = F.struct((-F.col("score")).alias("neg"), F.col("rid"))
    return (scored.groupBy("lkey")
            .agg(F.min_by(F.struct("rkey", "rid", "score"), w).alias("b"))
            .select("lkey", "b.rkey", "b.rid", "b.score"))


def prepare_left(df: DataFrame, key: str) -> DataFrame:
    k = F.col(key)
    return (df.where(k.isNotNull() & (F.length(k) >= MIN_KEY_LENGTH))
            .select(k.alias("lkey")).distinct()
            .withColumn("lsorted", sorted_tokens("lkey")).withColumn("llen", F.length("lkey")))


def prepare_right(df: DataFrame, key: str, rid: str) -> DataFrame:
    """Distinct right keys, each represented by its smallest id (ties go to it)."""
    k = F.col(key)
    return (df.where(k.isNotNull() & (F.length(k) >= MIN_KEY_LENGTH))
            .groupBy(k.alias("rkey")).agg(F.min(rid).alias("rid"))
            .withColumn("rsorted", sorted_tokens("rkey")).withColumn("rlen", F.length("rkey")))


def _same_words(left: DataFrame, lkey: str, right: DataFrame, rkey: str, rid: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both sides' distinct keys, and the matches of left keys whose words equal those of a right key.

    The left keys have a column `same`, null for those that are still to be compared.
    """
    R = materialize(prepare_right(right, rkey, rid))
    first = R.groupBy(F.col("rsorted").alias("lsorted")).agg(F.min_by(F.struct("rkey", "rid"), "rid").alias("same"))
    L = materialize(prepare_left(left, lkey).join(first, "lsorted", "left"))
    same = L.where(F.col("same").isNotNull()).select("lkey", "same.rkey", "same.rid", F.lit(100.0).alias("score"))
    return L, R, same


def _without_words(tokens: str, most: int) -> Column:
    """The words of a sorted key with none, one or (if `most` is 2 and the words are few) two of them left out: structs of a hash and a length."""
    words = F.split(tokens, " ")
    n = F.size(words)
    two = (n > 2) & (n <= PAIRED_WORDS) if most == 2 else F.lit(False)

    def without(i: Column, j: Column) -> Column:
        kept = F.array_join(F.filter(words, lambda _, k: (k != i) & (k != j)), " ")
        return F.struct(F.xxhash64(kept).alias("words"), F.length(kept).alias("common"))

    places = F.when(n > 1, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    left_out = F.flatten(F.transform(places, lambda i: F.transform(F.sequence(i, F.when(two, n - 1).otherwise(i)), lambda j: without(i, j))))
    return F.concat(F.array(without(F.lit(-1), F.lit(-1))), left_out)


def first_matches(left: DataFrame, right: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """A match for most of the prepared left keys that have one, seldom below the best: columns lkey, rkey, rid, score.

    The two keys become equal when the left one loses up to two words and the right one up to one.
    Of the right keys that leave the same words, the shortest stands for all.
    """
    # A few MB of keys have many times as many remainders, so they are spread over all cores first.
    cores = left.sparkSession.sparkContext.defaultParallelism
    left, right = left.repartition(4 * cores, "lkey"), right.repartition(4 * cores, "rkey")
    short = (right.select(F.struct("rlen", "rid", "rkey", "rsorted").alias("r"), F.inline(_without_words("rsorted", 1)))
             .groupBy("words").agg(F.min("r").alias("r")))
    near = (left.select("lkey", "lsorted", "llen", F.inline(_without_words("lsorted", 2))).join(short, "words")
            .groupBy("lkey", "lsorted").agg(F.max_by("r", F.col("common") / (F.col("llen") + F.col("r.rlen"))).alias("r"))
            .select("lkey", "lsorted", "r.rkey", "r.rsorted", "r.rid"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            each = np.arange(len(b))
            yield _best_in_block(*[list(b[c]) for c in ("lkey", "lsorted", "rkey", "rsorted", "rid")], each, each, threshold)

    return near.mapInPandas(score, MATCH_SCHEMA)


def _best_in_tiles(left: DataFrame, right: DataFrame, tile: list[str], threshold: int, partitions: int | None = None) -> DataFrame:
    """Best right key per left key among the pairs that meet in a tile. A column `least` of the left side raises a key's threshold."""
    def score_tile(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return pd.DataFrame(columns=["lkey", "rkey", "rid", "score"])
        sides = [list(c) for c in (lp.lkey, lp.lsorted, rp.rkey, rp.rsorted, rp.rid)]
        least = lp.least.to_numpy(np.int64) if "least" in lp else threshold
        found = [_best_in_block(*sides, li, rj, least) for li, rj in possible_pair_blocks(sides[1], sides[3], least)]
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=["lkey", "rkey", "rid", "score"])

    # Both sides' tile keys must have identical types, or their rows hash to different partitions.
    if partitions:
        left, right = left.repartition(partitions, *tile), right.repartition(partitions, *tile)
    return _pick_best(left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(score_tile, MATCH_SCHEMA))


def exact_best_match(left: DataFrame, lkey: str, right: DataFrame, rkey: str, rid: str,
                     threshold: int = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Best right key per distinct left key over all pairs: columns lkey, rkey, rid, score."""
    spark = left.sparkSession
    L, R, same = _same_words(left, lkey, right, rkey, rid)
    L = L.where(F.col("same").isNull())
    # Key-length histograms: one row per distinct length, so tiny and safe to collect.
    nl = {r[0]: r[1] for r in L.groupBy("llen").count().collect()}
    nr = {r[0]: r[1] for r in R.groupBy("rlen").count().collect()}
    bands: dict[int, list[int]] = {}
    for la in nl:
        bands.setdefault(int(math.log(la, BAND)), []).append(la)
    left_plan, right_plan = [], []
    for band, las in bands.items():
        lbs = [lb for lb in nr if any(_compatible(la, lb, threshold) for la in las)]
        if lbs:
            kl, kr = math.ceil(sum(nl[la] for la in las) / tile), math.ceil(sum(nr[lb] for lb in lbs) / tile)
            left_plan += [(la, band, kl, kr) for la in las]
            right_plan += [(lb, band, kl, kr) for lb in lbs]
    if not left_plan:
        return same
    # Rounded down, so that matches as good as the first one are found too: the smallest id wins among them.
    comparable = L.where(F.col("llen").isin([la for la, *_ in left_plan]))
    floors = first_matches(comparable, R, threshold).select("lkey", F.floor("score").cast("int").alias("least"))
    L = materialize(comparable.join(floors, "lkey", "left").fillna(threshold, "least"))

    def dealt(keys: DataFrame, key: str, length: str, plan: list, own: str, other: str, columns: list[str]) -> DataFrame:
        """Each key in its own chunk of its bands, once for every chunk of the other side."""
        counts = {"lchunk": "kl", "rchunk": "kr"}
        of = F.broadcast(spark.createDataFrame(plan, f"{length} int, band int, kl int, kr int"))
        return keys.join(of, length).withColumn(own, F.pmod(F.xxhash64(key), F.col(counts[own])).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(counts[other]) - 1))).select("band", "lchunk", "rchunk", *columns)

    lrep = dealt(L, "lkey", "llen", left_plan, "lchunk", "rchunk", ["lkey", "lsorted", "least"])
    rrep = dealt(R, "rkey", "rlen", right_plan, "rchunk", "lchunk", ["rkey", "rsorted", "rid"])
    # Tiles are small in bytes and long in work: merged by their size, most would end in a few tasks.
    tiles = sum({band: kl * kr for _, band, kl, kr in left_plan}.values())
    partitions = min(4 * tiles, 16 * spark.sparkContext.defaultParallelism)
    return _best_in_tiles(lrep, rrep, ["band", "lchunk", "rchunk"], threshold, partitions).unionByName(same)


def rare_tokens(keys: DataFrame, key: str, stats: DataFrame, per_key: int) -> DataFrame:
    """Each key's `per_key` informative tokens with the smallest pair cost (ties by token)."""
    toks = (keys.select(key, F.explode(F.array_distinct(F.split(key, " "))).alias("tok"))
            .where((F.length("tok") >= 2) & ~F.col("tok").isin(*WEAK_WORDS)))
    ranked = toks.join(stats, "tok").withColumn(
        "_r", F.row_number().over(Window.partitionBy(key).orderBy("cost", "tok")))
    return ranked.where(F.col("_r") <= per_key).select(key, "tok")


def _blocks(left: DataFrame, lkey: str, right: DataFrame, rkey: str, rid: str, per_key: int) -> tuple[DataFrame, ...]:
    """Each side's keys with one row per rare token, the prepared sides, and the matches found without candidates."""
    L, R, same = _same_words(left, lkey, right, rkey, rid)
    rest = L.where(F.col("same").isNull()).drop("same")
    lt = L.select("lkey", F.explode(F.array_distinct(F.split("lkey", " "))).alias("tok"))
    rt = R.select("rkey", F.explode(F.array_distinct(F.split("rkey", " "))).alias("tok"))
    stats = (lt.groupBy("tok").agg(F.count("*").alias("nl"))
             .join(rt.groupBy("tok").agg(F.count("*").alias("nr")), "tok")
             .select("tok", "nl", "nr", (F.col("nl") * F.col("nr")).alias("cost")))
    stats = materialize(stats)
    lb = rare_tokens(rest, "lkey", stats, per_key).join(rest, "lkey")
    rb = rare_tokens(R, "rkey", stats, per_key).join(R, "rkey")
    return lb, rb, stats, L, R, same


def blocked_figures(left: DataFrame, lkey: str, right: DataFrame, rkey: str, rid: str) -> tuple[int, int, int]:
    """Left keys, right keys, and different candidate pairs of compatible length, counted without listing them.

    Pairs are counted per shared token and length; those that share both rare tokens come twice, and are taken off once.
    """
    lb, rb, _, L, R, _ = _blocks(left, lkey, right, rkey, rid, 2)

    def counted(keys: DataFrame, key: str, length: str, n: str) -> DataFrame:
        toks = keys.groupBy(key, length).agg(F.array_sort(F.collect_list("tok")).alias("toks"))
        sets = F.when(F.size("toks") == 2, F.array(F.slice("toks", 1, 1), F.slice("toks", 2, 1), F.col("toks"))).otherwise(F.array("toks"))
        return toks.select(length, F.explode(sets).alias("toks")).groupBy("toks", length).agg(F.count("*").alias(n))

    ok = 200 * F.least("llen", "rlen") >= THRESHOLD * (F.col("llen") + F.col("rlen"))
    pairs = counted(lb, "lkey", "llen", "nl").join(counted(rb, "rkey", "rlen", "nr"), "toks").where(ok)
    sign = F.when(F.size("toks") == 1, 1).otherwise(-1)
    return L.count(), R.count(), pairs.agg(F.sum(sign * F.col("nl") * F.col("nr"))).first()[0] or 0


def blocked_best_match(left: DataFrame, lkey: str, right: DataFrame, rkey: str, rid: str,
                       threshold: int = THRESHOLD, per_key: int = 2, tile: int = TILE) -> DataFrame:
    """Best right key per left key among blocked candidates (same score and rules as exact)."""
    lb, rb, stats, _, _, same = _blocks(left, lkey, right, rkey, rid, per_key)
    chunks = stats.select("tok", *[F.ceil(F.col(n) / tile).cast("int").alias(k) for n, k in (("nl", "kl"), ("nr", "kr"))])
    lrep = lb.join(chunks, "tok").select(
        "tok", F.pmod(F.xxhash64("lkey"), F.col("kl")).cast("int").alias("lchunk"),
        F.explode(F.sequence(F.lit(0), F.col("kr") - 1)).alias("rchunk"), "lkey", "lsorted")
    rrep = rb.join(chunks, "tok").select(
        "tok", F.explode(F.sequence(F.lit(0), F.col("kl") - 1)).alias("lchunk"),
        F.pmod(F.xxhash64("rkey"), F.col("kr")).cast("int").alias("rchunk"), "rkey", "rsorted", "rid")
    return _best_in_tiles(lrep, rrep, ["tok", "lchunk", "rchunk"], threshold).unionByName(same)
