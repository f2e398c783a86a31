"""Spelling variants: which words of a corpus are one edit away from a more frequent one.

Words are maximal runs of Latin letters with A-Z in lower case. Two words are near each other if one
inserted, deleted or replaced letter turns one into the other. A word's form is its most frequent near
word (ties: the first in code-point order), if that occurs at least twice as often as the word itself. Following
forms to the last gives the root, under which all variants of a word can be counted.

One edit changes the letter counts of a word by a squared distance of at most two, and its length by at most one.
So words are dealt out by length, and within a length by how many of their letters fall into each of a few groups of
letters. A block of words meets its own kind and the neighbouring blocks that one edit can lead to, and a
matrix product of their letter counts gives all squared distances at once. Only pairs at a distance of one or two
are compared letter by letter.

Cases: null and empty texts have no words. Repeated rows count as often as they occur. Texts and
words of any length are read whole. Words that only differ in the order of letters are not near. Other
columns, whatever their names, are not read. An empty table gives an empty result.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import table
from larder.session import stored

SHORTEST, RAREST = 5, 3
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters from frequent to rare, dealt over the groups in turn so that these fill evenly.
COMMON = "etaoinsrhldcumfpgwybvkxjqz"
#: Words that are multiplied at once, and words of a block that one piece of work holds, about.
TILE, BLOCK = 2000, 50_000


def words_of(text: Column) -> Column:
    """The runs of Latin letters in a text, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit("([a-zÀ-ÿ]+)"), 1)


def vocabulary(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """Distinct values of `word` with their number n; short and rare ones are left out."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def letter_groups(words: int) -> int:
    """How many groups of letters divide the blocks: more for a larger vocabulary, so that blocks stay small."""
    return max(2, len(str(words)) - 2)


def group_of(codes: np.ndarray, groups: int) -> np.ndarray:
    known = np.arange(256) % groups
    known[[ord(c) for c in COMMON]] = np.arange(len(COMMON)) % groups
    return known[codes]


def letters(words: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the words as one array of codes, with each word's start and length."""
    lengths = words.str.len().to_numpy()
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return codes, np.cumsum(lengths) - lengths, lengths


def _moves(groups: int) -> np.ndarray:
    """What one edit can do to the letters per group: nothing, replace across groups, or insert. Each pair of blocks occurs once."""
    unit = np.eye(groups, dtype=np.int64)
    swaps = [unit[j] - unit[i] for i in range(groups) for j in range(i + 1, groups)]
    return np.stack([np.zeros(groups, np.int64), *swaps, *unit])


def place(batches: Iterator[pd.DataFrame], groups: int) -> Iterator[pd.DataFrame]:
    """Rows (block, home, word, n): each word at home in its own block, and as a guest in the neighbouring ones."""
    moves = _moves(groups)
    weights = np.random.default_rng(1).integers(1, 2 ** 63, groups, np.uint64)  # a sum of these names a block
    for rows in batches:
        codes, _, lengths = letters(rows["word"])
        owner = np.repeat(np.arange(len(rows)), lengths)
        counts = np.bincount(owner * groups + group_of(codes, groups), minlength=len(rows) * groups).reshape(-1, groups)
        blocks = counts[:, None, :] + moves[None, :, :]
        row, move = np.nonzero((blocks >= 0).all(2))
        key = (blocks[row, move].astype(np.uint64) * weights).sum(1, dtype=np.uint64).view(np.int64)
        yield pd.DataFrame({"block": key, "home": move == 0, "word": rows["word"].to_numpy()[row], "n": rows["n"].to_numpy()[row]})


def _one_edit(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns word a into word b, whose letter counts differ by one insertion or replacement."""
    short, long = np.where(lengths[a] <= lengths[b], a, b), np.where(lengths[a] <= lengths[b], b, a)
    size, more = lengths[short], lengths[long] - lengths[short]
    ahead = np.zeros(len(a), np.int64)  # equal letters from the start, then from the end
    behind = np.zeros(len(a), np.int64)
    for equal, step in ((ahead, 1), (behind, -1)):
        first = starts[short] + (0 if step == 1 else size - 1), starts[long] + (0 if step == 1 else size + more - 1)
        open_pairs = np.arange(len(a))
        while len(open_pairs):
            at = equal[open_pairs]
            open_pairs, at = open_pairs[at < size[open_pairs]], at[at < size[open_pairs]]
            same = codes[first[0][open_pairs] + step * at] == codes[first[1][open_pairs] + step * at]
            open_pairs = open_pairs[same]
            equal[open_pairs] += 1
    return ahead + behind >= size - (1 - more)


def near_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a block's rows (left, right, part, home, word, n), its near words there: how many, and the most frequent one.

    Two guests of a block meet elsewhere. Rows of two parts are compared across these parts only.
    """
    second = (rows["part"] != rows["left"]).to_numpy()
    rows = rows.iloc[np.lexsort((~rows["home"].to_numpy(), second))].reset_index(drop=True)
    words, n, home = rows["word"], rows["n"].to_numpy(), rows["home"].to_numpy()
    codes, starts, lengths = letters(words)
    used, spots = np.unique(codes, return_inverse=True)
    exact = np.float32 if lengths.max() < 2000 else np.float64  # squares of counts must stay whole numbers
    pairs = [np.zeros((2, 0), np.int64)]

    def counts(start: int, end: int) -> np.ndarray:
        own = np.repeat(np.arange(end - start), lengths[start:end])
        part = spots[starts[start]:starts[start] + lengths[start:end].sum()]
        return np.bincount(own * len(used) + part, minlength=(end - start) * len(used)).reshape(-1, len(used)).astype(exact)

    def compare(lefts: range, rights: range) -> None:
        for top in range(lefts.start, lefts.stop, TILE):
            left = counts(top, min(top + TILE, lefts.stop))
            for start in range(max(top, rights.start), rights.stop, TILE):
                right = counts(start, min(start + TILE, rights.stop))
                squares = (left ** 2).sum(1)[:, None] + (right ** 2).sum(1)[None, :] - 2 * (left @ right.T)
                a, b = np.nonzero((squares > 0) & (squares <= 2))
                a, b = (a + top)[a + top < b + start], (b + start)[a + top < b + start]
                pairs.append(np.stack([a, b])[:, _one_edit(codes, starts, lengths, a, b)])

    split, end = len(rows) - int(second.sum()), len(rows)
    at_home = int(home[:split].sum())
    if rows["left"][0] == rows["right"][0]:
        compare(range(at_home), range(end))
    else:
        compare(range(at_home), range(split, end))
        compare(range(at_home, split), range(split, split + int(home[split:].sum())))
    a, b = np.concatenate(pairs, 1)
    both = pd.DataFrame({"at": np.concatenate([a, b]), "near": np.concatenate([b, a])})
    both["word"], both["form"], both["form_n"] = words.to_numpy()[both["at"]], words.to_numpy()[both["near"]], n[both["near"]]
    both = both.sort_values(["at", "form_n", "form"], ascending=[True, False, True])
    best = both.drop_duplicates("at").assign(n_near=both.groupby("at").size().to_numpy())
    return best[["word", "n_near", "form", "form_n"]]


def near_words(words: DataFrame) -> DataFrame:
    """For each word of (word, n) that has near words: n_near, and the most frequent one as form and form_n."""
    groups = letter_groups(words.count())
    placed = words.mapInPandas(lambda rows: place(rows, groups), "block long, home boolean, word string, n long")
    placed = stored(placed, "blocks")
    # A large block is cut into parts, of which every two meet.
    sizes = placed.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.max("home").alias("lived_in"))
    rows = placed.join(sizes.where("lived_in"), "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("block", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part", "home", "word", "n")
    found = rows.groupBy("block", "left", "right").applyInPandas(lambda r: near_in_block(r), "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add `root` to (word, form): the last word that forms lead to. Each round doubles the steps taken."""
    roots = stored(forms.withColumn("root", F.coalesce("form", "word")), "roots")
    while True:
        ahead = roots.where("form is not null").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left"), "roots")
        if moved.where("next is not null").isEmpty():
            return moved.drop("next")
        roots = moved.withColumn("root", F.coalesce("next", "root")).drop("next")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Variants among the occurrences in column `word`.

    Returns word, form (null if it has none), root (the word itself if it has no form), n, n_near and form_n.
    """
    counted = stored(vocabulary(words), "vocabulary")
    near = near_words(counted).withColumnRenamed("form", "near").withColumnRenamed("form_n", "n_of_near")
    found = counted.join(near, "word", "left")
    frequent = F.col("n_of_near") >= 2 * F.col("n")
    forms = found.select("word", F.when(frequent, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("n_of_near")).alias("form_n"))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among all words of `documents`."""
    return spelling_variants(table(spark, data_dir, "documents").select(F.explode(words_of(F.col("text"))).alias("word")))
