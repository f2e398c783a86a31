"""Groups of near copies against a comparison of all pairs, on texts that the test makes up."""
import random
import re

import numpy as np
import pandas as pd
import pytest

from larder.llm import minhash
from larder.llm.inputs import with_row_ids

ODD = ["", None, " ", "a", "a", "a b c", "A\tb  c", "a b c\xa0d", "word " * 3000, "x" * 5000, "é ü ß É", "a b c d", "a b c d"]
SCHEMA = "doc_id long, text string, set string, row_id string, n_shingles double"  # names that the operator uses itself


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(texts):
    """The smallest position that each text is connected with, and its set's size."""
    sets, root = [*map(shingle_set, texts)], [*range(len(texts))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def near_copies_of(base, count, changes, seed):
    rng = random.Random(seed)
    for _ in range(count):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        yield " ".join(copy)


@pytest.mark.parametrize("block", [minhash.BLOCK, 15])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    monkeypatch.setattr(minhash, "STAR", block)
    # The copies of the second text are similar to it, but mostly not to each other.
    bases = [[f"w{i}x{j}" for j in range(300)] for i in range(3)]
    texts = [*ODD, *near_copies_of(bases[0], 25, 3, 1), *near_copies_of(bases[1], 60, 8, 2), " ".join(bases[1]), *near_copies_of(bases[2], 20, 40, 3)]
    random.Random(4).shuffle(texts)
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = minhash.near_copies(with_row_ids(docs.select("doc_id", "text"))).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == expected(texts)
    assert [r.kept for r in found] == [r.doc_id == r.component_id for r in found]


def test_one_row_of_repeated_ones_stays(spark):
    docs = spark.createDataFrame([(7, "some text")] * 3 + [(None, "some text"), (None, None)], "doc_id long, text string")
    found = minhash.near_copies(with_row_ids(docs)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [
        ("7", "7", False), ("7", "7", False), ("7", "7", True), ("None", "7", False), ("None", "None", True)]
    assert not minhash.near_copies(with_row_ids(docs.where("false"))).count()


def test_a_pair_that_shares_many_buckets_is_found_once():
    base = [f"w{i}" for i in range(300)]
    sketches = next(minhash.sketch(iter([pd.Series([*near_copies_of(base, 6, 3, 5)])])))
    buckets = []
    for key in range(minhash.BANDS):
        buckets.append(pd.DataFrame({
            "key": key, "left": 0, "right": 0, "part": 0, "row_id": range(6), "root": range(6), "n_shingles": 297,
            "bands": [np.arange(minhash.BANDS)] * 6, "sketch": sketches}))
    apart = [tuple(pair) for rows in buckets for pair in minhash.pair_up(rows, None).to_numpy()]
    assert sorted(apart) == [(a, b) for a in range(6) for b in range(a + 1, 6)]


@pytest.mark.parametrize("words", [12, 60, 300, 3000])
def test_signatures_agree_as_much_as_the_sets_do(words):
    base = [f"w{i}" for i in range(words)]
    texts = [" ".join(base), *near_copies_of(base, 40, max(1, words // 40), 6)]
    sketches = minhash._sketches(next(minhash.sketch(iter([pd.Series(texts)]))))
    sets = [*map(shingle_set, texts)]
    similar = np.array([len(sets[0] & s) / len(sets[0] | s) for s in sets])
    found = minhash.agreement(sketches, sketches[:1])
    assert found[0] == 1 and abs((found - (0.25 + 0.75 * similar)).mean()) < 0.03
    assert (found[similar >= 0.8] >= minhash.AGREEING).all()
