"""Spelling variants against a search through all edits of each word, on words that the test makes up."""
import random

import pytest

from larder.llm import spellings


def one_edit(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)


def expected(counts):
    letters, found = {c for w in counts for c in w}, {}
    for word, n in counts.items():
        near = sorted({w for w in one_edit(word, letters) if w in counts and w != word}, key=lambda w: (-counts[w], w))
        found[word] = (near[0] if near and counts[near[0]] >= 2 * n else None, n, len(near))
    roots = {}
    for word in counts:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = (*found[word], root)
    return roots


@pytest.mark.parametrize("block, tile", [(spellings.BLOCK, spellings.TILE), (40, 7)])
def test_variants_equal_a_search_through_all_edits(spark, monkeypatch, block, tile):
    monkeypatch.setattr(spellings, "BLOCK", block)
    rng = random.Random(5)
    counts = {"".join(rng.choices("aabçÿ", k=rng.randint(5, 7))): rng.randint(3, 60) for _ in range(500)}
    counts |= {"y" * 3000: 3, "y" * 3001: 7, "z" + "y" * 2999: 4}
    rows = [(w, None) for w, n in counts.items() for _ in range(n)] + [("short", None)] * 2 + [("abcd", None)] * 5 + [(None, None)]
    found = spellings.spelling_variants(spark.createDataFrame(rows, "word string, n string")).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.root) for r in found} == expected(counts)
    assert all(r.form_n == counts.get(r.form) for r in found)


def test_words_of_texts(spark):
    texts = ["Éclair ÀB x-Y12z's\nπabc", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(spellings.words_of("text").alias("w")).collect()
    assert [r.w for r in rows] == [["Éclair", "Àb", "x", "y", "z", "s", "abc"], [], None]


def test_no_words_give_no_rows(spark):
    assert not spellings.spelling_variants(spark.createDataFrame([], "word string")).count()
