"""The registry similarity join against a brute-force scoring of every pair."""
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from larder.functions.similarity import lcs_dp, lcs_lengths, possible_pairs, scores, token_sort
from larder.functions.text import WEAK_WORDS
from larder.operators import fuzzy
from larder.plans.catalogue import jobs

SIZE = (r"\d+(?:[.,]\d+)?\s*(?:g|kg|ml|l|oz|lb|count|each|ea|piece|pieces|sheet|sheets|roll|rolls|tablet|tablets"
        r"|capsule|capsules|pack|packs|tray|tub|jar|bottle|bag|box|can|pouch)\b")


def py_fuzzy_key(name, brand):
    if name is None:
        return None
    n = name.lower().strip()
    if brand is not None:
        b = brand.lower().strip()
        rest = n[len(b):].strip()
        if n.startswith(b) and len(rest) >= 3:
            n = rest
    n = re.sub(SIZE, "", n, flags=re.I)
    n = re.sub(r"[^\w\s'-]", " ", n)
    return re.sub(r"\s+", " ", n).strip()


def brute_force(pairs_left, pairs_right):
    """pairs_left: {id: key}; pairs_right: [(url, key)]. Returns {id: (url, score)}."""
    weak = set(WEAK_WORDS)
    best = {}
    for pid, lk in pairs_left.items():
        if lk is None or len(lk) < 5:
            continue
        for url, rk in pairs_right:
            if rk is None or len(rk) < 5:
                continue
            a, b = token_sort(lk), token_sort(rk)
            score = 200.0 * lcs_dp(a, b) / (len(a) + len(b))
            lt, rt = set(lk.split(" ")), set(rk.split(" "))
            if score < 100 and len(lk.split(" ")) == 1 and len(rk.split(" ")) == 1:
                continue
            shared = lt & rt
            if score < 85 and shared and shared <= weak:
                continue
            if score < 75:
                continue
            cur = best.get(pid)
            if cur is None or score > cur[1] + 1e-9 or (abs(score - cur[1]) <= 1e-9 and url < cur[0]):
                best[pid] = (url, score)
    return best


def test_scores_of_known_pairs():
    got = scores([token_sort("maple syrup"), token_sort("maple syrup"), "abc defg", "tomato"],
                 [token_sort("syrup maple"), token_sort("pure maple syrup"), "abc dexy", "tomatoes"])
    assert [round(x, 2) for x in got] == [100.0, 81.48, 75.0, 85.71]


def test_bit_parallel_lcs_equals_dynamic_programming():
    import random
    rnd = random.Random(7)
    a = ["".join(rnd.choice("ab cé-") for _ in range(rnd.randint(0, 150))) for _ in range(400)]
    b = ["".join(rnd.choice("ab cé-") for _ in range(rnd.randint(0, 90))) for _ in range(400)]
    assert list(lcs_lengths(a, b)) == [lcs_dp(x, y) for x, y in zip(a, b)]


def test_bounds_lose_no_pair():
    import random
    rnd = random.Random(8)
    words = ["".join(rnd.choice("aab cdé") for _ in range(rnd.randint(1, 30))) for _ in range(150)]
    near = ["".join(c for c in w if rnd.random() < 0.8) + rnd.choice(["", "x", "aaa"]) for w in words]
    for threshold in (60, 75, 90):
        found = set(zip(*(x.tolist() for x in possible_pairs(words, near, threshold))))
        reached = {(i, j) for i, a in enumerate(words) for j, b in enumerate(near) if 200 * lcs_dp(a, b) >= threshold * (len(a) + len(b))}
        assert reached <= found and len(found) < len(words) * len(near)


def test_a_threshold_per_key_leaves_fewer_pairs_and_loses_none():
    import random
    rnd = random.Random(9)
    words = ["".join(rnd.choice("aab cdé") for _ in range(rnd.randint(1, 90))) for _ in range(120)]
    near = ["".join(c for c in w if rnd.random() < 0.9) for w in words]
    least = np.array([75 + i % 25 for i in range(len(words))])
    found = set(zip(*(x.tolist() for x in possible_pairs(words, near, least))))
    reached = {(i, j) for i, a in enumerate(words) for j, b in enumerate(near) if 200 * lcs_dp(a, b) >= least[i] * (len(a) + len(b))}
    assert reached <= found and len(found) < len(possible_pairs(words, near, 75)[0])


def test_first_matches_spare_most_comparisons_and_keep_ties(spark):
    # Keys invented for the test. The two best matches of the first key score the same; only the second differs in a word.
    left = spark.createDataFrame([("maple syrup dark",), ("tomato",), ("quite unlike all",)], "k string")
    right = spark.createDataFrame([("u2", "maple syrup bark"), ("u1", "maple syrup darn"), ("u3", "maple syrup"), ("u4", "tomatoes")], "url string, k string")
    first = {r.lkey: r for r in fuzzy.first_matches(fuzzy.prepare_left(left, "k"), fuzzy.prepare_right(right, "k", "url")).collect()}
    best = {r.lkey: r for r in fuzzy.exact_best_match(left, "k", right, "k", "url").collect()}
    assert set(first) == set(best) == {"maple syrup dark"}
    assert 75 <= first["maple syrup dark"].score <= best["maple syrup dark"].score == 93.75
    assert best["maple syrup dark"].rid == "u1"


def test_rules_on_built_rows(spark):
    # Keys invented for the test: one pair per rule, plus a tie broken by the smaller url.
    left = spark.createDataFrame([
        ("p1", "tomato"), ("p2", "original ham"), ("p3", "original gum ball"), ("p4", "maple syrup"), ("p5", "abc"),
        ("p6", None),
    ], "pid string, k string")
    right = spark.createDataFrame([
        ("u1", "tomatoes"), ("u2", "original jam"), ("u3", "syrup maple"), ("u0", "syrup maple"), ("u4", "abcde"),
        ("u5", "original gum"),
    ], "url string, k string")
    got = {r.lkey: (r.rid, round(r.score, 2)) for r in fuzzy.exact_best_match(left, "k", right, "k", "url").collect()}
    assert got == {"original ham": ("u2", 91.67), "original gum ball": ("u5", 82.76), "maple syrup": ("u0", 100.0)}


def test_exact_match_equals_brute_force(spark, small_dir):
    lst = pq.read_table(os.path.join(small_dir, "listings.parquet")).to_pylist()
    cur = {}
    for r in lst:
        if r["product_id"] is None:
            continue
        k = (r["scraped_at"], r["capture_id"])
        if r["product_id"] not in cur or k > cur[r["product_id"]][0]:
            cur[r["product_id"]] = (k, r)
    left = {pid: py_fuzzy_key(r["product_name"], r["brand"]) for pid, (_, r) in cur.items()}
    reg = pq.read_table(os.path.join(small_dir, "registry.parquet")).to_pylist()
    right = [(r["url"], py_fuzzy_key(r["name"], r["brand"])) for r in reg]
    expected = brute_force(left, right)
    got = {r.product_id: (r.registry_url, r.match_score)
           for r in jobs.registry_fuzzy_match(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for pid, (url, score) in expected.items():
        assert got[pid][0] == url
        assert got[pid][1] == pytest.approx(score)


def test_blocked_match_rows_are_exact_acceptable(spark, small_dir):
    exact = {r.product_id: r for r in jobs.registry_fuzzy_match(spark, small_dir).collect()}
    blocked = jobs.registry_match_blocked(spark, small_dir).collect()
    ids = [r.product_id for r in blocked]
    assert len(ids) == len(set(ids))
    for r in blocked:
        assert r.match_score >= 75
        assert r.product_id in exact
        assert r.match_score <= exact[r.product_id].match_score + 1e-9
    same = sum(1 for r in blocked if exact[r.product_id].registry_url == r.registry_url)
    assert same >= 0.9 * len(exact)


def test_exact_match_does_not_depend_on_tiles_or_partitions(spark, small_dir):
    """Many small tiles spread over many shuffle partitions give the one-tile result."""
    left = jobs._current_keys(spark, small_dir)
    right = jobs._registry_keys(jobs.tables.registry(spark, small_dir))
    one_tile = {tuple(r) for r in fuzzy.exact_best_match(left, "fk", right, "fk", "url", tile=100000).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        tiled = {tuple(r) for r in fuzzy.exact_best_match(left, "fk", right, "fk", "url", tile=7).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one_tile and tiled == one_tile


def test_blocked_match_meets_keys_in_tiles(spark, small_dir):
    """Small tiles give the same matches, and the counted candidates are those that a listing of all pairs has."""
    left = jobs._current_keys(spark, small_dir)
    right = jobs._registry_keys(jobs.tables.registry(spark, small_dir))
    whole, tiled = ({tuple(r) for r in fuzzy.blocked_best_match(left, "fk", right, "fk", "url", tile=n).collect()} for n in (100000, 7))
    assert whole and tiled == whole
    lb, rb, _, L, R, _ = fuzzy._blocks(left, "fk", right, "fk", "url", 2)
    pairs = lb.join(rb, "tok").where("200 * least(llen, rlen) >= 75 * (llen + rlen)").select("lkey", "rkey").distinct()
    assert fuzzy.blocked_figures(left, "fk", right, "fk", "url") == (L.count(), R.count(), pairs.count())
