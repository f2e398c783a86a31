"""Pages with damaged or loosely written content; all of it is made up for these tests."""
from larder.functions.text import sorted_tokens
from larder.operators import fuzzy
from larder.operators.rows import running_total
from larder.plans.profiling.jobs import FEEDS, feed_profiles
from larder.sources import tables
from tests.test_prices import write


def test_running_total_over_several_ranges(spark):
    rows = spark.range(1, 101).selectExpr("id", "id % 3 as n")
    got = {r.id: r.total for r in running_total(rows, "n", ["id"], "total", range_rows=9).collect()}
    assert got == {i: sum(k % 3 for k in range(1, i + 1)) for i in range(1, 101)}


def test_same_words_in_another_order_match_the_first_row(spark):
    left = spark.createDataFrame([("oats plain",), ("jam red sweet",)], "k string")
    right = spark.createDataFrame([("plain oats", "u2"), ("oats plain", "u3"), ("oats plain", "u1"), ("red sweet jams", "u4")], "k string, url string")
    for match in (fuzzy.exact_best_match, fuzzy.blocked_best_match):
        got = {r.lkey: (r.rid, r.score == 100) for r in match(left, "k", right, "k", "url").collect()}
        assert got == {"oats plain": ("u1", True), "jam red sweet": ("u4", False)}
    assert left.select(sorted_tokens("k").alias("s")).first().s == "oats plain"


def test_profiles_of_all_feeds(spark, tmp_path):
    for name in FEEDS:
        write(spark, tmp_path, name, [])
    (tmp_path / "more").mkdir()
    empty = feed_profiles(spark, str(tmp_path)).collect()
    assert len(empty) == sum(len(tables.SCHEMAS[n].fields) for n in FEEDS)
    assert {(r.total, r.missing, r.missing_pct, r.distinct_values, r.high_missing) for r in empty} == {(0, 0, None, 0, False)}
    write(spark, tmp_path / "more", "registry", [
        {"url": u, "name": n, "price": p, "formats": f} for u, n, p, f in
        [("1", "", 0.0, []), ("2", None, -0.0, ["a,b"]), ("3", " ", float("nan"), ["a", "b"]), ("4", "x", float("nan"), ["a", "b"]), ("5", "", None, [])]])
    for name in set(FEEDS) - {"registry"}:
        write(spark, tmp_path / "more", name, [])
    got = {r.field: r for r in feed_profiles(spark, str(tmp_path / "more")).where("dataset = 'registry'").collect()}
    assert (got["name"].missing, got["name"].missing_pct, got["name"].distinct_values, got["name"].high_missing) == (3, 60.0, 2, True)
    assert (got["price"].missing, got["price"].distinct_values, got["price"].top_counts) == (1, 2, [2, 2])
    assert (got["formats"].missing, got["formats"].distinct_values, got["formats"].top_counts) == (0, 3, [2, 2, 1])
