"""Catalogue searches: known answers, and many requests at once against each one alone."""
import pytest

from larder.plans.catalogue import jobs, search
from larder.session import stored

CATALOGUE = "product_id string, canonical_id string, capture_id long, name string, category string, price_cad double, is_available boolean, nutrition_calories double"
NAMES = ["Old Cheddar Cheese", "Fromage Bleu", "Yogurt 2%", "YOGOURT nature", "Northvale Jam", "jam (northvale)", "Straße ΟΔΟΣ", None, "", "ab", "x+y [z]"]


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [(f"p{i}", f"p{i}", 100 - i, n, [" Dairy & Eggs", "Épicerie fine", None][i % 3], 1.0 * i, [True, False, True, None][i % 4], [None, 5.0][i % 2])
            for i, n in enumerate(NAMES * 5)]
    return stored(spark.createDataFrame(rows, CATALOGUE), "test-catalogue")


def test_filters_and_pages(catalogue):
    def ids(**filters):
        return [(r.position, r.canonical_id, r.total) for r in jobs.search_products(catalogue.where("capture_id > 89"), **filters).orderBy("position").collect()]

    assert ids(search="cheese|fromage", is_available=None) == [(0, "p1", 2), (1, "p0", 2)]
    assert ids(search="cheese|fromage") == [(0, "p0", 1)]
    assert ids(search="yogo?urt", is_available=None, limit=1, offset=1) == [(1, "p2", 2)]
    assert ids(category="dairy & EGGS ", has_nutrition=True, is_available=None) == [(0, "p9", 2), (1, "p3", 2)]
    assert ids(search="^northvale") == [(0, "p4", 1)]
    assert ids(search="nothing like it") == []


@pytest.mark.parametrize("range_rows", [search.RANGE_ROWS, 5])
def test_many_requests_equal_each_one_alone(spark, catalogue, monkeypatch, range_rows):
    monkeypatch.setattr(search, "RANGE_ROWS", range_rows)
    patterns = [None, "cheese|fromage", "yogo?urt", "^northvale", "STRASSE|straße", "οδοσ", r"\[z\]", "x\\+y", "a", "(jam|bleu)", "[yz]ogurt", "jam.*north", "", r"\bold\b", "(?!x)jam", "o{2}|jam"]
    filters = [(None, None, None), ("dairy & EGGS ", True, None), (None, False, True), ("épicerie FINE", None, False)]
    requests = [(i * 4 + j, p, *f, 7, 3 * j) for i, p in enumerate(patterns) for j, f in enumerate(filters)]
    got = {}
    for r in search.search_batch(catalogue, spark.createDataFrame(requests, search.REQUEST)).collect():
        got.setdefault(r.request_id, set()).add((r.position, r.product_id, r.total))
    for number, pattern, category, fed, available, limit, offset in requests[::1 if range_rows > 5 else 9]:
        alone = jobs.search_products(catalogue, pattern, category, fed, available, limit, offset).collect()
        assert got.get(number, set()) == {(r.position, r.canonical_id, r.total) for r in alone}, (pattern, category)


def test_literals_of_patterns():
    assert search.literals("cheese|fromage") == [["cheese"], ["fromage"]]
    assert search.literals("yogo?urt.+plain") == [["yog", "urt", "plain"]]
    assert search.literals(r"a\.bc\b") == [["a.bc"]]
    assert search.literals("(abc)def") == [["def"]]
    for open_pattern in ("ab", "abc|", "(abc)", "[abc]", "(?i)abc", r"\x41bcd", "abc|d.f"):
        assert search.literals(open_pattern) is None


def test_no_requests_and_no_products(spark, catalogue):
    one = spark.createDataFrame([(1, "jam", None, None, None, None, None)], search.REQUEST)
    assert search.search_batch(catalogue, one).count() == 10
    assert not search.search_batch(catalogue.where("false"), one).count() and not search.search_batch(catalogue, one.where("false")).count()
