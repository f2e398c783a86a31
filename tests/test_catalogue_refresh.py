"""Updating a stored catalogue: equal to a whole build, with one row per changed product."""
import datetime as dt

import pytest

from larder.plans.catalogue import jobs, refresh
from larder.session import work_dir
from larder.sources import tables
from larder.sources.keyed_store import KeyedStore
from tests.oracle import norm


def _bag(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_the_store_equals_a_whole_build(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    store = KeyedStore(spark, work_dir(spark, "test-catalogue"), buckets=8)
    changes = refresh.catalogue_refresh(spark, data_dir, store=store).collect()
    whole = jobs.catalogue_build(spark, data_dir)
    assert _bag(refresh.stored_catalogue(store)) == _bag(whole)
    assert changes and len({r.product_id for r in changes}) == len(changes) < whole.count()
    feeds = tables.listings(spark, data_dir), tables.nutrition_facts(spark, data_dir), tables.registry(spark, data_dir)
    versions = store.versions()
    assert not refresh.refresh(store, *feeds).count() and store.versions() == versions


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_each_feed_reaches_the_products_it_concerns(spark):
    def at(day):
        return dt.datetime(2026, 2, day)

    def listing(n, name, day=1, capture=None, **more):
        return {"capture_id": capture or n, "product_id": f"p{n}", "retailer_product_id": f"{n}EA", "product_name": name, "price_cad": 2.0,
                "is_available": True, "scraped_at": at(day), "source": "northgrocer"} | more

    def feeds(listings=(), nutrition=(), registry=()):
        return (_rows(spark, tables.LISTINGS, *listings), _rows(spark, tables.NUTRITION_FACTS, *nutrition), _rows(spark, tables.REGISTRY, *registry))

    store = KeyedStore(spark, work_dir(spark, "test-catalogue"), buckets=4)
    first = refresh.refresh(store, *feeds(
        [listing(1, "maple syrup"), listing(2, "apple cider"), listing(3, "pork pie"), listing(4, None, product_id=None)],
        registry=[{"url": "u5", "name": "pure maple syrup", "scraped_at": at(1)}]))
    assert {(r.product_id, r.action, r.registry_name) for r in first.collect()} == {
        ("p1", "inserted", "pure maple syrup"), ("p2", "inserted", None), ("p3", "inserted", None)}

    changed = refresh.refresh(store, *feeds(
        [listing(3, "pork pie", day=2, capture=9, price_cad=3.5), listing(1, "older name", day=1, capture=0)],
        [{"product_ref": "2EA", "source": "northgrocer", "calories": 40.0, "scraped_at": at(3)},
         {"product_ref": "3EA", "source": "baymarket", "calories": 99.0, "scraped_at": at(3)}],
        [{"url": "u1", "name": "syrup maple", "scraped_at": at(4)}]))
    assert {r.product_id: (r.action, r.changed_columns, r.price_cad, r.registry_name, r.match_score) for r in changed.collect()} == {
        "p1": ("updated", ["registry_name", "match_score"], 2.0, "syrup maple", 100.0),
        "p2": ("updated", ["nutrition_calories"], 2.0, None, None),
        "p3": ("updated", ["price_cad"], 3.5, None, None)}

    # The matched registry row gets another name, so the earlier match counts again.
    renamed = refresh.refresh(store, *feeds(registry=[{"url": "u1", "name": "oat milk", "scraped_at": at(5)}])).collect()
    assert [(r.product_id, r.registry_name) for r in renamed] == [("p1", "pure maple syrup")]
