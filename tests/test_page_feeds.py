"""Feeds from stored pages, which are made up for these tests."""
import json

from larder.plans.pages import feeds
from larder.session import work_dir
from tests.test_prices import day, write


def state(entities, ids, extra=""):
    body = json.dumps({"data": {"products": {"productEntities": entities, "catalogue": {"data": {"productGroups": [{"products": ids}]}}}}})
    return f"<script>window.__INITIAL_STATE__={body[:-1]}{extra}}};</script>"


def detail(sku, **fields):
    return f'<script type="application/ld+json">{json.dumps({"@type": "Product", "sku": sku} | fields)}</script>'


def entity(number, **fields):
    return {"retailerProductId": number} | fields


def test_products_are_merged_from_both_kinds_of_pages(spark, tmp_path):
    table = "<div><h2>Nutrition</h2><table><tr><td>Calories</td><td>120</td></tr></table></div>"
    many = {f"m{i}": entity(f"M{i}", name="x") for i in range(320)}
    pages = [
        state({"a": entity("1", name=" ", brand="B", price={"current": {"amount": 2.5}}, size="1 L"), "b": entity("2", name="older")}, ["a", "b", "gone"]),
        state({"b": entity("2", name="newer"), "c": entity(None, name="no id")}, ["b", "c"]),
        detail("1", name="Oat drink", description="d", offers={"price": "9"}, nutrition={"calories": "80 kcal"}) + table,
        detail("3", name="Only here", brand={"name": "C"}, offers={"price": "4.5"}, nutrition={"calories": "75 kcal"}),
        "", "<p>nothing</p>", '<script type="application/ld+json">{"@type": "Product", </script>', state(many, list(many)), None]
    write(spark, tmp_path, "product_pages", [{"page_id": i, "url": f"u{i}", "html": h, "fetched_at": day(1 + i)} for i, h in enumerate(pages)])
    out = work_dir(spark, "test-page-feeds")
    got = {r.retailer_product_id: tuple(r)[1:] for r in feeds.page_feeds_build(spark, str(tmp_path), out).collect()}
    assert len(got) == 323 and {k: v for k, v in got.items() if k[0] != "M"} == {
        "1": ("a", "Oat drink", "B", 2.5, "1 L", "", "d", 120.0, True, True),
        "2": ("b", "newer", None, None, "", "", None, None, True, False),
        "3": (None, "Only here", "C", 4.5, None, None, None, 75.0, False, True)}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/unread").select("page_id", "reason").collect()} == {
        (4, "empty page"), (5, "no product data"), (6, "JSON-LD without a readable product"), (8, "empty page")}
    assert [r.product_id for r in spark.read.parquet(f"{out}/missing_entities").collect()] == ["gone"]
    assert {(r.product_ref, r.calories) for r in spark.read.parquet(f"{out}/nutrition").collect()} == {("1", 120.0), ("3", 75.0)}
