"""The catalogue of all sources: every product appears, unmatched ones once."""
from larder.plans.catalogue.all_sources import multi_source_catalogue_build
from larder.session import work_dir
from larder.sources import tables
from tests.test_prices import day, write


def test_links_and_unmatched_rows(spark, tmp_path):
    write(spark, tmp_path, "listings", [
        {"capture_id": 1, "product_id": "p1", "retailer_product_id": "70EA", "product_name": "maple syrup", "brand": "Sweet ", "scraped_at": day(1)},
        {"capture_id": 2, "product_id": "p2", "retailer_product_id": "71EA", "product_name": "Oat drink", "scraped_at": day(1)},
        {"capture_id": 3, "product_id": "p3", "retailer_product_id": "72EA", "product_name": "oat DRINK", "scraped_at": day(1)},
        {"capture_id": 4, "product_name": "no id", "scraped_at": day(1)}])
    write(spark, tmp_path, "offers", [
        {"sku": "70", "product_name": "syrup", "scraped_at": day(1)}, {"sku": "80", "product_name": "oat drink", "scraped_at": day(1)},
        {"sku": "90", "product_name": "old name", "scraped_at": day(1)}, {"sku": "90", "product_name": "tofu", "brand": "X", "scraped_at": day(2)}])
    write(spark, tmp_path, "registry", [{"url": "u1", "name": "syrup maple", "certification": "local"}, {"url": "u2", "name": "goat cheese", "brand": "sweet", "certification": "made here"}])
    write(spark, tmp_path, "brand_directory", [{"brand": "SWEET"}])
    out = work_dir(spark, "test-sources")
    got = sorted(tuple("-" if v is None else v for v in r) for r in multi_source_catalogue_build(spark, str(tmp_path), out).collect())
    assert got == sorted([
        ("northgrocer", "p1", "maple syrup", "Sweet ", "70", "u1", "local", True, "northgrocer,baymarket,registry"),
        ("northgrocer", "p2", "Oat drink", "-", "80", "-", "-", False, "northgrocer,baymarket"),
        ("northgrocer", "p3", "oat DRINK", "-", "80", "-", "-", False, "northgrocer,baymarket"),
        ("baymarket", "90", "tofu", "X", "90", "-", "-", False, "baymarket"),
        ("registry", "u2", "goat cheese", "sweet", "-", "u2", "made here", True, "registry")])
    links = {tuple(r) for r in spark.read.parquet(f"{out}/links").collect()}
    assert links == {("p1", "baymarket", "70", "id digits", 100.0), ("p2", "baymarket", "80", "exact name", 100.0),
                     ("p3", "baymarket", "80", "exact name", 100.0), ("p1", "registry", "u1", "similar name", 100.0)}


def test_every_product_of_the_feeds_appears(spark, odd_dir):
    rows = multi_source_catalogue_build(spark, odd_dir)
    assert rows.count() == rows.select("source", "source_id").distinct().count()
    held = {c: {r[0] for r in rows.select(c).distinct().collect()} for c in ("source_id", "offer_sku", "registry_url")}
    wanted = {c: {r[0] for r in t.select(c).distinct().collect()} - {None} for c, t in (
        ("product_id", tables.listings(spark, odd_dir)), ("sku", tables.offers(spark, odd_dir)), ("url", tables.registry(spark, odd_dir)))}
    assert wanted["product_id"] <= held["source_id"] and wanted["url"] <= held["registry_url"]
    # An older row of a listing may have carried the name that an offer shares, so only current links count.
    assert wanted["sku"] <= held["offer_sku"]
