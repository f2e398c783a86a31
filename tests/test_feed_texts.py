"""The dictionary of feed texts and the feeds written beside it."""
from larder.plans.profiling.feed_texts import feed_text_normalize
from larder.session import work_dir
from tests.test_prices import day, write


def test_dictionary_and_feeds(spark, tmp_path):
    write(spark, tmp_path, "listings", [{"capture_id": i, "product_name": n, "brand": "B", "category": ""} for i, n in enumerate(["Jam  w/o salt", "jam w/o SALT ", "jam w/o SALT ", "!!", None])])
    write(spark, tmp_path, "offers", [{"sku": "1", "product_name": "Org. jam", "description": "A (very) long\ttext", "scraped_at": day(1)}])
    write(spark, tmp_path, "nutrition_facts", [{"product_ref": "1", "serving_size": "1 Cup"}])
    out = work_dir(spark, "test-texts")
    got = {(r.dataset, r.field, r.value_raw, r.value_norm, r.row_count) for r in feed_text_normalize(spark, str(tmp_path), out).collect()}
    assert got == {
        ("listings", "product_name", "Jam  w/o salt", "jam without salt", 1), ("listings", "product_name", "jam w/o SALT ", "jam without salt", 2),
        ("listings", "product_name", "!!", None, 1), ("listings", "brand", "B", "b", 5), ("offers", "product_name", "Org. jam", "org. jam", 1),
        ("offers", "description", "A (very) long\ttext", "a very long text", 1), ("nutrition_facts", "serving_size", "1 Cup", "1 cup", 1)}
    written = spark.read.parquet(f"{out}/listings").orderBy("capture_id").collect()
    assert [r.product_name_norm for r in written] == ["jam without salt"] * 3 + [None] * 2 and written[0].product_name == "Jam  w/o salt"
