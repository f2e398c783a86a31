"""Entities: flattening then nesting gives the entities back; lookups return only requested ids."""
from larder.plans.catalogue import jobs


def rows(df):
    return sorted((tuple(r) for r in df.select("canonical_id", "name", "nutrition", "registry", "sources").collect()),
                  key=lambda t: t[0])


def test_flatten_then_nest_round_trips(spark, odd_dir):
    ents = jobs.entity_build(spark, odd_dir)
    assert rows(jobs.nest_entities(jobs.flatten_entities(ents))) == rows(ents)


def test_lookup_returns_requested_entities_once(spark, small_dir):
    ents = jobs.entity_build(spark, small_dir)
    ids = [r.canonical_id for r in ents.limit(3).collect()]
    # Made-up request: two known ids, one of them twice, and an id no entity has.
    req = spark.createDataFrame([(ids[0],), (ids[0],), (ids[1],), ("no-such-id",)], "canonical_id string")
    got = [r.canonical_id for r in jobs.lookup_products(ents, req).collect()]
    assert sorted(got) == sorted(ids[:2])
    matched = [r for r in ents.collect() if r.registry is not None]
    assert all(r.registry.match_score is not None for r in matched)


def test_products_are_picked_once_for_the_match_and_the_entities(spark, small_dir):
    """Later steps start from stored rows, not from the listing feed again."""
    for df in (jobs.registry_fuzzy_match(spark, small_dir), jobs.entities(spark, small_dir)):
        assert df.count() and not [f for f in df.inputFiles() if "listings.parquet" in f]
