"""Price history and the comparison of two retailers' prices, on small made-up feeds."""
import datetime as dt

from larder.plans.prices import jobs
from larder.sources import tables


def day(n):
    return dt.datetime(2026, 2, n)


def write(spark, folder, name, rows):
    """Store rows given as dicts; columns left out are null."""
    schema = tables.SCHEMAS[name]
    full = [tuple(row.get(f.name) for f in schema) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(tables.table_path(str(folder), name))


def listing(capture, n, price, product="p1", ref="123EA"):
    return {"capture_id": capture, "product_id": product, "retailer_product_id": ref, "product_name": "Plain Oats",
            "price_cad": price, "scraped_at": day(n)}


LISTINGS = [
    listing(9, 1, 4.0), listing(2, 2, 4.0), listing(3, 3, 5.0), listing(4, 3, 6.0), listing(5, 4, None), listing(6, 5, float("nan")),
    listing(7, 6, 0.001), listing(8, 7, 4.0), listing(10, 7, 4.0), listing(11, 8, float("inf")), listing(12, 1, 3.0, product=" "),
    listing(13, 1, 3.0, product=None),
]


def test_history_keeps_changes_only(spark, tmp_path):
    write(spark, tmp_path, "listings", LISTINGS)
    rows = jobs.listing_price_history(spark, str(tmp_path)).orderBy("change_no").collect()
    assert [tuple(r) for r in rows] == [
        ("p1", 0, day(1), 9, None, 4.0, None, day(3)),
        ("p1", 1, day(3), 4, 4.0, 6.0, 50.0, day(7)),
        ("p1", 2, day(7), 10, 6.0, 4.0, 100 * -2.0 / 6.0, None),
    ]


def test_gap_uses_the_price_in_force(spark, tmp_path):
    write(spark, tmp_path, "listings", LISTINGS)
    offer = {"sku": "123", "product_name": "Plain Oats", "product_url": "u"}
    seen = [(dt.datetime(2026, 1, 31), "3.50"), (day(2), "3.50"), (day(3), "7"), (day(3), "7"), (day(9), "0"), (day(9), "4.25"), (day(9), "soon")]
    write(spark, tmp_path, "offers", [offer | {"scraped_at": at, "price": price} for at, price in seen])
    rows = jobs.retailer_price_gap(spark, str(tmp_path)).orderBy("observed_at").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (dt.datetime(2026, 1, 31), 3.5, None, None), (day(2), 3.5, 4.0, -0.5), (day(3), 7.0, 6.0, 1.0), (day(3), 7.0, 6.0, 1.0),
        (day(9), 4.25, 4.0, 0.25),
    ]


def test_many_changes_within_and_across_days(spark, tmp_path):
    times = [dt.datetime(2026, 2, 1) + dt.timedelta(hours=5 * n) for n in range(60)]
    prices = [float(1 + n // 2 % 3) for n in range(60)]
    write(spark, tmp_path, "listings", [listing(n, 1, prices[n]) | {"scraped_at": times[n]} for n in range(60)])
    seen = [times[0] + dt.timedelta(hours=7 * n, minutes=1) for n in range(50)]
    write(spark, tmp_path, "offers", [{"sku": "123", "product_name": "Plain Oats", "product_url": "u", "price": "9", "scraped_at": t} for t in seen])
    history = jobs.listing_price_history(spark, str(tmp_path)).orderBy("change_no").collect()
    assert [(r.change_no, r.changed_at, r.price) for r in history] == [(n // 2, times[n], prices[n]) for n in range(0, 60, 2)]
    assert [r.valid_until for r in history] == [*times[2::2], None]
    gaps = jobs.retailer_price_gap(spark, str(tmp_path)).orderBy("observed_at").collect()
    assert [r.listing_price for r in gaps] == [[p for t, p in zip(times, prices) if t <= at][-1] for at in seen]
