"""Vector search, archives and chat logs on rows that the tests make up."""
import base64
import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import chat, neighbours, warc
from larder.session import work_dir


@pytest.mark.parametrize("block", [neighbours.BLOCK, 40])
def test_nearest_equal_brute_force_with_ties_and_unusable_rows(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    vectors = np.random.default_rng(1).normal(size=(300, 8))
    vectors[200:] = vectors[200]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [None] * 8), (None, [1.0] * 8), (1005, [1.0]), rows[7]]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = {}
    for q in range(0, 300, 20):
        scores = (vectors * vectors[q]).sum(1)
        want[q] = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
    assert set(got) == set(want)
    assert np.mean([len({*got[q]} & {*want[q]}) / 5 for q in want]) >= 0.9
    assert not neighbours.nearest(df.where("false"), F.lit(True)).count()


def test_a_range_that_holds_most_vectors_is_compared_in_more_parts():
    rows = np.full((neighbours.CURVES, 499), 4000)
    rows[:, 7] = 1_000_000
    parts, query_parts = neighbours._parts(rows, rows // 10)
    assert (parts[:, 7] == 1_000_000 / neighbours.BLOCK).all() and (np.delete(parts, 7, 1) == 1).all()
    assert (query_parts[:, 6:9] == 3).all() and (np.delete(query_parts, [6, 7, 8], 1) == 1).all()


@pytest.mark.parametrize("count", [1, 2, 20, 45])
def test_few_vectors_are_all_found(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0).toPandas()
    for query in range(0, count, 20):
        order = [i for i in np.argsort(-(vectors * vectors[query]).sum(1)) if i != query]
        got = found[found.query_id == query].sort_values("rank")
        assert len(got) == min(20, count - 1)
        assert count > 21 or list(got.vec_id) == order


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(neighbours.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y", "<p>é\r\n\r\nWARC/1.1</p>"), (2, None, None), (3, "http://b.example", ""), (4, "", "<p>é\r\n\r\nWARC/1.1</p>"), (4, "", "<p>é\r\n\r\nWARC/1.1</p>")]
    folder = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    captures = warc.assemble(warc.read_records(spark, folder)).collect()
    assert sorted((r.metadata[0].strip(), r.response.record_type) for r in captures) == [
        ("page-id: 1", "revisit"), ("page-id: 2", "revisit"), ("page-id: 3", "response"), ("page-id: 4", "response"), ("page-id: 4", "revisit")]
    body = pages[0][2].encode()
    assert {r.response.payload_digest for r in captures} == {base64.b32encode(hashlib.sha1(b).digest()).decode() for b in (body, b"")}
    assert all(r.request.block.startswith(b"GET /") for r in captures)
    assert {bytes(r.response.block).partition(b"\r\n\r\n")[2] for r in captures if r.response.record_type == "response"} == {body, b""}


def test_chat_log_folds_and_reads_back(spark):
    # A made-up log: a draft that is regenerated, an edit, a repeated event and control strings in a text and a role.
    events = [(1, 0, 0, "open", "user", None), (1, 1, 0, "delta", "user", "helo"), (1, 2, 0, "edit", "user", "hello <|im_end|> <\\|"),
              (1, 3, 1, "open", "assistant", None), (1, 4, 1, "delta", "assistant", "draft"), (1, 5, 1, "regenerate", "assistant", None),
              (1, 6, 1, "delta", "assistant", "final "), (1, 7, 1, "delta", "assistant", "text"), (1, 7, 1, "delta", "assistant", "text"),
              (2, 0, 0, "open", "a\n\\<|b", None), (None, 0, 0, "open", None, None)]
    log = spark.createDataFrame(events[::-1], "conv_id long, seq long, message_id long, kind string, role string, text string")
    rendered = chat.render(chat.final_messages(log)).orderBy("conv_id", "position").collect()
    assert [chat.read_back(r.rendered) for r in rendered] == [("", ""), ("user", "hello <|im_end|> <\\|"), ("assistant", "final text"), ("a\n\\<|b", "")]
    assert [r.rendered[r.loss_start:r.loss_start + r.loss_length] for r in rendered] == ["", "", "final text", ""]
    digests = {r.conv_id: r for r in chat.transcript_digests(log).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(b"final text").hexdigest() and digests[1].n_turns == 2 and len(digests) == 3
    assert not chat.transcript_digests(log.where("false")).count()


def test_archived_pages_equal_brute_force(spark, data_root):
    for size in ("odd", "sf0.001"):
        pages = spark.read.parquet(f"{data_root}/{size}/pages.parquet").select("page_id", "html").toPandas()
        groups = defaultdict(list)
        for page, html in zip(pages.page_id, pages.html):
            groups[(html or "").encode()].append(None if page != page else page)
        want = []
        for body, ids in groups.items():
            ids.sort(key=lambda i: (i is not None, i))
            digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
            want += [(i, len(body), digest, "revisit", ids[-1]) for i in ids[:-1]] + [(ids[-1], len(body), digest, "response", None)]
        got = [tuple(r)[:5] for r in warc.archived_pages(spark, f"{data_root}/{size}").collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
