"""Corpus operators on texts that the tests make up, odd rows included."""
import random
from array import array

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import exact, jaccard, language, licences, packing, pieces, quality
from larder.llm.inputs import fold, vocabulary_file, with_row_ids
from larder.session import stored

SCHEMA = "doc_id long, text string, lang string, row_id string, score double"  # two names that operators use themselves
ODD = ["", None, " ", "a", "...", "word " * 3000, "x" * 5000, "é ü ß", "<|endoftext|> it's 12ab", "a\tb\n\nc  d"]


def documents(spark, texts, ids=None):
    rows = [(i, t, None, None, None) for i, t in zip(ids or range(len(texts)), texts)]
    return stored(spark.createDataFrame(rows, SCHEMA), "test-documents")


def prose(seed, words, syllables=("ka", "lo", "mi", "ner", "tu", "sa", "vel")):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_packing_is_gapless_and_keeps_every_token(spark):
    docs = documents(spark, [*ODD, *(prose(i, 40 * i) for i in range(30))])
    file = vocabulary_file(packing.TOKENIZER)
    rows = packing.pack(stored(packing.token_pieces(docs, file), "test-pieces")).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for doc in docs.collect():
        own = rows[rows.doc_id == doc.doc_id].sort_values("piece")
        ids = list(array("I", b"".join(own.ids)))
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert list(own.length[:-1]) == [packing.CAPACITY] * (len(own) - 1)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= packing.CAPACITY


def test_packing_plan_needs_no_more_bins_than_plain_best_fit():
    rng = np.random.default_rng(3)
    for _ in range(100):
        items = rng.integers(1, 51, rng.integers(1, 60))
        rooms = []
        for item in sorted(items, reverse=True):
            fitting = [r for r in rooms if r >= item]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 50) - item)
        lengths, counts = np.unique(items, return_counts=True)
        plan = packing.Plan(dict(zip(lengths.tolist(), counts.tolist())), 50)
        assert -(-items.sum() // 50) <= plan.bins <= len(rooms) and plan.placed.sum() == len(items)


def test_pieces_equal_the_library_and_decode_with_dropout():
    file = vocabulary_file(pieces.VOCABULARY)
    library, plain = sentencepiece.SentencePieceProcessor(model_file=file), pieces.PieceCoder(file)
    texts = [t or "" for t in ODD] + [prose(1, 50)]
    assert [list(array("I", plain.encode(t))) for t in texts] == [library.encode(t) for t in texts]
    cuts = set()
    for seed in range(4):
        coder = pieces.PieceCoder(file, 0.3, seed)
        cuts.add(coder.encode(texts[-1]))
        assert coder.encode(texts[-1]) == pieces.PieceCoder(file, 0.3, seed).encode(texts[-1])
        assert all(coder.decode(coder.encode(t)) == t for t in [*texts, "▁a ▁▁ b▁"])
    assert len(cuts) == 4


def test_dropout_cuts_a_word_anew_wherever_it_occurs():
    file = vocabulary_file(pieces.VOCABULARY)
    library, coder = sentencepiece.SentencePieceProcessor(model_file=file), pieces.PieceCoder(file, 0.1)
    plain = library.encode("understanding")
    share = sum(library.encode("understanding", enable_sampling=True, alpha=0.1, nbest_size=-1) == plain for _ in range(4000)) / 4000
    cuts = [coder.encode("understanding", document) for document in range(4000)]
    assert len({*cuts}) > 20 and abs(cuts.count(array("I", plain).tobytes()) / 4000 - share) < 0.05
    line = coder.encode("understanding " * 4000)
    assert abs(line.count(array("I", plain).tobytes()) / 4000 - share) < 0.05


def test_long_words_are_cut_like_short_ones(monkeypatch):
    file = vocabulary_file(pieces.VOCABULARY)
    texts = [prose(i, 60) for i in range(20)] + ["understanding" * 100]
    short = [pieces.PieceCoder(file, 0.2).encode(t) for t in texts[:-1]]
    monkeypatch.setattr(pieces, "SHORT", 0)
    monkeypatch.setattr(pieces, "LONG", 0)
    coder = pieces.PieceCoder(file, 0.2)
    assert short == [coder.encode(t) for t in texts[:-1]]
    assert len({coder.encode(texts[-1], document) for document in range(20)}) == 20 and coder.decode(coder.encode(texts[-1])) == texts[-1]


def test_row_ids_stay_when_files_are_split_differently(spark):
    rows = with_row_ids(stored(spark.range(1000).repartition(8), "test-rows"))
    before = {r.id: r.row_id for r in rows.collect()}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        after = {r.id: r.row_id for r in rows.select("id", "row_id").where("id >= 0").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert before == after and len({*before.values()}) == 1000


def test_exact_copies(spark):
    docs = documents(spark, ["a  b", "a b", "c", None, "", "c", "a\n\tb", " "], [5, 3, 1, 8, 7, 1, None, 9])
    rows = with_row_ids(docs.select("doc_id", "text"))
    for boundary in (0, 4, 100):  # all new, some known, all known
        found = exact.find_copies(rows, F.coalesce(F.col("doc_id") <= boundary, F.lit(False))).collect()
        got = sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in found)
        assert got == sorted([("5", 3, 3, False), ("3", 3, 3, True), ("1", 1, 2, True), ("1", 1, 2, False),
                              ("8", 7, 2, False), ("7", 7, 2, True), ("None", 3, 3, False), ("9", 9, 1, True)])


def test_fuse_filter_has_no_false_negatives():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 50, 20_000):
        keys, others = rng.integers(-2**63, 2**63 - 1, size), rng.integers(-2**63, 2**63 - 1, 20_000)
        made = exact.FuseFilter.build(keys)
        assert made.has(keys).all() and made.has(others).mean() < 0.01


@pytest.mark.parametrize("block", [jaccard.BLOCK, 7])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    base, texts = prose(1, 120).split(), [*ODD, "One two three", "one, two THREE", prose(9, 200)]
    for i in range(40):  # copies with one to nine words changed
        copy = list(base)
        for j in range(i % 9 + 1):
            copy[(7 * i + 13 * j) % len(copy)] = f"new{i}x{j}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = [w for w in ("".join(filter(str.isalnum, w)) for w in (text or "").lower().split()) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [sum(1 for j, t in enumerate(sets) if i != j and s and t and len(s & t) >= 0.8 * len(s | t)) for i, s in enumerate(sets)]
    docs = documents(spark, texts)
    found = jaccard.near_copies(with_row_ids(docs.select("doc_id", "text"))).orderBy("doc_id").collect()
    assert [r.links for r in found] == links
    assert sum(r.kept for r in found) == len({r.class_id for r in found})


def test_matched_prefix_is_shortened_as_far_as_the_pairs_need(spark):
    def depth(changed, pairs=300, values=jaccard.TREES * jaccard.DEEPEST):
        """The depth for made-up signatures of which each second one has a share of other values."""
        rng, rows = np.random.default_rng(2), []
        for pair in range(pairs):
            sign = rng.integers(0, 2**32, values, np.uint32)
            other = np.where(rng.random(values) < changed, rng.integers(0, 2**32, values, np.uint32), sign)
            rows += [(2 * pair, sign.tobytes()), (2 * pair + 1, other.tobytes())]
        classes = stored(spark.createDataFrame(rows, "row_id long, signs binary"), "test-signatures")
        family, found_at = jaccard.families(classes, 0.8, jaccard.RECALL, 1)
        assert family.count() == 2 * pairs
        return found_at

    assert depth(0.02) == jaccard.DEEPEST > 5 >= depth(0.18)
    assert jaccard.expected_recall({}, 8, 8, 0.8) == pytest.approx(1 - (1 - 0.8 ** 8) ** jaccard.TREES)


def test_blocks_of_a_large_family_do_not_share_a_task(spark):
    rows = spark.range(2000).select(F.col("id").alias("row_id"), F.when(F.col("id") < 1900, 0).otherwise(F.col("id")).alias("root"))
    dealt = jaccard._blocks(rows, "root", "row_id", rows.groupBy("root").agg(F.count("*").alias("size")), 100, 1).toPandas()
    assert dealt.groupby("task").size().max() <= 300
    parts = dealt[dealt.root == 0].part.nunique()
    assert len(dealt[dealt.root == 0][["left", "right"]].drop_duplicates()) == parts * (parts + 1) // 2


def test_licence_notices(spark):
    docs = documents(spark, ["Some text.\nReleased under the MIT License.\nMore text.", "licensed under the APACHE license version 2.0", "Released in June", *ODD])
    assert {(r.doc_id, r.licence) for r in licences.scan(docs).collect()} == {(0, "MIT"), (1, "Apache-2.0")}


def test_licence_notice_repeated_in_one_long_line_and_in_repeated_rows(spark):
    docs = documents(spark, ["Released under the MIT License. " * 500] * 2, ids=[7, 7])
    found = licences.scan(docs).collect()
    assert [(r.doc_id, r.licence) for r in found] == [(7, "MIT")] * 2 and found[0].similarity >= 0.8


def test_language_and_quality_on_held_out_texts(spark):
    tongues = {"aa": ("ka", "lo", "mi"), "bb": ("ner", "tus", "vel")}
    rows = [(i, prose(i, 30, tongues[lang]), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "test-tongues")
    model = language.train(docs.where("doc_id < 60"), vocabulary_file(language.VOCABULARY))
    assert [model.languages[i % 2] for i in range(60, 80)] == [lang for lang, _ in model.predict([r[1] for r in rows[60:]])]
    assert list(model.predict([None, "", "12 !"])) == [("und", 0.0)] * 3
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    judge = quality.train(docs, labels)
    assert [s >= 0.5 for s in judge.predict([r[1] for r in rows[60:]])] == [bool(i % 2) for i in range(60, 80)]


def test_held_out_labels_change_no_score(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 30, [("ka", "lo"), ("ner", "tus")][i % 2])) for i in range(60)], "doc_id long, text string")
    scores = []
    for name, flipped in (("plain", 0), ("flipped", 1)):
        held_out = fold(F.col("doc_id"), 4) == 2
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        quality_mark = F.when(held_out, F.lit(flipped)).otherwise(F.col("doc_id") % 2).cast("int")
        docs.select("doc_id", quality_mark.alias("quality")).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append([tuple(r) for r in quality.document_quality(spark, f"{tmp_path}/{name}").orderBy("doc_id").collect()])
    assert scores[0] == scores[1] and 0 < sum(r[1] for r in scores[0]) < 60


def test_pipeline_stages_accept_odd_and_empty_tables(spark, small_dir):
    for texts in ([], [*ODD, *ODD]):
        docs = documents(spark, texts)
        for name, stage in corpus_pipeline.STAGES:
            out = stored(stage(spark, docs, small_dir), "test-stage")
            if name != corpus_pipeline.STAGES[-1][0]:
                assert out.columns == docs.columns and out.count() <= len(texts)
            assert bool(texts) or not out.count()
