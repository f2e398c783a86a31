"""Packing of tokenized documents into training sequences of a fixed length.

How items pack depends on their lengths only, and no length exceeds the capacity. So the
plan is made from the histogram of lengths, whose size is bounded however many documents
there are: first a Martello-Toth reduction fixes bins that dominate every alternative,
then best-fit decreasing packs what remains. The plan says, for runs of items of one
length, which sequences they fill and where. Spark numbers the items of each length and
looks up their places.

Cases: a null text counts as empty and yields the end token alone. Repeated rows are
packed as documents of their own. An empty table gives an empty result.
"""
from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.inputs import table, vocabulary_file
from larder.llm.words import kept
from larder.session import stored

CAPACITY = 4096
TOKENIZER = "word_bpe_49k.json"
END_TOKEN = 1
#: About so many items of one length are numbered in one task.
NUMBERED_TOGETHER = 1_000_000
#: Marks that form one part of their own after a word.
MARKS = "".join(set(string.punctuation) - {"'"})


class Known(dict):
    """Remembers computed values: the latest `most` to `2 * most` that were asked for."""

    def __init__(self, compute, most: int) -> None:
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class FastTokenizer:
    """Token ids of whole texts, as little-endian 32-bit numbers, equal to those of the tokenizer file.

    For tokenizers that lower the case, drop white space and merge bytes within words: each
    word is looked up, and only words new to the worker are tokenized. Words of Latin letters
    go straight to the merge model; all others take the tokenizer's whole path.
    """

    def __init__(self, tokenizer_file: str, most: int = 250_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge, self.letters = self.tokenizer.model.tokenize, _byte_letters()
        self.words, self.parts = Known(self._word, most), Known(self._part, most // 2)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.merge(spelled)]).tobytes()

    def _word(self, word: str) -> bytes:
        if word and max(word) < "\u0250":
            stem = word.lower()
            letters = stem.rstrip(MARKS)
            if letters.isalpha():
                return self.parts[letters] + self.parts[stem[len(letters):]]
        return self._ids(word)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize `docs.text`, end each document with token 1 and cut those longer than `capacity`.

    One row per piece: doc_id, piece (from 0), start, length and ids (little-endian 32-bit numbers).
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = kept(("tokens", tokenizer_file), lambda: FastTokenizer(tokenizer_file))
        end = array("I", [END_TOKEN]).tobytes()
        for texts in batches:
            yield pd.Series([tokenizer.encode(text or "") + end for text in texts], dtype=object)

    whole = docs.select("doc_id", encode.asNondeterministic()("text").alias("all_ids"))
    size = F.octet_length("all_ids") / 4
    pieces = whole.select("doc_id", "all_ids", F.explode(F.sequence(F.lit(0), F.ceil(size / capacity).cast("int") - 1)).alias("piece"))
    start = F.col("piece").cast("long") * capacity
    return pieces.select(
        "doc_id", "piece", start.alias("start"), F.least(F.lit(capacity), size - start).cast("long").alias("length"),
        F.substring("all_ids", start * 4 + 1, F.lit(capacity * 4)).alias("ids"))


class Plan:
    """Places for items of given lengths in bins of one capacity."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.bins = capacity, 0
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.placed = np.zeros(capacity + 1, np.int64)
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first item, items in each bin, first bin, offset there
        self._reduce()
        self._best_fit()

    def _place(self, length: int, bins: int, each: int, first_bin: int, offset: int) -> None:
        self.runs.append((length, int(self.placed[length]), each, first_bin, offset))
        self.placed[length] += bins * each
        self.left[length] -= bins * each

    def _fix(self, lengths: list[int], bins: int) -> None:
        """Close `bins` bins that hold one item of each of `lengths`."""
        offset = 0
        for length in lengths:
            self._place(length, bins, 1, self.bins, offset)
            offset += length
        self.bins += bins

    def _largest(self, room: int) -> int:
        """The largest length left that fits, or 0."""
        fitting = np.flatnonzero(self.left[:max(0, room) + 1])
        return int(fitting[-1]) if len(fitting) else 0

    def _reduce(self) -> None:
        """Fix bins that some best packing contains.

        With the item `big` in a bin: if no other fits, it stays alone. If an item fills the
        bin exactly, or only one more item fits at all, the largest that fits dominates every
        other choice, since whatever it replaces fits where it came from.
        """
        for big in range(self.capacity, 0, -1):
            while count := int(self.left[big]):
                self.left[big] -= 1
                room = self.capacity - big
                partner = self._largest(room)
                smallest = np.flatnonzero(self.left)[:1]
                two = 2 * int(smallest[0]) if len(smallest) and self.left[smallest[0]] > 1 else self._two_smallest()
                self.left[big] += 1
                if not partner:
                    self._fix([big], count if big > room else 1)
                elif partner == room or two > room:
                    self._fix([big, partner], count // 2 if partner == big else min(count, int(self.left[partner])))
                else:
                    break

    def _two_smallest(self) -> int:
        present = np.flatnonzero(self.left)[:2]
        return int(present.sum()) if len(present) == 2 else self.capacity + 1

    def _best_fit(self) -> None:
        """Largest items first, each into the fullest bin that has room."""
        open_bins: dict[int, list[tuple[int, int]]] = {}  # by room: first bin and number of bins

        def keep(room: int, first: int, bins: int) -> None:
            if room and bins:
                open_bins.setdefault(room, []).append((first, bins))

        for length in range(self.capacity, 0, -1):
            for room in sorted(r for r in open_bins if r >= length):
                while self.left[length] and open_bins.get(room):
                    first, bins = open_bins[room].pop()
                    self._fill(length, room, first, bins, keep)
                if not open_bins.get(room):
                    open_bins.pop(room, None)
            if self.left[length]:
                bins = -(-int(self.left[length]) // (self.capacity // length))
                self.bins += bins
                self._fill(length, self.capacity, self.bins - bins, bins, keep)

    def _fill(self, length: int, room: int, first: int, bins: int, keep) -> None:
        each, offset, items = room // length, self.capacity - room, int(self.left[length])
        full = min(bins, items // each)
        if full:
            self._place(length, full, each, first, offset)
            keep(room - each * length, first, full)
        rest = min(items - full * each, each) if full < bins else 0
        if rest:
            self._place(length, 1, rest, first + full, offset)
            keep(room - rest * length, first + full, 1)
        keep(room, first + full + bool(rest), bins - full - bool(rest))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` from 1 to `capacity`; other columns stay.

    `pieces` should be stored: it is read twice and must hold the same rows each time.
    """
    sizes = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # a row per length: `capacity` at most
    plan = Plan(sizes, capacity)
    runs = np.array(plan.runs, np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    span = max([1, *sizes.values()])
    keys = runs[:, 0] * span + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, item: pd.Series) -> pd.DataFrame:
        length, item = length.to_numpy(np.int64), item.to_numpy(np.int64)
        _, begins, each, first_bin, offset = runs[np.searchsorted(keys, length * span + item, "right") - 1].T
        return pd.DataFrame({"sequence_id": first_bin + (item - begins) // each, "offset": offset + (item - begins) % each * length})

    # The items of a length are numbered in groups, so that a very common length is no single task.
    groups = -(-span // NUMBERED_TOGETHER)
    rest = [F.col(c) for c in pieces.columns if c not in ("length",)]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("length", *rest), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_group").agg(F.count("*").alias("_size")).select(
        "length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*rest)) - 1
    numbered = dealt.withColumn("_item", within).join(starts, ["length", "_group"])
    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_item")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    return pack_whole(table(spark, data_dir, "documents"), tokenizer_file or vocabulary_file(TOKENIZER))


def pack_whole(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize and pack `docs`; each piece has the CRC-32 of its token ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer_file)
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
