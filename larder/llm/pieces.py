"""SentencePiece encoding with seeded merge dropout, and decoding.

A word starts as single characters. Candidates are all merges of two neighbours that give
a piece of the vocabulary, best piece first. With dropout, each merge of each word of a document is
skipped with the same probability, whatever happens to the others. The draws come from a hash of the seed
and the document, so one seed always gives the same pieces, and a word is cut anew wherever it
occurs. Without dropout the result equals that of the SentencePiece library. All cuts decode to the same text.

What is drawn is the number of merges up to the next one skipped. Most words are passed without a skip
and have their plain cut; a worker remembers the others by word and skipped merges.

Cases: a null text counts as empty and has no pieces. Characters outside the vocabulary become
byte pieces; so does a literal word-start sign, which would otherwise decode to a space.
"""
from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from random import Random

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import table, vocabulary_file
from larder.llm.packing import Known
from larder.llm.words import kept

VOCABULARY = "piece_bpe_32k.model"
DROPOUT = 0.1
START = "▁"
#: Words with more merges hardly ever skip the same ones twice, so their cuts are not remembered.
LONG = 30
#: Characters up to which a list of ranks is faster than an agenda.
SHORT = 60


class PieceCoder:
    """Cuts texts into pieces of one vocabulary and joins them again."""

    def __init__(self, model_file: str, dropout: float = 0.0, seed: int = 0, most: int = 150_000) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        self.dropout, self.seed = dropout, seed
        self.spread = 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.ranks = {model.id_to_piece(i): rank for rank, i in enumerate(order) if len(model.id_to_piece(i)) > 1}
        self.surface = {i: piece.replace(START, " ").encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.sign, self.line_break = self._spelled(START), self._spelled("\n")
        self.plain, self.varied = Known(self._cut, most), Known(lambda key: self._cut(*key), most)
        if any("\n" in piece for piece in self.ids):
            raise ValueError("lines can't be cut apart with this vocabulary")

    def _cut(self, word: str, skips: Iterable[int] = ()) -> tuple[bytes, int]:
        """The pieces of a word and the number of merges that came up. `skips` numbers those to skip, in rising order."""
        pieces, merges = (self._merge if len(word) <= SHORT else self._merge_long)(word, iter(skips))
        found = array("I")
        for piece in pieces:
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found.extend(self.bytes[b] for b in piece.encode("utf-8", "surrogatepass"))
        return found.tobytes(), merges

    def _merge(self, word: str, skips: Iterator[int]) -> tuple[list[str], int]:
        """Merge by a plain list of the neighbours' ranks, which is fastest for few characters."""
        pieces, rank_of, none = list(word), self.ranks.get, 1 << 31
        ranks = [rank_of(word[i:i + 2], none) for i in range(len(word) - 1)]
        merges, skip = 0, next(skips, -1)
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            merges += 1
            if merges - 1 == skip:
                ranks[at], skip = none, next(skips, -1)
                continue
            pieces[at] += pieces.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(pieces[at] + pieces[at + 1], none)
            if at:
                ranks[at - 1] = rank_of(pieces[at - 1] + pieces[at], none)
        return pieces, merges

    def _merge_long(self, word: str, skips: Iterator[int]) -> tuple[list[str], int]:
        """The same by an agenda, whose time hardly grows faster than the word."""
        size, rank_of = len(word), self.ranks.get
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        agenda = [(rank, i, i + 1, i + 2) for i in range(size - 1) if (rank := rank_of(word[i:i + 2])) is not None]
        heapify(agenda)
        merges, skip = 0, next(skips, -1)
        while agenda:
            _, start, middle, end = heappop(agenda)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two has merged with another neighbour
            merges += 1
            if merges - 1 == skip:
                skip = next(skips, -1)
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            if end < size:
                far = ends[end]
                rank = rank_of(word[start:far])
                if rank is not None:
                    heappush(agenda, (rank, start, end, far))
            if start:
                left = before[start]
                rank = rank_of(word[left:end])
                if rank is not None:
                    heappush(agenda, (rank, left, start, end))
        pieces, at = [], 0
        while at < size:
            pieces.append(word[at:ends[at]])
            at = ends[at]
        return pieces, merges

    def _gap(self, draw: Callable[[], float]) -> int:
        """How many merges pass before the next skipped one."""
        return int(math.log(1 - draw()) * self.spread)

    def _vary(self, word: str, merges: int, skip: int, draw: Callable[[], float]) -> tuple[bytes, int]:
        """The pieces of a word whose merge number `skip` is skipped, and how many merges of the next words pass before another is."""
        skips = (skip,)
        if merges > LONG:
            drawn = [skip]

            def following() -> Iterator[int]:
                while True:
                    yield drawn[-1]
                    drawn.append(drawn[-1] + 1 + self._gap(draw))

            ids, merges = self._cut(word, following())
            return ids, drawn[-1] - merges
        while True:
            ids, merges = self.varied[word, skips]
            skip += 1 + self._gap(draw)
            if skip >= merges:
                return ids, skip - merges
            skips += (skip,)

    def encode(self, text: str, document: object = None) -> bytes:
        """Piece numbers as little-endian 32-bit numbers. With dropout, equal texts of different documents are cut differently."""
        if not text:
            return b""
        passing, draw = math.inf, None
        if self.dropout:
            draw = Random(hashlib.blake2b(f"{self.seed} {document} {text}".encode("utf-8", "surrogatepass")).digest()).random
            passing = self._gap(draw)
        # No piece holds a line break, or a word-start sign after another character: lines and words can be cut apart.
        first, *rest = text.split(START)
        coded, plain = [], self.plain
        for part in (START + first, *rest):
            for line in part.split("\n"):
                for word in self._words(line):
                    ids, merges = plain[word]
                    if merges > passing:
                        ids, passing = self._vary(word, merges, passing, draw)
                    else:
                        passing -= merges
                    coded.append(ids)
                coded.append(self.line_break)
            coded[-1] = self.sign
        return b"".join(coded[:-1])

    @staticmethod
    def _words(line: str) -> list[str]:
        if "  " in line or line.startswith(START + " "):
            return re.findall(f"{START}*[^{START}]+|{START}+", line.replace(" ", START))
        return line.replace(" ", " " + START).split(" ")

    def _spelled(self, text: str) -> bytes:
        return array("I", [self.bytes[b] for b in text.encode()]).tobytes()

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.surface.__getitem__, array("I", ids))).decode("utf-8", "surrogatepass")
        return text[1:]  # the sign that starts the first word


def encode_pieces(text: Column, document: Column, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> Column:
    """A struct for each text: `ids`, its pieces as little-endian 32-bit numbers, and `lossless`, whether they decode to it.

    `document` is the id by which equal texts are told apart.
    """

    @F.pandas_udf("ids binary, lossless boolean")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        coder = kept(("pieces", model_file, dropout, seed), lambda: PieceCoder(model_file, dropout, seed))
        for texts, documents in batches:
            ids = [coder.encode(text or "", document) for text, document in zip(texts, documents)]
            yield pd.DataFrame({"ids": ids, "lossless": [coder.decode(i) == (text or "") for i, text in zip(ids, texts)]})

    return encode.asNondeterministic()(text, document.cast("string"))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of each row of piece numbers."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(model_file)
        for rows in batches:
            yield pd.Series([coder.decode(ids or b"") for ids in rows], dtype=object)

    return decode(ids)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as pieces with merge dropout, and whether they decode to the same text."""
    model_file = model_file or vocabulary_file(VOCABULARY)
    coded = table(spark, data_dir, "documents").select("doc_id", encode_pieces(F.col("text"), F.col("doc_id"), model_file).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_pieces"), "coded.ids", "coded.lossless")
