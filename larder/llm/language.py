"""Language identification with unigram models over word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum, over all ways to cut it into pieces, of the product
of the piece probabilities; a forward pass over the word finds it. A text scores the sum
of the logarithms over its words, and the scores of all languages are normalised to 1.

Piece probabilities are learned by expectation-maximisation from the word counts of a
bounded sample of labelled texts. Only letters count: digits, marks and case are ignored.

Cases: a text that is null, empty or without a letter is `und` with score 0; so is every
text if no labelled row was given. Ties go to the first language in alphabetical order.
"""
from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import fold, sampled, table, vocabulary_file
from larder.llm.words import WordRows, joined, kept, rolling_hashes

UNDETERMINED = "und"
VOCABULARY = "piece_bpe_32k.model"
LONGEST_PIECE = 8
#: Longer words are scored in parts of this many letters, which keeps products within double range.
LONGEST_WORD = 30


class Vocabulary:
    """The lower-case pieces of letters in a public vocabulary, found by hash. Number 0 stands for any other letter.

    A word starts with a space here, so a piece that starts a word does too.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = (model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size()))
        pieces = [p for p in dict.fromkeys(names) if len(p) <= LONGEST_PIECE and p == p.lower() and (p == " " or p.removeprefix(" ").isalpha())]
        hashes = np.array([[h[0] for _, h in rolling_hashes(np.array([*map(ord, p)], np.uint64), len(p))][-1] for p in pieces])
        self.hashes, self.size = np.sort(hashes), len(pieces) + 1
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(42)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or 0."""
        found = np.zeros(len(hashes), np.int64)
        likely = np.flatnonzero(self.seen[self._slot(hashes)])
        at = np.searchsorted(self.hashes, hashes[likely]).clip(max=len(self.hashes) - 1)
        found[likely] = np.where(self.hashes[at] == hashes[likely], at + 1, 0)
        return found


class Lattice:
    """All pieces that occur in a list of words, as arrays: word number, start, end and piece."""

    def __init__(self, words: list[str], pieces: Vocabulary) -> None:
        codes, starts, sizes = joined(words)
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(codes)) - starts[owner]
        self.words, self.sizes = len(words), sizes - 1  # without the space after the word
        edges = []
        for n, hashes in rolling_hashes(codes, LONGEST_PIECE):
            at = np.flatnonzero(place[:len(hashes)] + n < sizes[owner[:len(hashes)]])
            piece = pieces.find(hashes[at])
            if n > 1:
                at, piece = at[piece > 0], piece[piece > 0]
            edges.append((owner[at], place[at], place[at] + n, piece))
        self.word, self.start, self.end, self.piece = map(np.concatenate, zip(*edges)) if edges else np.zeros((4, 0), np.int64)

    def _pass(self, probs: np.ndarray, near: np.ndarray, far: np.ndarray, positions: range, first: np.ndarray) -> np.ndarray:
        """Sums of path products from `first` on; `far` is the side of an edge that a position collects."""
        total = np.zeros((self.words, self.sizes.max(initial=0) + 1, probs.shape[1]))
        total[np.arange(self.words), first] = 1
        order = np.lexsort((self.word, far))
        bounds = np.searchsorted(far[order], np.arange(total.shape[1] + 1))
        for at in positions:
            edges = order[bounds[at]:bounds[at + 1]]
            if len(edges):
                words = self.word[edges]
                heads = np.flatnonzero(np.diff(words, prepend=-1))
                paths = total[words, near[edges]] * probs[self.piece[edges]]
                total[words[heads], at] = np.add.reduceat(paths, heads)
        return total

    def forward(self, probs: np.ndarray) -> np.ndarray:
        return self._pass(probs, self.start, self.end, range(1, self.sizes.max(initial=0) + 1), np.zeros(self.words, np.int64))

    def backward(self, probs: np.ndarray) -> np.ndarray:
        return self._pass(probs, self.end, self.start, range(self.sizes.max(initial=0) - 1, -1, -1), self.sizes)

    def likelihoods(self, probs: np.ndarray) -> np.ndarray:
        """Per word and language, the sum over all segmentations."""
        return self.forward(probs)[np.arange(self.words), self.sizes]

    def expected(self, probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each word occurs in each language."""
        ahead, behind = self.forward(probs), self.backward(probs)
        whole = ahead[np.arange(self.words), self.sizes]
        uses = ahead[self.word, self.start] * probs[self.piece] * behind[self.word, self.end] * (counts / whole)[self.word]
        return np.stack([np.bincount(self.piece, u, len(probs)) for u in uses.T], 1)


@dataclass
class LanguageModel:
    """Piece probabilities, one column for each language."""

    languages: list[str]
    pieces: Vocabulary
    probs: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_rows(self, words: list[str]) -> np.ndarray:
        """Log-likelihoods of each word, then whether it has a letter."""
        rows = np.zeros((len(words), len(self.languages) + 1))
        parts, owners = [], []
        for n, word in enumerate(words):
            letters = word.lower()
            if not letters.isalpha():
                letters = "".join(filter(str.isalpha, letters))
            for i in range(0, len(letters), LONGEST_WORD):
                parts.append(letters[i:i + LONGEST_WORD])
                owners.append(n)
        for i in range(0, len(parts), 5_000):
            some = Lattice(parts[i:i + 5_000], self.pieces)
            np.add.at(rows, owners[i:i + 5_000], np.column_stack([np.log(some.likelihoods(self.probs)), np.ones(some.words)]))
        return rows

    def predict(self, texts) -> Iterator[tuple[str, float]]:
        known = kept(self.key, lambda: WordRows(self.word_rows))
        for words in known.texts(texts):
            *scores, letters = known.rows[words].sum(0) if len(words) else [0.0]
            if not letters or not scores:
                yield UNDETERMINED, 0.0
            else:
                odds = np.exp(np.array(scores) - max(scores))
                best = int(odds.argmax())
                yield self.languages[best], float(odds[best] / odds.sum())


def train(labelled: DataFrame, model_file: str, sample_docs: int = 1000, most_words: int = 80_000, rounds: int = 3) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang).

    About `sample_docs` texts of each language are used, and of their words the
    `most_words` most frequent (language, word) pairs.
    """
    rows = sampled(labelled.where("text is not null and lang is not null"), "lang", "doc_id", sample_docs)
    words = rows.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    top = words.groupBy("lang", "word").count().orderBy(F.desc("count"), "lang", "word").limit(most_words).toPandas()
    pieces = Vocabulary(model_file)
    languages = sorted(top["lang"].unique())
    probs = np.full((pieces.size, len(languages)), 1 / pieces.size)
    spelled, word = np.unique(top["word"].to_numpy(str), return_inverse=True)
    counts = np.zeros((len(spelled), len(languages)))
    counts[word, np.searchsorted(languages, top["lang"])] = top["count"]
    blocks = [(Lattice(list(map(str, spelled[i:i + 5_000])), pieces), counts[i:i + 5_000]) for i in range(0, len(spelled), 5_000)]
    for _ in range(rounds if languages else 0):
        uses = sum(block.expected(probs, seen) for block, seen in blocks)
        shared = uses.sum(1, keepdims=True) / uses.sum()
        probs = uses + 50 * shared + 0.01  # unseen pieces keep a share of what all languages use
        probs /= probs.sum(0)
    return LanguageModel(languages, pieces, probs)


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score) for each text."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(model.predict(texts), columns=["lang", "score"])

    return predict.asNondeterministic()(text)  # so that a filter on the result doesn't run it twice


def document_languages(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The predicted language of every document. One fold in five is held out from learning."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    model = train(docs.where("not held_out").select("doc_id", "text", "lang"), model_file or vocabulary_file(VOCABULARY))
    found = docs.select("doc_id", "held_out", language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
