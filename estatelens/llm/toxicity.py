"""Scores texts for toxicity by abusive terms, misspelled ones included, and how they are used.

A lexicon of words and word stems is learned from labelled documents and kept as a trie. Texts are
read by an automaton that follows the trie while allowing one wrong, missing or extra letter. Each
occurrence counts by its term's weight; those inside quotation marks or near a reporting word are
counted apart, so that a report of an insult can weigh less than the insult.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.pieces import MOST_PIECES, change_texts, map_texts, text_runs

#: Labelled documents that a model is learned from, at most: three quarters for the lexicon, the rest for the weights.
SAMPLE_DOCUMENTS = 20_000
#: The length of stems.
STEMS = range(4, 7)
#: Terms shorter than this must be spelled right.
FUZZY_FROM = 5
#: Characters on either side of a term that tell quotation from abuse.
CONTEXT = 60

WORDS = re.compile(r"\w+")
QUOTES = re.compile("[\"“”«»„]")
REPORTING = re.compile(
    r"\b(?:said|says|called|wrote|quoted?|reported|alleged|the (?:word|term|insult|slur)|sagte|nannte|schrieb|dit|appel[ée]|dijo|llam[óo])\b"
)


class TermAutomaton:
    """Words within one edit of a lexicon: a Levenshtein automaton run over a trie, its states built as needed.

    ``terms`` maps a word, or a stem followed by ``*``, to its weight. A stem matches, as it is spelled,
    every word that begins with it.
    """

    def __init__(self, terms: dict[str, float]) -> None:
        self._next: list[dict[str, int]] = [{}]
        self._word: list[float] = [0.0]
        self._stem: list[float] = [0.0]
        self._length: list[int] = [0]
        for term, weight in terms.items():
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    for column, value in ((self._next, {}), (self._word, 0.0), (self._stem, 0.0)):
                        column.append(value)
                    self._length.append(self._length[node] + 1)
                node = self._next[node][letter]
            column = self._stem if term.endswith("*") else self._word
            column[node] = max(column[node], weight)
        self._numbers: dict[tuple, int] = {}
        self._moves: list[dict[str, int]] = []
        self._states: list[tuple] = []
        self._start = self._state({(0, 0)}, 0.0)

    def _state(self, places: set[tuple[int, int]], stem: float) -> int:
        """The number of a state: trie nodes with the edits made so far, and the best stem already read."""
        for node, edits in list(places):
            if not edits:
                places |= {(child, 1) for child in self._next[node].values()}  # a letter left out
                stem = max(stem, self._stem[node])
        key = frozenset(places), stem
        if key not in self._numbers:
            exact = max([stem] + [self._word[n] for n, edits in places if not edits])
            fuzzy = max([0.0] + [self._word[n] for n, edits in places if edits and self._length[n] >= FUZZY_FROM])
            self._numbers[key] = len(self._states)
            self._states.append((places, stem, (exact, 0.0 if exact else fuzzy)))
            self._moves.append({})
        return self._numbers[key]

    def _move(self, state: int, letter: str) -> int:
        places, stem, _ = self._states[state]
        after = set()
        for node, edits in places:
            if letter in self._next[node]:
                after.add((self._next[node][letter], edits))
            if not edits:
                after.add((node, 1))  # an extra letter
                after |= {(child, 1) for child in self._next[node].values()}  # a wrong one
        number = self._state(after, stem) if after or stem else -1
        self._moves[state][letter] = number
        return number

    def match(self, word: str) -> tuple[float, float]:
        """The weight of the best term that ``word`` is, and, if it is none, of the best one that it misspells."""
        state, moves = self._start, self._moves
        for letter in word:
            state = moves[state][letter] if letter in moves[state] else self._move(state, letter)
            if state < 0:
                return 0.0, 0.0
        return self._states[state][2]


@dataclass
class ToxicityModel:
    """A lexicon and the weights of the features of a text; without terms every score is ``prior``."""

    terms: dict[str, float]
    weights: np.ndarray | None = None
    prior: float = 0.0
    _known: dict[str, tuple[float, float]] = field(default_factory=dict, repr=False)
    _automaton: TermAutomaton | None = field(default=None, repr=False)

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text: terms used, terms quoted, terms used misspelled (sums on a log scale), the strongest one used, one."""
        if self._automaton is None:
            self._automaton = TermAutomaton(self.terms)
        rows = np.zeros((len(texts), 5))
        rows[:, 4] = 1
        for row, text in enumerate(texts):
            text = text.lower()
            words = set(WORDS.findall(text))
            if len(self._known) > MOST_PIECES:
                self._known.clear()
            for word in words.difference(self._known):
                self._known[word] = self._automaton.match(word)
            found = {w for w in words if self._known[w] != (0.0, 0.0)}
            if not found:
                continue
            for match in WORDS.finditer(text):
                if match[0] in found:
                    exact, fuzzy = self._known[match[0]]
                    if self._quoted(text, *match.span()):
                        rows[row, 1] += exact + fuzzy
                        continue
                    rows[row, 0] += exact
                    rows[row, 2] += fuzzy
                    rows[row, 3] = max(rows[row, 3], exact)
        rows[:, :3] = np.log1p(rows[:, :3])
        return rows

    @staticmethod
    def _quoted(text: str, start: int, end: int) -> bool:
        before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        return bool(len(QUOTES.findall(before)) % 2 and QUOTES.search(after) or REPORTING.search(before))

    def scores(self, texts: list[str]) -> list[float]:
        if self.weights is None:
            return [self.prior] * len(texts)
        return (1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))).tolist()


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    weights, penalty = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, slope)
    return weights


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = SAMPLE_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learns a lexicon and its use from at most ``sample`` labelled documents, chosen by a hash of their ids.

    A term enters the lexicon when toxic documents of the sample hold it clearly more often than
    others do; the sample alone bounds how many terms there are. Null labels and ids are left out; of several labels of an id the highest counts.
    Without both kinds of labels the model scores every text 0, or 1 if all are toxic.
    """
    rows = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    rows = rows.groupBy("id").agg(F.max("toxic").alias("toxic")).withColumn("draw", F.xxhash64("id"))
    rows = rows.orderBy("draw", "id").limit(sample)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = texts.join(F.broadcast(rows), "id").select("text", "toxic", "draw")
    for_terms, for_weights = chosen.filter("draw % 4 != 0"), chosen.filter("draw % 4 = 0")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in text_runs(batch.column(0)):
                for text, toxic in zip(run, batch.column(1)[first : first + len(run)].to_pylist(), strict=True):
                    words = set(WORDS.findall(text.lower()))
                    found = words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}
                    found.add("")  # counts the documents
                    yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array([toxic] * len(found))], ["term", "toxic"])

    counted = for_terms.select("text", "toxic").mapInArrow(terms, "term string, toxic long").groupBy("term")
    counted = counted.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    whole = counted.filter("term = ''").first()
    if whole is None or not whole.a or not whole.b:
        return ToxicityModel({}, prior=float(bool(whole and whole.a)))
    # The log odds of a term less two standard errors.
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    weight = F.log(a / whole.a) - F.log(b / whole.b) - 2 * F.sqrt(1 / a + 1 / b)
    strong = counted.filter("term != ''").withColumn("weight", weight).filter("weight > 1.5")
    model = ToxicityModel({row.term: row.weight for row in strong.collect()})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in text_runs(batch.column(0)):
                found = pa.array(model.features(run).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([found, batch.column(1).slice(first, len(run))], ["x", "y"])

    rows = for_weights.select("text", "toxic").mapInArrow(features, "x array<double>, y int").collect()
    if not rows or len({row.y for row in rows}) < 2:
        return ToxicityModel({}, prior=0.0)
    model.weights = _fit(np.array([row.x for row in rows]), np.array([row.y for row in rows], float))
    return ToxicityModel(model.terms, model.weights)


def toxicity_scores(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row; a null text scores as the empty one. Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = map_texts(docs, id_col, text_col, pa.float64(), "double", lambda: shared.value.scores)
    return found.withColumnRenamed("value", "score")


def remove_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return change_texts(
        docs, text_col, lambda: lambda texts: ([score < limit for score in shared.value.scores(texts)], texts)
    )
