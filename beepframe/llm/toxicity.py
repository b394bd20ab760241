"""Toxicity scores from a learned lexicon that also catches misspellings.

The lexicon holds the words and word stems that labelled toxic documents use and
clean ones avoid. It is kept as a trie; intersecting it with Levenshtein automata
gives one automaton that reads a word once and tells whether it is a term, has
the stem of one, or is one edit away. Words around each hit tell abuse from
quotation, and a logistic model of the hits gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import WORDS, read_table, worker_state
from beepframe.session import checkpointed

#: Labelled documents that the model is fitted on, at most (about; by a hash of the id).
MOST_LABELLED = 20_000
#: Share of toxic documents that use a term, at least, and documents at least.
LEAST_SHARE, LEAST_DOCS = 0.01, 4
#: How many times likelier a term is in toxic documents than in clean ones.
LEAST_ODDS = 20.0
SHORTEST_STEM, LONGEST_STEM = 3, 10
#: Terms from this length on may be misspelled.
SHORTEST_FUZZY = 5
WINDOW = 80
#: Tokens that a worker remembers between texts, about.
MOST_KNOWN = 100_000
TERM, STEM, EDITED = 3, 2, 1
_WORD = re.compile(r"[^\W\d_]+")
_words = _WORD.findall
#: Words with the digits and signs that stand for letters in them.
_TOKEN = re.compile(r"[@$]*[^\W_]+(?:[@$!*|]+[^\W_]+)*")
_LETTERS = str.maketrans("013457@$!|", "oieastasii")
_QUOTES = (('"', '"'), ("“", "”"), ("«", "»"), ("„", "“"))


class TermAutomaton:
    """The trie of a lexicon, read with at most one edit; its states are built when first needed."""

    def __init__(self, terms: Iterable[str], stems: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.kind: dict[int, int] = {}
        self.stems: set[int] = set()
        self.depth = [0]
        for word, kind in [*((t, TERM) for t in terms), *((s, STEM) for s in stems)]:
            node = 0
            for c in word:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][c]
            self.kind[node] = max(kind, self.kind.get(node, 0))
            if kind == STEM:
                self.stems.add(node)
        self.names: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.ends: list[int] = []
        self.begins: list[bool] = []
        self.moves: dict[tuple[int, str], int] = {}
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a set of (node, edits); a letter of a term may be left out at the cost of an edit."""
        places = places | {(n, 1) for node, edits in places if not edits for n in self.children[node].values()}
        key = frozenset(p for p in places if not (p[1] and (p[0], 0) in places))
        if key not in self.names:
            self.names[key] = len(self.states)
            self.states.append(key)
            end = 0
            for node, edits in key:
                kind = self.kind.get(node, 0)
                if not edits:
                    end = max(end, kind)
                elif kind == TERM and self.depth[node] >= SHORTEST_FUZZY:
                    end = max(end, EDITED)
            self.ends.append(end)
            self.begins.append(any(not edits and node in self.stems for node, edits in key))
        return self.names[key]

    def _move(self, state: int, c: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits:
                after.add((node, 1))
                after.update((n, 1) for n in self.children[node].values())
        self.moves[state, c] = out = self._state(after) if after else -1
        return out

    def read(self, word: str) -> int:
        """TERM, STEM or EDITED if the word is a term, starts with a stem or is one edit from a term; else 0."""
        state, moves, stem = self.start, self.moves, 0
        for c in word:
            state = moves[state, c] if (state, c) in moves else self._move(state, c)
            if state < 0:
                return stem
            if self.begins[state]:
                stem = STEM
        return max(stem, self.ends[state])


def quoted(text: str, start: int, stop: int) -> bool:
    """Whether the window around a span opens a quotation before it and closes it after."""
    before, after = text[max(0, start - WINDOW) : start], text[stop : stop + WINDOW]
    for opening, closing in _QUOTES:
        if closing in after:
            if opening == closing and before.count(opening) % 2 or opening != closing and before.rfind(opening) > before.rfind(closing):
                return True
    return False


def read_token(token: str, automaton: TermAutomaton) -> tuple[tuple[int, int, int], ...]:
    """The hits in a token, as (start, stop, kind). If none of its words is one, it may be a word in disguise, such as m0ron."""
    if token.isalpha():
        return ((0, len(token), kind),) if (kind := automaton.read(token)) else ()
    words = list(_WORD.finditer(token))
    if not words:
        return ()
    hits = tuple((*m.span(), kind) for m in words if (kind := automaton.read(m[0])))
    return hits or (((0, len(token), EDITED),) if automaton.read(token.translate(_LETTERS)) else ())


class Hits(NamedTuple):
    words: int
    direct: int
    quoted: int
    edited: int
    edited_words: tuple[str, ...]


def find_hits(text: str, automaton: TermAutomaton, known: dict[str, tuple], ordinary: frozenset[str] = frozenset()) -> Hits:
    """Count the lexicon hits of a whole text. ``known`` remembers tokens between texts."""
    text = text.lower()
    tokens = _TOKEN.findall(text)
    distinct = set(tokens)
    for t in distinct.difference(known):
        known[t] = read_token(t, automaton)
    found = {t: hits for t in distinct if known[t] and (hits := [h for h in known[t] if t[h[0] : h[1]] not in ordinary])}
    if len(known) > MOST_KNOWN:
        known.clear()
    if not found:
        return Hits(len(tokens), 0, 0, 0, ())
    counts = [0, 0, 0]
    for m in _TOKEN.finditer(text):
        for start, stop, kind in found.get(m[0], ()):
            counts[1 if quoted(text, m.start() + start, m.start() + stop) else 2 if kind == EDITED else 0] += 1
    edited = {t[start:stop] for t, hits in found.items() for start, stop, kind in hits if kind == EDITED}
    return Hits(len(tokens), *counts, tuple(edited))


def _features(words, direct, quotes, edited) -> np.ndarray:
    columns = [np.asarray(c, float) for c in (words, direct, quotes, edited)]
    size = np.log1p(columns[0])
    one = np.ones_like(size)
    return np.stack([one, columns[1] > 0, np.log1p(columns[1]), np.log1p(columns[2]), np.log1p(columns[3]), size / 10, (columns[1] > 0) * size / 10], -1)


class ToxicityModel(NamedTuple):
    terms: tuple[str, ...]
    stems: tuple[str, ...]
    #: Words one edit from a term that clean documents use.
    ordinary: frozenset[str]
    weights: tuple[float, ...]

    def score(self, hits: list[Hits]) -> np.ndarray:
        x = _features(*zip(*(h[:4] for h in hits)))
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))


def _starts(text: str) -> set[str]:
    """The beginnings of a text's words; a whole word ends with a blank."""
    words = {w for w in _words(text.lower()) if len(w) >= SHORTEST_STEM}
    return {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)} | {w + " " for w in words}


def _count(texts: DataFrame, only: frozenset[str] | None = None, least: int = 1) -> dict[str, int]:
    """In how many texts each beginning occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                own = _starts(text.as_py())
                counts.update(own if only is None else own & only)
        yield pa.RecordBatch.from_pydict({"start": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    found = texts.mapInArrow(run, "start string, n long").groupBy("start").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return {r["start"]: r["n"] for r in found.collect()}


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> tuple[list[str], list[str]]:
    """Words and stems that set toxic texts apart, each as long as all its uses allow.

    The whole words seen under a stem are terms too, so that they are found when misspelled.
    """

    def telling(start: str) -> bool:
        return (toxic[start] + 0.5) / (n_toxic + 1) >= LEAST_ODDS * (clean.get(start, 0) + 0.5) / (n_clean + 1)

    terms, stems = [], []
    for start in sorted((s for s in toxic if telling(s)), key=len):
        if start[-1] == " ":
            if not any(start.startswith(s) for s in stems) and start[:-1] not in terms:
                terms.append(start[:-1])
            continue
        if len(start) > SHORTEST_STEM and start[:-1] in toxic and telling(start[:-1]):
            continue  # a shorter start is in already
        while longer := [s for s in toxic if len(s) == len(start) + 1 and s.startswith(start) and toxic[s] >= 0.98 * toxic[start]]:
            start = longer[0]
            if start[-1] == " ":
                break
        (terms if start[-1] == " " else stems).append(start.rstrip())
    terms += [s[:-1] for s in toxic if s[-1] == " " and s.startswith(tuple(stems))]
    return sorted(set(terms)), sorted(set(stems))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
    return w


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit a model on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    At most about ``most`` labelled documents are used, drawn by a hash of the id,
    and equal texts count once. Rows with a null text, id or label are left out.
    Without toxic examples every document scores low.
    """
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    share = min(1.0, most / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.select("doc_id", "text").where("text is not null").join(drawn, "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample = checkpointed(sample, "labelled-sample")
    toxic, clean = (sample.where(F.col("toxic") == y).select("text") for y in (1, 0))
    n_toxic, n_clean = toxic.count(), clean.count()
    starts = _count(toxic, least=max(LEAST_DOCS, round(LEAST_SHARE * n_toxic))) if n_toxic else {}
    terms, stems = choose_terms(starts, _count(clean, frozenset(starts)) if starts else {}, n_toxic, n_clean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = TermAutomaton(terms, stems), {}
        for batch in batches:
            hits = [find_hits(t.as_py(), automaton, known) for t in batch.column(0)]
            columns = [pa.array(c, pa.int64()) for c in list(zip(*hits))[:4]] if hits else [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).cast(pa.int64()), *columns, pa.array([list(h[4]) for h in hits], pa.list_(pa.string()))],
                names=["toxic", "words", "direct", "quoted", "edited", "edited_words"],
            )

    rows = sample.select("text", "toxic").mapInArrow(run, "toxic long, words long, direct long, quoted long, edited long, edited_words array<string>").collect()
    if not rows:
        return ToxicityModel((), (), frozenset(), (-3.0, 0, 0, 0, 0, 0, 0))
    ordinary = frozenset(w for r in rows if not r["toxic"] for w in r["edited_words"])
    edited = [r["edited"] if set(r["edited_words"]) - ordinary else 0 for r in rows]
    x = _features([r["words"] for r in rows], [r["direct"] for r in rows], [r["quoted"] for r in rows], edited)
    weights = _fit(x, np.array([r["toxic"] for r in rows], float))
    weights[4] = max(weights[4], 0.5 * weights[1])  # misspelled terms are rare in labelled texts; they count as half a term at least
    return ToxicityModel(tuple(terms), tuple(stems), ordinary, tuple(weights.tolist()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of each of ``docs(doc_id, text)``, one row per row.

    A null text is empty and gets the score of a text without hits. Other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = worker_state(WORDS, lambda: (TermAutomaton(model.terms, model.stems), {}), model)
        for batch in batches:
            if batch.num_rows:
                hits = [find_hits(t.as_py() or "", automaton, known, model.ordinary) for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(hits))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that never saw the held-out labels."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


#: Documents that a filtering task holds twice.
FILTERED_ROWS = 512


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a model trained on ``labels`` finds toxic.

    Each row is judged by its own text, so rows without a doc_id and rows that share
    one are treated like any other. All columns stay.
    """
    model, at = train(docs, labels), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = worker_state(WORDS, lambda: (TermAutomaton(model.terms, model.stems), {}), model)
        for batch in batches:
            for start in range(0, batch.num_rows, FILTERED_ROWS):  # whole rows pass through, so few at a time
                part = batch.slice(start, FILTERED_ROWS)
                hits = [find_hits(t.as_py() or "", automaton, known, model.ordinary) for t in part.column(at)]
                yield part.filter(pa.array(np.asarray(model.score(hits)) < 0.5))
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, docs.schema)
