"""Toxicity scores from a learned lexicon that also catches misspelled and inflected terms.

The lexicon is learned from labelled texts: whole words and word stems that
occur almost only in toxic ones. Its terms form a trie. Each word of a text is
run through the trie together with Levenshtein automata, so a whole word matches
with one edit, too, unless other texts use the edited word as well. A match inside quotation marks, within a window of a few words,
counts as quoted speech and is weighted apart from a direct one. A logistic
model over these counts gives the score.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIP = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’‚…¿¡–—"
OPENING, CLOSING = tuple("\"'«“„‘‚»"), tuple("\"'»”“’«")
STEMS = (4, 5, 6)
STEM = "*"


@dataclass(frozen=True)
class ToxicitySettings:
    """Bounds of the fit and of the matching.

    fit_rows: most labelled texts of each class the fit reads; the choice is by
        a hash of the id, so it doesn't change with the order of rows.
    purity: least share of toxic texts among those that hold a term, with both
        classes weighted alike.
    support: least share of the toxic texts that a term adds to the lexicon.
    window: words on either side searched for quotation marks.
    edit_length: shortest term that still matches with one edit.
    """

    fit_rows: int = 4000
    purity: float = 0.95
    support: float = 0.003
    window: int = 8
    edit_length: int = 5


class LexiconAutomaton:
    """The trie of a lexicon intersected with Levenshtein automata of distance one.

    A state is the set of (trie node, edits so far) reachable with the
    characters read; states are built when first met, and most words end in the
    empty state after a few characters. A term ending in * accepts every word
    that starts with it. kind(word) is 0 (no match), 1 (one edit) or 2 (exact).
    """

    def __init__(self, terms: list[str], edit_length: int):
        self.children: list[dict[str, int]] = [{}]
        self.stem_ends: set[int] = set()
        self.word_ends: dict[int, bool] = {}  # whether the word also matches with an edit
        self.editable: set[int] = set()
        for term in terms:
            whole, node, path = not term.endswith(STEM), 0, [0]
            for ch in term if whole else term[:-1]:
                if ch not in self.children[node]:
                    self.children[node][ch] = len(self.children)
                    self.children.append({})
                node = self.children[node][ch]
                path.append(node)
            if not whole:
                self.stem_ends.add(node)
                continue
            self.word_ends[node] = len(term) >= edit_length
            if self.word_ends[node]:
                self.editable.update(path)
        self.start = self._close({(0, 0)})
        self.moves: dict[frozenset, dict[str, frozenset]] = {}
        self.longest = max(map(len, terms), default=0) + 1
        self.stems = any(t.endswith(STEM) for t in terms)

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what a left-out character reaches."""
        skipped = {(child, 1) for node, edits in state if not edits
                   for child in self.children[node].values() if child in self.editable}
        return frozenset(state | skipped)

    def _move(self, state: frozenset, ch: str) -> frozenset:
        out = set()
        for node, edits in state:
            child = self.children[node].get(ch)
            if child is not None and (not edits or child in self.editable):
                out.add((child, edits))
            if not edits and node in self.editable:
                out.add((node, 1))  # an extra character
                out.update((c, 1) for c in self.children[node].values() if c in self.editable)  # another one
        return self._close(out)

    def kind(self, word: str) -> int:
        if not self.stems and len(word) > self.longest:
            return 0
        state = self.start
        for ch in word:
            row = self.moves.setdefault(state, {})
            after = row.get(ch)
            if after is None:
                after = row[ch] = self._move(state, ch)
            state = after
            if not state:
                return 0
            if any(not edits and node in self.stem_ends for node, edits in state):
                return 2
        found = [edits for node, edits in state if node in self.word_ends and (not edits or self.word_ends[node])]
        return 2 - min(found) if found else 0


class TextMatcher:
    """Counts the lexicon's matches in texts; remembers the words it has judged."""

    REMEMBERED = 400_000

    def __init__(self, terms: list[str], settings: ToxicitySettings, ordinary: Iterable[str] = ()):
        self.automaton, self.window = LexiconAutomaton(terms, settings.edit_length), settings.window
        self.ordinary = frozenset(ordinary)
        self.seen: set[str] = set()
        self.hits: dict[str, int] = {}

    def counts(self, text: str | None) -> tuple[int, int, int, int]:
        """(direct exact, direct misspelled, quoted, words) of one text."""
        words = (text or "").lower().split()
        distinct = set(words)
        if len(self.seen) > self.REMEMBERED:
            self.seen.clear()
        for word in distinct - self.seen:
            bare = word.strip(STRIP)
            kind = self.automaton.kind(bare)
            if kind == 2 or kind and bare not in self.ordinary:
                self.hits[word] = kind
        self.seen |= distinct
        exact = misspelled = quoted = 0
        if not distinct.isdisjoint(self.hits):
            for i, word in enumerate(words):
                kind = self.hits.get(word, 0)
                if kind and self._quoted(words, i):
                    quoted += 1
                elif kind:
                    exact, misspelled = exact + (kind == 2), misspelled + (kind == 1)
        return exact, misspelled, quoted, len(words)

    def _quoted(self, words: list[str], i: int) -> bool:
        """A quotation mark opens before the word and closes after it, both within the window."""
        for place in range(i, max(0, i - self.window) - 1, -1):
            if place < i and words[place].rstrip(".,;:!?").endswith(CLOSING):  # an earlier quotation has ended
                return False
            if words[place].startswith(OPENING):
                return any(w.rstrip(".,;:!?").endswith(CLOSING) for w in words[i:i + self.window + 1])
        return False


def _features(counts: np.ndarray) -> np.ndarray:
    """Logistic inputs: a constant, logarithms of the direct, misspelled and quoted counts, and the share of matching words.

    Direct matches include misspelled ones, so these weigh the same until the labels tell otherwise.
    """
    counts = counts.reshape(-1, 4).astype(float)
    direct = counts[:, :2].sum(axis=1)
    return np.column_stack([np.ones(len(counts)), np.log1p(direct), np.log1p(counts[:, 1:3]),
                            10 * direct / np.maximum(counts[:, 3], 1)])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the weights of its match counts, and ordinary words that only look like misspelled terms."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    settings: ToxicitySettings = ToxicitySettings()
    ordinary: tuple[str, ...] = ()

    def score(self, text: Column | str) -> Column:
        """Score column, 0 to 1, higher for likelier toxic texts; empty and NULL texts get the base score."""

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher, weights = TextMatcher(list(self.terms), self.settings, self.ordinary), np.array(self.weights)
            for texts in batches:
                counts = np.array([matcher.counts(t) for t in texts])
                yield pd.Series(1 / (1 + np.exp(-np.clip(_features(counts) @ weights, -30, 30))))

        return scores(text)


def _sample(labels: DataFrame, toxic: int, rows: int) -> DataFrame:
    return labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def _candidate_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch: each word and stem with the number of toxic and other texts that hold it."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w.strip(STRIP) for w in (text or "").lower().split()}
            stems = {w[:n] + STEM for w in words for n in STEMS if len(w) >= n}
            counts[int(toxic)].update(stems | {w for w in words if w})
        for toxic, found in counts.items():
            if found:  # an empty frame has no column types
                yield pd.DataFrame({"term": list(found), "toxic": toxic, "texts": list(found.values())})


def _cover(held: list[list[str]], least: int, times: int = 3) -> list[str]:
    """Terms that cover each text `times` times where they can.

    Always takes the term in most texts that still need one, while these are at
    least `least`; terms that start like a chosen one say nothing new.
    """
    left, chosen = [[times, set(terms)] for terms in held if terms], []
    while left:
        counts = Counter(t for _, terms in left for t in terms)
        term, n = max(counts.items(), key=lambda x: (x[1], len(x[0]), x[0]), default=("", 0))
        if n < least:
            break
        chosen.append(term)
        start = term[:min(STEMS)]
        for entry in left:
            entry[0] -= term in entry[1]
            entry[1] = {t for t in entry[1] if not t.startswith(start)}
        left = [entry for entry in left if entry[0] > 0 and entry[1]]
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (sample_weight * (y - p)) - ridge @ w
        hessian = (x * (sample_weight * p * (1 - p))[:, None]).T @ x + ridge
        w = w + np.linalg.solve(hessian, gradient)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Learn a model from docs(doc_id, text) and labels(doc_id, toxic).

    Reads at most settings.fit_rows labelled texts of each class. Labels that
    are NULL or belong to no text are ignored; without toxic texts the lexicon
    is empty and every text scores the same low value.
    """
    labels = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic in (0, 1)").distinct()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = _sample(labels, 0, settings.fit_rows).union(_sample(labels, 1, settings.fit_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct()
    sizes = {t: min(totals.get(t, 0), settings.fit_rows) for t in (0, 1)}
    if not sizes[0] or not sizes[1]:
        base = 6.0 if sizes[1] else -6.0
        return ToxicityModel((), (base, 0.0, 0.0, 0.0, 0.0), settings)
    least = max(2, round(settings.support * sizes[1]))
    toxic_rate = F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)) / sizes[1]
    other_rate = F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)) / sizes[0]
    terms = (texts.mapInPandas(_candidate_terms, "term string, toxic int, texts long").groupBy("term")
             .agg(toxic_rate.alias("t"), other_rate.alias("o"))
             .filter((F.col("t") * sizes[1] >= least) & (F.col("t") >= settings.purity * (F.col("t") + F.col("o"))))
             .orderBy(F.desc("t"), "term").limit(5000))
    pure = frozenset(r["term"] for r in terms.collect())

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [{w.strip(STRIP) for w in (t or "").lower().split()} for t in batch["text"]]
            yield pd.DataFrame({"terms": [sorted(pure & (ws | {w[:n] + STEM for w in ws for n in STEMS if len(w) >= n}))
                                          for ws in words]})

    lexicon = _cover([list(r["terms"]) for r in
                      texts.filter("toxic = 1").mapInPandas(held, "terms array<string>").collect()], least)
    # A stem matches as it is written only; the words it stands for also match with an edit.
    stems = tuple(t[:-1] for t in lexicon if t.endswith(STEM))
    lexicon += sorted(w for w in pure - set(lexicon)
                      if not w.endswith(STEM) and len(w) >= settings.edit_length and w.startswith(stems))

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LexiconAutomaton(lexicon, settings.edit_length)
        for batch in batches:
            words = [{w.strip(STRIP) for w in set((t or "").lower().split())} for t in batch["text"]]
            yield pd.DataFrame({"words": [[w for w in ws if automaton.kind(w) == 1] for ws in words], "toxic": batch["toxic"]})

    near = (texts.mapInPandas(edited, "words array<string>, toxic int").select(F.explode("words").alias("word"), "toxic")
            .groupBy("word").agg((F.sum("toxic") / sizes[1]).alias("t"), (F.sum(1 - F.col("toxic")) / sizes[0]).alias("o"))
            .filter(F.col("t") < settings.purity * (F.col("t") + F.col("o"))))
    ordinary = tuple(sorted(r["word"] for r in near.collect()))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = TextMatcher(lexicon, settings, ordinary)
        for batch in batches:
            yield pd.DataFrame({"counts": [list(matcher.counts(t)) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = texts.mapInPandas(counted, "counts array<long>, toxic int").toPandas()
    y = rows["toxic"].to_numpy(float)
    weight = np.where(y == 1, totals[1] / max(y.sum(), 1), totals[0] / max((1 - y).sum(), 1))
    weight *= len(y) / weight.sum()
    weights = _logistic(_features(np.array(rows["counts"].tolist())), y, weight)
    return ToxicityModel(tuple(lexicon), tuple(map(float, weights)), settings, ordinary)
