"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents kept, look-alike letters of other
scripts and digits inside words replaced by the letters they imitate.  The
lexicon holds word beginnings that are much more frequent in texts labelled
toxic, weighted by their log odds.  An Aho-Corasick automaton finds them in
one pass over a text.  Phrases in which a listed word is harmless cancel it.
The summed weights, normalised by the text's length, go through a logistic
curve fitted to the labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.session import output_dir, write_table

#: Cyrillic and Greek letters that look like Latin ones, and the letters they imitate.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁԛԝαοτνικρυ", "aeopcyxijsdqwaotvikpu"))
#: Digits and signs that stand for letters.
SUBSTITUTES = dict(zip("013457@$!", "oieastasi"))
#: Harmless phrases with words that are insults elsewhere.
EXCEPTIONS = ("clown fish", "clown nose", "circus clown", "trash can", "trash bin", "trash bag", "pond scum")

_FOLD = str.maketrans(HOMOGLYPHS)
_DISGUISED = re.compile(r"(?=[0-9@$!]*[^\W\d_])[^\W_]*[013457@$!][\w@$]*")
_TO_LETTERS = str.maketrans(SUBSTITUTES)
_NOT_LETTER = re.compile(r"[\W\d_]+")
STEM_LENGTHS = range(4, 11)


def fold(text: str) -> str:
    """Folded text: words of letters between single spaces, with one space at each end."""
    text = text.lower().translate(_FOLD)
    if any(c in text for c in SUBSTITUTES):
        text = _DISGUISED.sub(lambda m: m[0].rstrip("!").translate(_TO_LETTERS), text)
    return " " + _NOT_LETTER.sub(" ", text).strip() + " "


def stems(text: str) -> set[str]:
    """Whole words and word beginnings of a folded text; a whole word ends in a space."""
    found = set()
    for word in set(text.split()):
        found.update(word[:n] for n in STEM_LENGTHS if n <= len(word))
        if len(word) >= 3:
            found.add(word + " ")
    return found


@dataclass
class ToxicLexicon:
    """Weights of word beginnings, harmless phrases, and the fitted curve."""
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float] = (-4.0, 1.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def evidence(self, text: str) -> float:
        """Summed weights of the matches in a text, by the square root of its length in words."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._automaton.add_word(" " + stem, weight)
            for phrase in self.exceptions:
                inside = sum(w for s, w in self.weights.items() if f" {s}" in f" {phrase} ")
                self._automaton.add_word(f" {phrase} ", -inside)
            self._automaton.make_automaton()
        if not len(self._automaton):
            return 0.0
        folded = fold(text)
        total = sum(weight for _, weight in self._automaton.iter(folded))
        return total / max(folded.count(" ") - 1, 1) ** 0.5 if total > 0 else 0.0

    def phrases(self, folded: str) -> set[str]:
        """Every two words in a row with a listed word among them."""
        if not self.evidence(folded):
            return set()
        words = folded.split()
        listed = {w for w in set(words) if self.evidence(w)}
        return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in listed or b in listed}

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        evidence = np.fromiter((self.evidence(t or "") for t in texts), float)
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * np.log1p(10 * evidence))))


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int = 30_000) -> DataFrame:
    """A stored table of about ``rows`` labelled texts, or all if fewer, to fit a lexicon on.

    ``labels`` has ``doc_id, toxic``.  Rows are chosen by a hash of ``doc_id`` before
    the texts are read, so the texts are never shuffled.
    """
    spark = documents.sparkSession
    usable = labels.where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, rows / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return write_table(texts.select("text", "toxic"), output_dir(spark, "labelled-texts"))


def _count(rows: DataFrame, found_in: Callable[[str], Iterable[str]]) -> DataFrame:
    """``found, n``: the number of texts in which ``found_in`` finds each string."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in batches:
            for text in frame["text"]:
                counts.update(found_in(fold(text)))
        if counts:  # an empty frame has no text column to convert
            yield pd.DataFrame({"found": list(counts), "n": list(counts.values())})

    return rows.select("text").mapInPandas(count, "found string, n long").groupBy("found").agg(F.sum("n").alias("n"))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on the log of the evidence, with a little ridge, by Newton steps."""
    x = np.column_stack([np.ones(len(evidence)), np.log1p(10 * evidence)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def fit_lexicon(labelled: DataFrame, least_texts: int = 3, least_odds: float = 20.0,
                curve_rows: int = 20_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicLexicon:
    """Learn a lexicon from rows with ``text`` and ``toxic`` (0 or 1), which are read several times.

    Every row is counted, equal texts once.  Word beginnings in at least
    ``least_texts`` toxic texts that are ``least_odds`` times as frequent there as in other
    texts are kept, unless a shorter beginning says as much.  Two words in a row, one
    of them listed, are a harmless phrase when they are as typical of the other
    texts.  The curve is fitted to about ``curve_rows`` rows.  Without toxic rows the
    lexicon is empty.
    """
    rows = labelled.where("text is not null and toxic is not null").select("text", "toxic").distinct()
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    if not n_toxic:
        return ToxicLexicon({}, exceptions)
    broadcast = rows.sparkSession.sparkContext.broadcast
    toxic_rows, clean_rows = rows.where("toxic = 1"), rows.where("toxic = 0")
    toxic = dict(_count(toxic_rows, stems).where(F.col("n") >= least_texts).collect())
    candidates = broadcast(frozenset(toxic))
    clean = dict(_count(clean_rows, lambda text: stems(text) & candidates.value).collect())
    weights: dict[str, float] = {}
    for stem in sorted(toxic, key=lambda s: (len(s), s)):
        odds = ((toxic[stem] + 0.5) / (n_toxic + 1)) / ((clean.get(stem, 0) + 0.5) / (n_clean + 1))
        # Rare stems are less certain; a longer stem must say more than its beginning.
        weight = float(np.log(odds)) * toxic[stem] / (toxic[stem] + 10)
        if odds >= least_odds and all(weights.get(stem[:n], 0) < weight - 0.5 for n in range(3, len(stem))):
            weights[stem] = weight
    listed = broadcast(ToxicLexicon(weights, ()))
    phrases = lambda text: listed.value.phrases(text)
    harmless = dict(_count(clean_rows, phrases).where(F.col("n") >= least_texts).collect())
    if harmless:
        harmful = dict(_count(toxic_rows, phrases).collect())
        exceptions += tuple(sorted(p for p, n in harmless.items()
                                   if (n + 0.5) / (n_clean + 1) >= least_odds * (harmful.get(p, 0) + 0.5) / (n_toxic + 1)))
    lexicon = ToxicLexicon(weights, exceptions)
    share = min(1.0, curve_rows / (n_toxic + n_clean))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"evidence": [lexicon.evidence(t) for t in frame["text"]],
                                "toxic": frame["toxic"].astype("int32")})

    points = sample.mapInPandas(evidence, "evidence double, toxic int").toPandas()
    if points["toxic"].nunique() == 2:
        lexicon.curve = _fit_curve(points["evidence"].to_numpy(), points["toxic"].to_numpy())
    return lexicon


def with_toxicity(documents: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts score like texts without a match."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(text.as_py() for text in texts))

    return documents.withColumn("toxicity", score(F.col("text")))
