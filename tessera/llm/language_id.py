"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model of four-character sequences is learned per
language.  The models of all languages share sorted arrays of sequence codes,
one per order, each beside a matrix of log probabilities with one column per
language, so a text is scored in every language with one binary search per
character.  The language with the lowest cross-entropy per character wins.
A text is accepted unless its cross-entropy is far outside what texts of that
language show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.hashing import text_chunks

#: Discount taken from every positive count.
DISCOUNT = 0.75
ORDER = 4
_SPACE = 32
_letter_table: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter, built once per process."""
    if not _letter_table:
        _letter_table.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letter_table[0]


def character_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of four characters ending at every character, and their text number.

    Letters are lower-cased; each run of other characters counts as one space,
    and texts begin and end with one.  Texts without a letter give no codes.
    """
    lowered = [(t or "").lower() + " " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points = np.where(letter, points & np.uint32(0xFFFF), np.uint32(_SPACE))[keep].astype(np.uint64)
    text = text[keep]
    first = np.searchsorted(text, np.arange(len(texts)))
    place = np.arange(len(text)) - first[text]
    codes = points.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(points), _SPACE, np.uint64)
        earlier[back:] = points[:-back]
        earlier[place < back] = _SPACE
        codes |= earlier << np.uint64(16 * back)
    return codes, text


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence counts per language, added up over about a million entries at a time."""
    held: dict[str, list] = {}
    entries = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            codes, back = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([n for _, n in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts)],
                ["lang", "code", "n"])
        held.clear()

    for batch in batches:
        for rows, _, _ in text_chunks(batch):
            langs, texts = rows.column(0).to_pylist(), rows.column(1).to_pylist()
            for lang in set(langs):
                own = [text for text, known in zip(texts, langs) if known == lang]
                codes, counts = np.unique(character_codes(own)[0], return_counts=True)
                held.setdefault(lang, []).append((codes, counts))
                entries += len(codes)
            if entries > 1_000_000:
                yield from flush()
                entries = 0
    yield from flush()


@dataclass
class LanguageModel:
    """Sorted sequence codes and log probabilities of every order, plus rejection limits."""
    languages: list[str]
    codes: list[np.ndarray]       # per order, from one character to ORDER
    log_probs: list[np.ndarray]   # per order: one row per code and a last row for unseen ones
    back_off: list[np.ndarray]    # per order: weight left to the shorter order after that context
    limits: np.ndarray            # per language: highest accepted cross-entropy, by spread

    def log_prob(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log probability of the last character of each code, by language."""
        known = self.codes[order - 1]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        found = self.log_probs[order - 1][at]
        missing = np.flatnonzero(known[at] != codes)
        if len(missing):
            if order == 1:
                found[missing] = self.log_probs[0][-1]
            else:
                rest = codes[missing]
                context, shorter = rest >> np.uint64(16), rest & np.uint64((1 << 16 * (order - 1)) - 1)
                have = self.codes[order - 2]
                spot = np.minimum(np.searchsorted(have, context), len(have) - 1)
                left = np.where((have[spot] == context)[:, None], self.back_off[order - 2][spot], 0)
                found[missing] = left + self.log_prob(shorter, order - 1)
        return found

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in every language, and characters, of each text."""
        codes, text = character_codes(texts)
        size = np.bincount(text, minlength=len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        if len(codes) and self.languages:
            present = np.flatnonzero(size)
            sums = np.add.reduceat(self.log_prob(codes), np.searchsorted(text, present), axis=0)
            total[present] = -sums / size[present, None]
        return total, size


def _kneser_ney(languages: list[str], counts: pd.DataFrame) -> LanguageModel:
    """Interpolated models of all orders from the counts of the longest sequences."""
    n_langs = len(languages)
    lang = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    code, n = counts["code"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(float)
    tables = []
    for order in range(ORDER, 0, -1):
        known, at = np.unique(code, return_inverse=True)
        table = np.zeros((len(known), n_langs))
        np.add.at(table, (at, lang), n)
        tables.insert(0, (known, table))
        if order > 1:   # a shorter sequence counts once for each character seen before it
            pairs = np.argwhere(table > 0)
            code, lang = known[pairs[:, 0]] & np.uint64((1 << 16 * (order - 1)) - 1), pairs[:, 1]
            n = np.ones(len(code))
    all_codes, logs, back = [], [], []
    below = None
    for order, (known, table) in enumerate(tables, 1):
        context, at = np.unique(known >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((len(context), n_langs)), np.zeros((len(context), n_langs))
        np.add.at(total, at, table)
        np.add.at(kinds, at, table > 0)
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        if order == 1:
            shorter = np.full((len(known), n_langs), 1 / (len(known) + 1))
        else:
            low = np.searchsorted(all_codes[-1], known & np.uint64((1 << 16 * (order - 1)) - 1))
            shorter = below[low]
            weights = np.ones((len(all_codes[-1]), n_langs))
            spot = np.searchsorted(all_codes[-1], context)
            here = (spot < len(weights)) & (all_codes[-1][np.minimum(spot, len(weights) - 1)] == context)
            weights[spot[here]] = left[here]
            back.append(np.log(weights))
        below = np.maximum(table - DISCOUNT, 0) / np.maximum(total, 1)[at] + left[at] * shorter
        if order == 1:
            below = np.vstack([below, left[0] / (len(known) + 1)])
        all_codes.append(known)
        logs.append(np.log(below).astype(np.float32))
    return LanguageModel(languages, all_codes, logs, back, np.full(n_langs, np.inf))


def fit_language_model(documents: DataFrame, least_share: float = 1e-6) -> LanguageModel:
    """Learn a model from the ``text`` of every row with a ``lang``.

    All rows are counted.  Sequences that make up less than ``least_share`` of
    a language's characters are left out of its model, which bounds the model
    at ``1 / least_share`` entries per language whatever the corpus size.
    Rejection limits come from the cross-entropy of all these rows.
    Without labelled text the model knows no language and cannot reject any.
    """
    spark = documents.sparkSession
    labelled = documents.where("lang is not null and text is not null").select("lang", "text")
    counts = labelled.mapInArrow(_count_codes, "lang string, code long, n long").groupBy("lang", "code").agg(
        F.sum("n").alias("n"))
    sizes = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], [], [], [], np.zeros(0))
    least = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, n * least_share)])
    table = counts.where(F.col("n") >= least[F.col("lang")]).toPandas()
    model = _kneser_ney(sorted(sizes), table.sort_values(["lang", "code"]))

    spread = (with_language(labelled.withColumnRenamed("lang", "known"), model).where("lang_pred = known")
              .groupBy("known").agg(F.avg("cross_entropy").alias("mean"),
                                    F.coalesce(F.stddev_pop("cross_entropy"), F.lit(0.0)).alias("sd")).collect())
    for row in spread:
        # Six deviations, and never tighter than one nat above the usual text.
        model.limits[model.languages.index(row["known"])] = row["mean"] + max(6 * row["sd"], 1.0)
    return model


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred, score, cross_entropy, accepted``, replacing such columns.

    ``lang_pred`` is ``und`` for a null text or one without letters; these have
    score 0, no cross-entropy, and are rejected.  ``score`` is the probability
    of the chosen language against the others over up to 20 characters' worth
    of evidence.  Ties go to the language that sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = "struct<lang_pred:string,score:double,cross_entropy:double,accepted:boolean>"

    def identified(m: LanguageModel, texts: list[str | None]) -> pa.Array:
        entropy, size = m.entropies(texts)
        known = size > 0
        if m.languages:
            best = entropy.argmin(axis=1)
            low = entropy[np.arange(len(best)), best]
            odds = np.exp(-(entropy - low[:, None]) * np.minimum(size, 20)[:, None])
            found = (np.where(known, np.array(m.languages, object)[best], "und"),
                     np.where(known, 1 / odds.sum(axis=1), 0.0), known & (low <= m.limits[best]))
        else:
            low, found = np.zeros(len(texts)), (np.array(["und"] * len(texts), object), np.zeros(len(texts)), known)
            known = np.zeros(len(texts), bool)
        return pa.StructArray.from_arrays(
            [pa.array(found[0], pa.string()), pa.array(found[1]), pa.array(low, mask=~known), pa.array(found[2])],
            ["lang_pred", "score", "cross_entropy", "accepted"])

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        parts = [identified(shared.value, rows.column(0).to_pylist())
                 for rows, _, _ in text_chunks(pa.RecordBatch.from_arrays([texts], ["text"]))]
        return pa.concat_arrays(parts) if parts else identified(shared.value, [])

    names = ["lang_pred", "score", "cross_entropy", "accepted"]
    kept = [c for c in documents.columns if c not in [*names, "_language"]]
    found: Column = identify(F.col("text"))
    return documents.select(*kept, found.alias("_language")).select(
        *kept, *[F.col(f"_language.{n}").alias(n) for n in names])
