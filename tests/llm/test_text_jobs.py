"""Text jobs against plain readings, on small tables that also hold odd rows.

All texts are made up for these tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tessera.llm import byte_bpe, packing
from tessera.llm.hashing import text_chunks
from tessera.llm.language_id import fit_language_model, with_language
from tessera.llm.line_dedup import delete_repeated_lines
from tessera.llm import ngram_join
from tessera.llm.ngram_join import frequent_ngrams, similar_documents
from tessera.llm.substring_dedup import remove_repeated_passages
from tessera.llm.suffix_dedup import SuffixLevels, remove_repeated_strings
from tessera.llm.toxicity import ToxicLexicon, fit_lexicon, fold, with_toxicity

SCHEMA = "doc_id long, text string, path string, start int"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _corpus(seed=5):
    """Shared passages, copies, near copies, repeats inside a text, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    shared = [[word() for _ in range(45)] for _ in range(4)]
    texts = [None, "", "   \n\t ", "one", "one", "ab" * 400, "x y " * 60, "\n" * 9, "A b C d"]
    for _ in range(60):
        parts = [[word() for _ in range(rng.randint(0, 40))], *rng.sample(shared, rng.randint(0, 2)),
                 [word() for _ in range(rng.randint(1, 60))]]
        words = [w for part in parts for w in part]
        texts.append("".join(w + rng.choice([" ", " ", "\n"]) for w in words))
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    return list(enumerate(texts)) + [(200, texts[-1]), (201, texts[-1])]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = _corpus()
    return rows, spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], SCHEMA).repartition(4)


def _words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_passages_that_started_earlier_go(corpus):
    rows, frame = corpus
    got = {r["doc_id"]: r for r in remove_repeated_passages(frame).collect()}
    seen = set()
    for doc_id, text in rows:
        words = _words(text)
        kept = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                kept[i:i + 20] = [False] * 20
            seen.add(window)
        want = b" ".join(w for w, k in zip(words, kept) if k).decode()
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"], got[doc_id]["kept_text"]) == (
            len(words), kept.count(False), want)


@pytest.mark.parametrize("batches", [1, 5])
def test_strings_that_occur_twice_go(corpus, batches):
    rows, frame = corpus
    got = {r["doc_id"]: r for r in remove_repeated_strings(frame, 60, 20, batches).collect()}
    texts = {i: (t or "").encode() for i, t in rows}
    count = {}
    for raw in texts.values():
        for i in range(len(raw) - 59):
            count[raw[i:i + 60]] = count.get(raw[i:i + 60], 0) + 1
    for doc_id, raw in texts.items():
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 59):
            if count[raw[i:i + 60]] > 1:
                gone[i:i + 60] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        row = got[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(raw), gone.sum(), spans)
        assert bytes(row["kept_bytes"]) == bytes(b for b, g in zip(raw, gone) if not g)


def test_runs_of_lines_that_started_earlier_go(corpus):
    rows, frame = corpus
    got = {r["doc_id"]: r for r in delete_repeated_lines(frame).collect()}
    seen, whole = set(), set()
    n_words = lambda line: max(len(re.split(r"\s+", line.strip())), len(line.strip().encode()) // 8)
    for doc_id, text in rows:
        if text is None:
            assert got[doc_id]["text"] is None and got[doc_id]["n_lines"] == 0
            continue
        lines = text.split("\n")
        kept = [True] * len(lines)
        for n in (1, 2, 3):
            for i in range(len(lines) - n + 1):
                if n == 3 or sum(map(n_words, lines[i:i + n])) >= 8:
                    if tuple(lines[i:i + n]) in seen:
                        kept[i:i + n] = [False] * n
                    seen.add(tuple(lines[i:i + n]))
        if len(lines) < 3 and text.strip():
            if text in whole:
                kept = [False] * len(lines)
            whole.add(text)
        assert got[doc_id]["text"] == "\n".join(x for x, k in zip(lines, kept) if k)
        assert (got[doc_id]["n_deleted"], got[doc_id]["path"]) == (kept.count(False), "clash")


def test_ngrams_frequent_in_one_place_only_are_not_frequent(spark):
    # Every partition has 20 copies of a text of its own; five words are in all texts.
    texts = [(f"one two three four five {' '.join(f'w{i}x{j}' for j in range(9))}",) for i in range(20) for _ in range(20)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(texts, 20), "text string")
    assert [r["n"] for r in frequent_ngrams(frame, 5, 0.1).collect()] == [400]


def test_one_or_two_repeated_lines_go_unless_short(spark):
    # The texts are made up for this test.
    notice = "All rights to this text remain with its author."
    chinese = "本网站的所有内容均受版权保护未经许可不得以任何形式转载或者使用"
    texts = [f"Home\n{notice}\nfirst", f"Home\nsecond\n{notice}", "Short copy", "Short copy", "Short copy\nthird",
             "By the editor\nof the local evening paper\nfourth",
             "fifth\nBy the editor\nof the local evening paper", chinese, f"sixth\n{chinese}", " ", " "]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in delete_repeated_lines(frame).collect()}
    changed = {1: "Home\nsecond", 3: "", 6: "fifth", 8: "sixth"}
    assert got == dict(enumerate(texts)) | changed


def test_components_of_similar_texts(corpus):
    rows, frame = corpus
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = {i: _words(lower(t)) for i, t in rows}
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a], changed = label[b], True
                elif label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[b], changed = label[a], True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(frame).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_many_near_copies_are_joined_without_comparing_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(5)
    texts = []
    for i in range(2000):                                   # invented copies of one text, two words changed in each
        words = [f"w{j}" for j in range(200)]
        for at in random.choice(200, 2, replace=False):
            words[at] = f"x{random.integers(1 << 40)}"
        texts.append(" ".join(words))
    columns: dict[tuple, int] = {}
    grams = [[columns.setdefault(tuple(words[j:j + 5]), len(columns)) for j in range(196)]
             for words in map(str.split, texts)]
    matrix = np.zeros((len(texts), len(columns)), np.float32)
    for i, own in enumerate(grams):
        matrix[i, own] = 1
    common = matrix @ matrix.T
    linked = 100 * common >= 80 * (2 * 196 - common)
    expected = np.arange(len(texts))
    while True:
        lower = np.where(linked, expected, len(texts)).min(axis=1)
        if (lower == expected).all():
            break
        expected = lower

    compared = []
    store = ngram_join.write_table

    def counting(table, path, *rest):
        stored = store(table, path, *rest)
        if "-pairs/" in path:
            compared.append(stored.count())
        return stored

    monkeypatch.setattr(ngram_join, "write_table", counting)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(frame).collect()}
    assert got == dict(enumerate(expected.tolist()))
    assert len(compared) == 2 and sum(compared) < 200_000


def test_levels_of_the_suffix_index_merge(corpus, monkeypatch):
    add, held = SuffixLevels.add, []

    def watched(self, suffixes):
        found = add(self, suffixes)
        held.append([size for size, _ in self.levels])
        return found

    monkeypatch.setattr(SuffixLevels, "add", watched)
    remove_repeated_strings(corpus[1])
    assert held == [[1], [1, 1], [2, 1]]


def test_full_sets_are_stored_only_for_pairs_that_may_be_similar(spark, monkeypatch):
    # Made-up texts: each has its own words except one passage that all share, and two are near copies.
    texts = [" ".join([f"w{i}x{j}" for j in range(100)] + [f"shared{j}" for j in range(40)]) for i in range(60)]
    texts.append(texts[0] + " end")
    stored = {}

    def listing(frame, path):
        table = write_table(frame, path)
        if "grams" in table.columns:
            stored[path] = table.count()
        return table

    write_table = ngram_join.write_table
    monkeypatch.setattr(ngram_join, "write_table", listing)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(frame).collect()}
    assert got == {i: i for i in range(60)} | {60: 0}
    assert sum(stored.values()) == 2


def test_texts_that_only_share_a_passage_are_not_listed_as_pairs(spark, monkeypatch):
    # Made-up texts in groups of nine, each with its own words and its group's passage.
    texts = [" ".join([f"w{i}x{j}" for j in range(100)] + [f"shared{i // 9}x{j}" for j in range(60)]) for i in range(90)]
    listed = []

    def counting(frame, path):
        table = write_table(frame, path)
        if "ngram-other-pairs/" in path:
            listed.append(table.count())
        return table

    write_table = ngram_join.write_table
    monkeypatch.setattr(ngram_join, "write_table", counting)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert all(r["doc_id"] == r["component_id"] for r in similar_documents(frame).collect())
    assert listed == [0]


def test_texts_that_share_a_widespread_passage_never_meet(spark, monkeypatch):
    # Made-up texts: 32 hold each passage, 8 in every partition, next to words of their own.
    texts = [" ".join([f"w{i}x{j}" for j in range(100)] + [f"shared{i % 5}x{j}" for j in range(60)]) for i in range(160)]
    met = []

    def counting(frame, path):
        table = write_table(frame, path)
        if "ngram-candidates/" in path:
            met.append(table.count())
        return table

    write_table = ngram_join.write_table
    monkeypatch.setattr(ngram_join, "write_table", counting)
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), 4)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["doc_id"] == r["component_id"] for r in got) and len(got) == 160
    assert met == [0]


def test_outlines_never_underrate_what_sets_share():
    rng = np.random.default_rng(8)
    for _ in range(300):
        pool = rng.integers(1 << 63, size=int(rng.integers(1, 3000)), dtype=np.uint64)
        a, b = (np.unique(rng.choice(pool, int(rng.integers(1, 1500)))) for _ in range(2))
        common = len(np.intersect1d(a, b))
        assert common <= ngram_join.most_common(ngram_join.outline(a), ngram_join.outline(b)) <= (len(a) + len(b)) // 2
        odd = np.unpackbits(ngram_join.odd_buckets(a, 256) ^ ngram_join.odd_buckets(b, 256)).sum()
        assert 2 * common <= len(a) + len(b) - odd


def test_encoding_equals_tiktoken_and_decodes(corpus):
    encoder = byte_bpe.BytePairEncoder.from_file(byte_bpe.rank_file())
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(1)
    bits = ["'s", "'re", "'", "ll", " ", "  ", "\n", "a", "the", "é", "12", "½", "!", "--", "日本", "🙂", "\r\n", "\x1c"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 20))) for _ in range(2000)] + ["a" * 3000, None, ""]
    got = []
    for _, data, offsets in text_chunks(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])):
        ids, places = encoder.encode(data, offsets)
        got += [ids[a:b].tolist() for a, b in zip(places[:-1], places[1:])]
        assert encoder.decode(ids.astype(np.int64), places)[0] == data.tobytes()
    assert got == [reference.encode_ordinary(t or "") for t in texts]


def test_packing_places_every_id_once(corpus):
    rows, frame = corpus
    encoder = byte_bpe.BytePairEncoder.from_file(byte_bpe.rank_file())
    pieces = packing.pack_documents(frame, encoder, length=64, open_windows=4, least_piece=4).toPandas()
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = reference.encode_ordinary(dict(rows)[doc_id] or "") + [1]
        assert [i for part in own["ids"] for i in part] == ids and set(own["doc_tokens"]) == {len(ids)}
        assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(own["ids"], own["ids_crc32"]))
    assert pieces["doc_id"].nunique() == len(rows)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == (window["length"].cumsum() - window["length"]).tolist()
        total = window["length"].sum()
        assert 64 - 4 < total <= 64 or total & (total - 1) == 0


def test_languages_of_held_out_texts(spark, sf01):
    documents = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    model = fit_language_model(documents.where("doc_id % 3 <> 1"))
    found = with_language(documents.where("doc_id % 3 = 1"), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %")], "doc_id long, text string")
    assert {(r["lang_pred"], r["accepted"]) for r in with_language(odd, model).collect()} == {("und", False)}
    empty = fit_language_model(documents.limit(0))
    assert {r["lang_pred"] for r in with_language(odd, empty).collect()} == {"und"}


def test_toxic_texts_score_higher(spark, sf01):
    rows = spark.read.parquet(os.path.join(sf01, "documents.parquet")).join(
        spark.read.parquet(os.path.join(sf01, "labels.parquet")), "doc_id")
    lexicon = fit_lexicon(rows.where("doc_id % 3 <> 1"))
    scored = with_toxicity(rows.where("doc_id % 3 = 1"), lexicon).select("toxic", "toxicity").toPandas()
    means = scored.groupby("toxic")["toxicity"].mean()
    assert means[1] > 0.6 and means[0] < 0.1
    assert fit_lexicon(rows.limit(0)).weights == {}


def test_lexicon_holds_what_plain_counting_finds(spark):
    """Made-up texts: one mild insult, one rare one, and a word that is harmless after "funny"."""
    toxic = [f"you {w} person{i}" for i in range(40) for w in ("zorgle", "blimmok")][:70] + [f"rare snadge {i}" for i in range(5)]
    clean = [f"nice day number{i} indeed" for i in range(900)] + [f"a funny blimmok{i % 3} show {i}" for i in range(8)]
    rows = [(t, 1) for t in toxic] + [(t, 0) for t in clean] + [(None, 1), ("", 0), ("odd", None)]
    lexicon = fit_lexicon(spark.createDataFrame(rows, "text string, toxic int").repartition(7))
    holding = lambda texts, stem: sum(f" {stem}" in fold(t) for t in texts)
    for stem, weight in lexicon.weights.items():
        n, odds = holding(toxic, stem), (holding(toxic, stem) + 0.5) / 76 / ((holding(clean, stem) + 0.5) / 910)
        assert n >= 3 and odds >= 20 and weight == pytest.approx(np.log(odds) * n / (n + 10))
    assert lexicon.evidence("a snadge here") > 0 and lexicon.evidence("Z0rgle!") > 0
    assert lexicon.evidence("nice day") == 0


def test_few_rows_in_many_partitions(spark):
    rows = spark.createDataFrame([("bad words", 1), ("good words", 0)], "text string, toxic int").repartition(4)
    assert fit_lexicon(rows).weights == {}
    assert fit_lexicon(rows, least_texts=1, least_odds=2).scores(["bad words"]).shape == (1,)


def test_folding_and_harmless_phrases():
    assert fold("Thе 1D10T, 2021!") == " the idiot "
    lexicon = ToxicLexicon({"clown": 2.0}, ("clown fish",))
    assert lexicon.evidence("you clown") > 0 and lexicon.evidence("a clown fish swims") == 0


def test_rejection_limits_come_from_all_labelled_texts(spark):
    rng = random.Random(3)                                  # invented texts in an invented language
    rows = [(i, " ".join("".join(rng.choices("aabcde", k=rng.randint(1, 6))) for _ in range(4)), "xx") for i in range(9000)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    entropy = model.entropies([text for _, text, _ in rows])[0][:, 0]
    assert model.limits[0] == pytest.approx(entropy.mean() + max(6 * entropy.std(), 1.0), rel=1e-9)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    encoder = byte_bpe.BytePairEncoder.from_file(byte_bpe.rank_file())
    for job in (remove_repeated_passages, remove_repeated_strings, delete_repeated_lines, similar_documents,
                lambda d: packing.pack_documents(d, encoder), lambda d: byte_bpe.with_token_ids(d, encoder)):
        assert job(empty).collect() == []
