"""Byte-level byte-pair encoding and decoding of text columns.

A text is cut into pieces (words with their leading space, numbers, runs of
other signs, white space).  Only the distinct pieces of a chunk are encoded:
their bytes are folded by ranked merges, the lowest rank first, until no
neighbouring pair is in the rank map.  The ids of the distinct pieces are then
laid out in text order.  Decoding joins the byte strings of the ids.

The rank map is a fixed-size vocabulary, broadcast once.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.hashing import Stretches, byte_values, text_chunks

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that are pieces of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Encoded pieces kept by a process before it starts afresh.
CACHED_PIECES = 200_000
_classes: list[np.ndarray] = []


def _class_table() -> np.ndarray:
    """Class of every code point, built once per process."""
    if not _classes:
        kinds = {"L": _LETTER, "N": _NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)),
                            np.uint8, 0x110000)
        table[WHITE_SPACE] = _SPACE
        _classes.append(table)
    return _classes[0]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of UTF-8 texts start.

    A piece is a contraction ending, or letters, numbers or other signs with
    at most one space before them, or white space.  Of white space before a
    word, the last character is apart from the rest.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _class_table()[points]
    opens = np.zeros(len(points) + 4, bool)      # first character of a text; room to look ahead
    opens[np.searchsorted(at, offsets)] = True
    start = opens[:len(points)].copy()
    start[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~opens[1:len(points)])
    start[before_word] = True
    start[before_word[points[before_word] == 32] + 1] = False
    quotes = np.flatnonzero((points == 39) & start)
    if len(quotes):
        ahead = np.concatenate([points, np.zeros(4, np.uint32)])
        for ending in CONTRACTIONS:
            size = len(ending)
            hit = np.ones(len(quotes), bool)
            for i, letter in enumerate(ending, 1):
                hit &= (ahead[quotes + i] == ord(letter)) & ~opens[quotes + i]
            found = quotes[hit]
            for i in range(1, size + 1):
                start[found + i] = False
            after = found + size + 1
            start[after[after < len(points)]] = True
    return at[start]


class BytePairEncoder:
    """Ranked merges over distinct pieces.  ``ranks`` maps byte strings to ids below 65,536."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.ranks, self.special = ranks, special or {}
        self._ready = False

    @classmethod
    def from_file(cls, path: str, special: dict[str, int] | None = None) -> BytePairEncoder:
        """Read a rank file: one line per token, base64 bytes and the rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}, special)

    def __getstate__(self):
        return {"ranks": self.ranks, "special": self.special, "_ready": False}

    def _prepare(self) -> None:
        """Lookup arrays: every pair of tokens whose bytes together are a token."""
        ranks = self.ranks
        pairs = {(ranks[t[:i]] << 16) | ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        # Equal pairs can merge together if no pair with the new token ranks before it.
        size = max(ranks.values()) + 1
        self.together = np.ones(size, bool)
        for side in (self.pair_keys >> 16, self.pair_keys & 0xFFFF):
            self.together[side[self.pair_ranks < side]] = False
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = {**{r: t for t, r in ranks.items()}, **{i: t.encode() for t, i in self.special.items()}}
        size = max(tokens) + 1
        self.token_bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)
        self.token_ends = np.cumsum([len(tokens.get(i, b"")) for i in range(size)])
        self.known: dict[int, bytes] = {}
        self._ready = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 16) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], 1 << 30)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit numbers."""
        out: list[bytes] = [b""] * len(pieces)
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
        rest = [i for i, ids in enumerate(out) if not ids and pieces[i]]
        token = self.single[np.frombuffer(b"".join(pieces[i] for i in rest), np.uint8)]
        owner = np.repeat(np.array(rest, np.int64), [len(pieces[i]) for i in rest])
        none = 1 << 30
        rank = np.full(len(token), none, np.int64)      # of the pair that starts here
        same = np.flatnonzero(owner[1:] == owner[:-1])
        rank[same] = self._rank(token[same], token[same + 1])
        while len(token):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(token)))
            done = lowest == none
            if done.any():
                ended, at = np.repeat(done, size), first[done]
                ids = token[ended].astype("<u4").tobytes()
                ends = np.cumsum(size[done]) * 4
                for who, a, b in zip(owner[at].tolist(), (ends - size[done] * 4).tolist(), ends.tolist()):
                    out[who] = ids[a:b]
                token, owner, rank = token[~ended], owner[~ended], rank[~ended]
                lowest, size = lowest[~done], size[~done]
                first = np.cumsum(size) - size
                if not len(token):
                    break
            hit = rank == np.repeat(lowest, size)
            places = np.flatnonzero(hit)
            # Overlapping equal pairs merge from the left, every other one.
            run = np.concatenate([[True], (np.diff(places) > 1) | (owner[places[1:]] != owner[places[:-1]])])
            begin = places[run][np.cumsum(run) - 1]
            leftmost = np.concatenate([[True], owner[places[1:]] != owner[places[:-1]]])
            places = places[((places - begin) % 2 == 0) & (self.together[rank[places]] | leftmost)]
            token[places] = rank[places]
            keep = np.ones(len(token), bool)
            keep[places + 1] = False
            merged = np.zeros(len(token), bool)
            merged[places] = True
            token, owner, rank, merged = token[keep], owner[keep], rank[keep], merged[keep]
            changed = merged.copy()
            changed[:-1] |= merged[1:]
            at = np.flatnonzero(changed)
            rank[at] = none
            at = at[at < len(token) - 1]
            at = at[owner[at] == owner[at + 1]]
            rank[at] = self._rank(token[at], token[at + 1])
        return out

    def _encode_plain(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = Stretches(byte_values(data)).hash(starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        known, names = self.known, distinct.tolist()
        fresh = [i for i, name in enumerate(names) if name not in known]
        raw = data.tobytes()
        new = self.merge([raw[a:b] for a, b in zip(starts[example[fresh]].tolist(), ends[example[fresh]].tolist())])
        known.update(zip([names[i] for i in fresh], new))
        parts = [known[name] for name in names]
        if len(known) > CACHED_PIECES:
            known.clear()
        pool, size = np.frombuffer(b"".join(parts), "<u4"), np.array([len(p) // 4 for p in parts], np.int64)
        begin = (np.cumsum(size) - size)[which]
        size = size[which]
        places = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        ids = pool[np.arange(places[-1]) + np.repeat(begin - places[:-1], size)]
        return ids, places[np.searchsorted(starts, offsets)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins in it."""
        if not self._ready:
            self._prepare()
        raw = data.tobytes()
        marks = sorted((at, at + len(name.encode()), i) for name, i in self.special.items()
                       for at in _places(raw, name.encode()))
        text = np.searchsorted(offsets, [m[0] for m in marks], side="right") if marks else []
        marks = [m for m, t in zip(marks, text) if m[1] <= offsets[t]]    # not across two texts
        if not marks:
            return self._encode_plain(data, offsets)
        cuts = np.unique(np.concatenate([offsets, [x for m in marks for x in m[:2]]]))
        special = {m[0]: m[2] for m in marks}
        ids, places = self._encode_plain(data, cuts)
        parts, lengths = [], []
        for i, at in enumerate(cuts[:-1].tolist()):
            part = np.array([special[at]], "<u4") if at in special else ids[places[i]:places[i + 1]]
            parts.append(part)
            lengths.append(len(part))
        places = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return np.concatenate(parts), places[np.searchsorted(cuts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all id lists in one string, and where each list begins in it."""
        if not self._ready:
            self._prepare()
        ends = self.token_ends[ids]
        size = ends - np.where(ids > 0, self.token_ends[np.maximum(ids, 1) - 1], 0)
        places = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        at = np.arange(places[-1]) + np.repeat(ends - size - places[:-1], size)
        return self.token_bytes[at].tobytes(), places[offsets]


def _places(raw: bytes, name: bytes) -> Iterator[int]:
    at = raw.find(name)
    while at >= 0:
        yield at
        at = raw.find(name, at + len(name))


def rank_file(folder: str | None = None) -> str:
    """Path of the 50k rank file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_token_ids(documents: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Add ``ids`` (array of int), replacing such a column; a null text has no ids."""
    shared = documents.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in text_chunks(pa.RecordBatch.from_arrays([texts], ["text"])):
            ids, places = shared.value.encode(data, offsets)
            parts.append(pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(ids.view(np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return documents.withColumn("ids", encode(F.col("text")))


def with_decoded_bytes(tokens: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Add ``decoded`` (binary), the joined byte strings of ``ids``."""
    shared = tokens.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, len(lists), 256):
            part = lists.slice(start, 256).fill_null([])
            size = part.value_lengths().to_numpy(zero_copy_only=False)
            raw, at = shared.value.decode(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                                          np.concatenate([[0], np.cumsum(size)]).astype(np.int64))
            parts += [raw[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        return pa.array(parts, pa.binary())

    return tokens.withColumn("decoded", decode(F.col("ids")))
