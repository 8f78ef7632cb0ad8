"""Byte-level BPE ids for many texts at once, through a table of words.

A byte-level tokenizer first cuts a text into pieces (a word with its leading
blank, a number, a run of signs or of white space) and merges bytes within each
piece only. Pieces repeat, so :class:`WordTable` keeps the ids of those it has
seen and looks up all pieces of a group of texts with array operations. Only
new pieces reach the encoder. It gets their bytes end to end and the size of each,
and returns their ids end to end and how many each has.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

from normflat.llm.batches import ranges

Encode = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_SHORT, _MIDDLE = 7, 31  # longest pieces whose bytes and length fill one and four 64-bit words


class Splitter:
    """Finds where the byte-level pre-tokenizer starts each piece of a text.

    Letters, numbers and white space are told apart as the ``tokenizers``
    library does: it is asked once for each character that is met.
    """

    def __init__(self, special: list[str]):
        from tokenizers.pre_tokenizers import ByteLevel

        self.special = [s.encode() for s in special if s]
        self._probe = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)
        self._learn(np.arange(128))
        self._ascii = np.concatenate([self._classes[:128], np.full(128, OTHER, np.uint8)])

    def _learn(self, points: np.ndarray) -> None:
        for p in points.tolist():
            same = next((kind for kind, lead in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "."))
                         if len(self._probe(lead + chr(p))) == 1), SPACE)
            self._classes[p] = same

    def _kinds(self, b: np.ndarray) -> np.ndarray:
        """The class of each byte's character."""
        kinds = self._ascii[b]
        lead = np.flatnonzero(b >= 0xC0)
        if len(lead):
            first = b[lead].astype(np.int64)
            size = 2 + (first >= 0xE0) + (first >= 0xF0)
            point = first & (0x7F >> size)
            for k in (1, 2, 3):
                has = size > k
                point[has] = (point[has] << 6) | (b[lead[has] + k] & 0x3F)
            found = self._classes[point]
            if (found == UNKNOWN).any():
                self._learn(np.unique(point[found == UNKNOWN]))
                found = self._classes[point]
            kinds[lead] = found
            for k in (1, 2, 3):
                has = size > k
                kinds[lead[has] + k] = found[has]
        return kinds

    def starts(self, b: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which a piece starts, for texts laid end to end."""
        n = len(b)
        if not n:
            return np.zeros(0, np.int64)
        kinds = self._kinds(b)
        fresh = np.zeros(n + 1, bool)  # a text, or what follows a special token, starts here
        fresh[offsets] = True
        solid = self._special(b, fresh)
        space = kinds == SPACE
        start = np.empty(n, bool)
        start[0] = True
        start[1:] = kinds[1:] != kinds[:-1]
        # A non-space takes a blank before it along; any other white space stands alone.
        start[1:] &= space[1:] | (b[:-1] != 0x20)
        # Of a run of white space, the last one is apart if more text follows.
        before_text = np.zeros(n, bool)
        before_text[:-1] = space[:-1] & ~space[1:] & ~fresh[1:-1]
        start |= before_text
        start |= fresh[:-1]
        for _ in range(3):  # wide white space: from its last byte to its first
            inner = np.flatnonzero(start & space & ((b & 0xC0) == 0x80))
            if not len(inner):
                break
            start[inner] = False
            start[inner - 1] = True
        self._contractions(b, start, fresh)
        for a, z in solid:
            start[a + 1:z] = False
        return np.flatnonzero(start)

    def _contractions(self, b: np.ndarray, start: np.ndarray, fresh: np.ndarray) -> None:
        at = np.flatnonzero((b == ord("'")) & start)
        if not len(at):
            return
        padded = np.append(b, np.zeros(3, np.uint8))
        edge = np.append(fresh, np.ones(3, bool))
        one, two = padded[at + 1], padded[at + 2]
        inside = ~edge[at + 1]
        short = inside & np.isin(one, list(b"stmd"))
        pair = one.astype(np.int64) * 256 + two
        long = inside & ~edge[at + 2] & np.isin(pair, [x[0] * 256 + x[1] for x in (b"re", b"ve", b"ll")])
        for found, size in ((at[short], 2), (at[long], 3)):
            start[found + 1] = False
            after = found + size
            start[after[after < len(b)]] = True

    def _special(self, b: np.ndarray, fresh: np.ndarray) -> list[tuple[int, int]]:
        """Places of special tokens, which no other piece may touch."""
        found: list[tuple[int, int]] = []
        text = b.tobytes() if self.special else b""
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                end = at + len(token)
                if fresh[at + 1:end].any():  # the end of one text and the start of the next
                    at = text.find(token, at + 1)
                    continue
                found.append((at, end))
                at = text.find(token, end)
        for a, z in found:
            fresh[[a, z]] = True
        return found


class _Keys:
    """Open-addressed map from keys of ``width`` 64-bit words to codes."""

    def __init__(self, width: int, bits: int):
        self.width, self.bits = width, bits
        self.codes = np.full(1 << bits, -1, np.int32)
        self.keys = np.zeros((1 << bits, width), np.uint64)
        self.used = 0

    def home(self, keys: np.ndarray) -> np.ndarray:
        h = keys[:, 0] * _MIX[0]
        for k in range(1, self.width):
            h = (h ^ (h >> np.uint64(29)) ^ keys[:, k]) * _MIX[k]
        return h ^ (h >> np.uint64(32))

    def find(self, keys: np.ndarray, homes: np.ndarray) -> np.ndarray:
        """Codes of the keys; -1 where a key is new."""
        mask = np.uint64((1 << self.bits) - 1)
        at = (homes & mask).astype(np.int64)
        out = self.codes[at]
        wrong = self.keys[at, 0] != keys[:, 0]
        for k in range(1, self.width):
            wrong |= self.keys[at, k] != keys[:, k]
        left = np.flatnonzero(wrong & (out >= 0))
        while len(left):
            at[left] = (at[left] + 1) & int(mask)
            out[left] = self.codes[at[left]]
            left = left[(out[left] >= 0) & (self.keys[at[left]] != keys[left]).any(axis=1)]
        return out

    def add(self, keys: np.ndarray, homes: np.ndarray, codes: np.ndarray) -> None:
        """Store distinct new keys."""
        mask = (1 << self.bits) - 1
        at, left = (homes & np.uint64(mask)).astype(np.int64), np.arange(len(keys))
        while len(left):
            free = left[self.codes[at[left]] < 0]
            self.codes[at[free]] = codes[free]
            won = free[self.codes[at[free]] == codes[free]]
            self.keys[at[won]] = keys[won]
            done = np.zeros(len(keys), bool)
            done[won] = True
            left = left[~done[left]]
            at[left] = (at[left] + 1) & mask
        self.used += len(keys)


class WordTable:
    """Ids of pieces seen so far, and the lookup of whole groups of texts.

    Memory is bounded: a table that fills up is emptied before the next group.
    """

    def __init__(self, splitter: Splitter, encode: Encode, bits: int = 20):
        self.splitter, self.encode, self.bits = splitter, encode, bits
        self._clear()

    def _clear(self) -> None:
        self.short, self.middle, self.long = _Keys(1, self.bits), _Keys(4, self.bits), {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 14, np.int64)  # ends[c]: where the ids of code c - 1 end and those of c start
        self.n = 0

    def _full(self) -> bool:
        most = (1 << self.bits) * 6 // 10
        return max(self.short.used, self.middle.used) > most or self.ends[self.n] > 16 * most

    def _new_codes(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        flat, sizes = self.encode(data, lengths)
        first, at = self.n, int(self.ends[self.n])
        while at + len(flat) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        while first + len(lengths) + 1 > len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        self.ids[at:at + len(flat)] = flat
        self.ends[first + 1:first + len(lengths) + 1] = at + np.cumsum(sizes)
        self.n += len(lengths)
        return np.arange(first, self.n, dtype=np.int32)

    def _codes(self, b: np.ndarray, starts: np.ndarray) -> np.ndarray:
        lengths = np.diff(np.append(starts, len(b)))
        padded = np.append(b, np.zeros(40, np.uint8))
        eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
        out = np.empty(len(starts), np.int32)

        def fill(rows: np.ndarray, keys: np.ndarray, table: _Keys) -> None:
            homes = table.home(keys)
            codes = table.find(keys, homes)
            while len(new := np.flatnonzero(codes < 0)):
                _, one = np.unique(homes[new], return_index=True)
                one = new[one]
                s, z = starts[rows[one]], lengths[rows[one]]
                table.add(keys[one], homes[one], self._new_codes(b[ranges(s, z)], z))
                codes[new] = table.find(keys[new], homes[new])
            out[rows] = codes

        rows = np.flatnonzero(lengths <= _SHORT)
        size = lengths[rows]
        fill(rows, ((eight[starts[rows]] & _LOW_BYTES[size]) | (size.astype(np.uint64) << np.uint64(56)))[:, None], self.short)
        rows = np.flatnonzero((lengths > _SHORT) & (lengths <= _MIDDLE))
        size = lengths[rows]
        keys = np.stack([eight[starts[rows] + 8 * k] & _LOW_BYTES[np.clip(size - 8 * k, 0, 8)] for k in range(4)], axis=1)
        keys[:, 3] |= size.astype(np.uint64) << np.uint64(56)
        fill(rows, keys, self.middle)
        rows = np.flatnonzero(lengths > _MIDDLE)
        if len(rows):
            words = [padded[a:a + k].tobytes() for a, k in zip(starts[rows].tolist(), lengths[rows].tolist())]
            new = list({w for w in words if w not in self.long})
            if new:
                joint = np.frombuffer(b"".join(new), np.uint8)
                self.long.update(zip(new, self._new_codes(joint, np.array([len(w) for w in new])).tolist()))
            out[rows] = [self.long[w] for w in words]
        return out

    def encode_texts(self, b: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end, and the offset of each text's ids among them."""
        if self._full():
            self._clear()
        starts = self.splitter.starts(b, offsets)
        codes = self._codes(b, starts)
        first = self.ends[codes]
        sizes = self.ends[codes + 1] - first
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(first, sizes)], ends[np.searchsorted(starts, offsets)]


def cut(data: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The pieces of ``data`` of the given sizes."""
    text, ends = data.tobytes(), np.cumsum(sizes).tolist()
    return [text[a:z] for a, z in zip([0, *ends], ends)]


def special_tokens(vocabulary: str) -> dict[str, int]:
    """Added tokens of a tokenizer file, by their text."""
    return {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", [])}


def library_table(vocabulary: str) -> WordTable:
    """A table whose new pieces are encoded by the ``tokenizers`` library.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file.
    """
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(vocabulary)
    t.no_truncation()
    t.no_padding()

    special = [x.encode() for x in special_tokens(vocabulary)]
    token_bytes = np.zeros(t.get_vocab_size(), np.int64)  # in byte-level vocabularies, each character is a byte
    for text, i in t.get_vocab().items():
        token_bytes[i] = len(text)

    def encode(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(sizes)
        begin = data[ends - sizes]
        # Pieces that start with a blank and go on stay apart when joined, so one call takes them all.
        apart = (begin == 0x20) & (sizes > 1)
        apart[apart] &= data[(ends - sizes)[apart] + 1] > 0x20
        apart[apart] &= data[(ends - sizes)[apart] + 1] < 0x80
        counts, found = np.zeros(len(sizes), np.int64), np.zeros(0, np.int32)
        if apart.any():
            joint = data[ranges((ends - sizes)[apart], sizes[apart])].tobytes()
            if any(x in joint for x in special):
                apart[:] = False
            else:
                found = np.array(t.encode_batch_fast([joint.decode()], add_special_tokens=False)[0].ids, np.int32)
                last = np.searchsorted(np.cumsum(token_bytes[found]), np.cumsum(sizes[apart])) + 1
                counts[apart] = np.diff(last, prepend=0)
        rest = np.flatnonzero(~apart)
        if not len(rest):
            return found, counts
        words = [w.decode() for w in cut(data[ranges((ends - sizes)[rest], sizes[rest])], sizes[rest])]
        others = [e.ids for e in t.encode_batch_fast(words, add_special_tokens=False)]
        counts[rest] = [len(ids) for ids in others]
        out = np.empty(counts.sum(), np.int32)
        own = np.repeat(apart, counts)
        out[own] = found
        out[~own] = [x for ids in others for x in ids]
        return out, counts

    return WordTable(Splitter(list(special_tokens(vocabulary))), encode)


_tables: dict[tuple, WordTable] = {}


def cached_table(make: Callable[[str], WordTable], vocabulary: str) -> WordTable:
    """One table per Python worker and vocabulary, kept between tasks."""
    key = (make.__module__, make.__qualname__, hash(vocabulary))
    if key not in _tables:
        _tables.clear()
        _tables[key] = make(vocabulary)
    return _tables[key]
