"""Byte-level BPE encoding and decoding by batched numpy merge rounds.

Texts are cut into pre-tokens; the symbols of many distinct pre-tokens then lie in one flat array.
Each round looks all neighbouring pairs up in a hash table, finds the lowest-ranked pair of every
pre-token and merges it everywhere in that pre-token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text_batches import chunks, string_hashes, text_bytes

CACHE_ENTRIES = 800_000
# The published split pattern of this family of vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space behind other white space, in the syntax of Arrow's matcher.
MIXED_SPACE = (r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] ")
_NO_RANK = np.iinfo(np.int32).max
_SPACE, _QUOTE = 3, 4


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in byte order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """The kind of every code point as the split pattern sees it: letter, number, white space, quote or other."""
    codes = np.append(np.arange(0xD800), np.arange(0xE000, 0x110000)).astype("<u4")
    text = codes.tobytes().decode("utf-32-le")
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in enumerate([r"\p{L}+", r"\p{N}+", r"\s+", "'"], start=1):
        for run in regex.finditer(pattern, text):
            kinds[codes[run.start():run.end()]] = kind
    return kinds


def _cut_plain(units: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pre-tokens of the plain units, joined, their number for each of these, and which units are plain.

    Each unit has a space before it. Its pre-tokens are then its runs of one kind of character, the
    first with the space, unless it has a quote, white space at an end or several such in a row.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise("", units, " "))
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _character_kinds()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")]
    firsts = np.searchsorted(begins, offsets[:-1])
    space = kinds == _SPACE
    odd = np.flatnonzero((space & np.append(space[1:], True)) | (kinds == _QUOTE))
    plain = np.ones(len(units), dtype=bool)
    plain[np.searchsorted(firsts, odd, side="right") - 1] = False
    starts = np.append(True, kinds[1:] != kinds[:-1])
    starts[np.minimum(firsts + 1, len(starts) - 1)] = False
    starts[firsts] = True
    counts = np.add.reduceat(starts, firsts, dtype=np.int64)
    bounds = np.append(begins[starts], len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    if not plain.all():
        words = words.filter(pa.array(np.repeat(plain, counts)))
    return words.cast(pa.string()), counts[plain], plain


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the joined ranges that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class _IdLists:
    """Token ids by string, in flat arrays; strings are known by their hashes, which take little room."""

    def __init__(self) -> None:
        self._keys, self._rows = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self._ids, self._bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(hashes)
        places = np.searchsorted(self._keys, hashes[order])
        self._rows = np.insert(self._rows, places, order + len(self._keys))
        self._keys = np.insert(self._keys, places, hashes[order])
        self._ids = np.append(self._ids, ids)
        self._bounds = np.append(self._bounds, self._bounds[-1] + np.cumsum(sizes))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of strings, -1 where one is not known."""
        rows = np.full(len(hashes), -1)
        if len(self._keys):
            order = np.argsort(hashes)
            places = np.minimum(np.searchsorted(self._keys, hashes[order]), len(self._keys) - 1)
            rows[order] = np.where(self._keys[places] == hashes[order], self._rows[places], -1)
        return rows

    def sizes(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bounds of the ids of consecutive lists, which hold ``counts`` rows each."""
        sizes = self._bounds[rows + 1] - self._bounds[rows]
        return np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]

    def join(self, rows: np.ndarray) -> np.ndarray:
        """The ids of all rows, joined."""
        return self._ids[_spread(self._bounds[rows], self._bounds[rows + 1] - self._bounds[rows])]


class ByteBpe:
    """A byte-level BPE vocabulary, read from the content of a ``tokenizer.json`` file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        alphabet = byte_alphabet()
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self._special.values()]) + 1
        self._byte_ids = np.zeros(256, dtype=np.int32)
        for char, byte in alphabet.items():
            self._byte_ids[byte] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        # The last entry stands for pairs that are never merged.
        self._keys = np.append(keys, -1)
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        self._slots = self._pair_slots(keys)
        pieces = [b""] * self.size
        for token, number in vocab.items():
            pieces[number] = bytes(map(alphabet.__getitem__, token))
        for token, number in self._special.items():
            pieces[number] = token.encode()
        self._piece_sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        self._piece_starts = np.cumsum(self._piece_sizes) - self._piece_sizes
        self._piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self._pattern = regex.compile(SPLIT_PATTERN)
        names = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._uncuttable = "|".join([MIXED_SPACE, *map(regex.escape, names)])
        self._forget()

    def _forget(self) -> None:
        self._words, self._units = _IdLists(), _IdLists()
        if self._special:
            self._words.add(string_hashes(pa.array(self._special)), np.array([*self._special.values()], np.int32),
                            np.ones(len(self._special), dtype=np.int64))

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).view(np.int64)

    def _pair_slots(self, keys: np.ndarray) -> np.ndarray:
        """A hash table of the pairs' ranks; a pair whose slot is taken lies in the next free one."""
        bits = max(4, len(keys).bit_length() + 2)
        self._shift = np.uint64(64 - bits)
        slots = np.full((1 << bits) + len(keys) + 1, len(keys), dtype=np.int32)
        places, left = self._home_slots(keys), np.arange(len(keys))
        while len(left):
            free = left[slots[places[left]] == len(keys)]
            slots[places[free]] = free
            left = left[slots[places[left]] != left]
            places[left] += 1
        return slots

    def _pair_ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the number of all merges if it is none."""
        places = self._home_slots(keys)
        ranks = self._slots[places]
        others = np.flatnonzero((self._keys[ranks] != keys) & (ranks < len(self._merged)))
        while len(others):
            places[others] += 1
            ranks[others] = found = self._slots[places[others]]
            others = others[(self._keys[found] != keys[others]) & (found < len(self._merged))]
        return ranks

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, joined, and the number of tokens of each word."""
        data, offsets = text_bytes(words)
        symbols = self._byte_ids[data]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        place = np.arange(len(symbols), dtype=np.int32)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), _NO_RANK, dtype=np.int32)
        changed = np.arange(len(symbols))
        while len(symbols) > 1:
            # Only pairs next to the last round's merges are new; the others keep their rank.
            changed = changed[changed < len(symbols) - 1]
            found = self._pair_ranks(symbols[changed].astype(np.int64) * self.size + symbols[changed + 1])
            ranks[changed] = np.where((found < len(self._merged)) & (owner[changed] == owner[changed + 1]),
                                      found, _NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            finished = lowest == _NO_RANK
            hit = np.flatnonzero((ranks == lowest) & ~finished)
            keep = ~finished
            fresh = np.zeros(len(symbols), dtype=bool)
            if len(hit):
                # In a run such as "aaaa" the pairs overlap: every second one is merged.
                run = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) != 1),
                                                     np.arange(len(hit)), 0))
                hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
                symbols[hit] = self._merged[ranks[hit]]
                keep[hit + 1] = False
                fresh[hit] = fresh[np.maximum(hit - 1, 0)] = True
            if finished.any():
                done.append((place[finished], owner[finished], symbols[finished]))
            ranks[-1] = _NO_RANK
            symbols, owner, place, ranks = symbols[keep], owner[keep], place[keep], ranks[keep]
            changed = np.flatnonzero(fresh[keep])
            if len(ranks):
                ranks[-1] = _NO_RANK
        done.append((place, owner, symbols))
        place, owner, symbols = (np.concatenate(part) for part in zip(*done, strict=True))
        return symbols[np.argsort(place)].astype(np.int32), np.bincount(owner, minlength=len(words))

    def _split(self, text: str) -> list[str]:
        """Keys of the pre-tokens and special tokens of a text; :meth:`_literal` gives their text."""
        parts = self._special_pattern.split(text) if self._special_pattern else [text]
        return [unit + " " for i, part in enumerate(parts)
                for unit in ([part] if i % 2 else self._pattern.findall(part))]

    @staticmethod
    def _literal(unit: str) -> str:
        return unit[:-1] if unit.endswith(" ") else " " + unit

    def _learn(self, units: pa.Array, hashes: np.ndarray) -> None:
        """Encode distinct units that are not known yet; each distinct pre-token is merged once."""
        words, counts, plain = _cut_plain(units)
        if not plain.all():
            split = [[text] if (text := self._literal(unit)) in self._special else self._pattern.findall(text)
                     for unit in units.filter(pa.array(~plain)).to_pylist()]
            words = pa.concat_arrays([words, pa.array(chain.from_iterable(split), pa.string())])
            counts = np.append(counts, np.array([len(own) for own in split], dtype=np.int64))
        coded = words.dictionary_encode()
        distinct, places = coded.dictionary, coded.indices.to_numpy()
        word_hashes = string_hashes(distinct)
        new = np.flatnonzero(self._words.find(word_hashes) < 0)
        if len(new):
            self._words.add(word_hashes[new], *self.merge(distinct.take(pa.array(new))))
        rows = self._words.find(word_hashes)[places]
        self._units.add(np.append(hashes[plain], hashes[~plain]), self._words.join(rows),
                        np.diff(self._words.sizes(rows, counts)))

    def _rows(self, units: pa.Array) -> np.ndarray:
        hashes = string_hashes(units)
        rows = self._units.find(hashes)
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            new, first = np.unique(hashes[unknown], return_index=True)
            self._learn(units.take(pa.array(unknown[first])), new)
            rows[unknown] = self._units.find(hashes[unknown])
        return rows

    def _unit_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cached rows of the units of all texts, joined, and the number of units of each text.

        A pre-token never holds a space behind another character, so a text can be cut before each
        single space, which Arrow does for many texts at once; only distinct units become Python
        strings. Where white space is mixed or repeated, pre-tokens depend on what follows, and
        special tokens may hold anything: such texts are cut whole by the patterns.
        """
        if len(self._units) > CACHE_ENTRIES:
            self._forget()
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self._uncuttable).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), dtype=np.int64)
        parts = []
        if not whole.all():
            lists = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
            first = lists.offsets.to_numpy()
            units = lists.values.dictionary_encode()
            rows = self._rows(units.dictionary)[units.indices.to_numpy()]
            # Nothing stands before a text's first unit, so it has no leading space.
            rows[first[:-1]] = self._rows(
                pc.binary_join_element_wise(lists.values.take(pa.array(first[:-1])), "", " "))
            counts[~whole] = np.diff(first)
            parts.append((~whole, rows))
        if whole.any():
            split = [self._split(text) for text in texts.filter(pa.array(whole)).to_pylist()]
            counts[whole] = [len(own) for own in split]
            parts.append((whole, self._rows(pa.array(chain.from_iterable(split), pa.string()))))
        if len(parts) == 1:
            return parts[0][1], counts
        starts = np.cumsum(counts) - counts
        joined = np.zeros(counts.sum(), dtype=np.int64)
        for own, rows in parts:
            joined[_spread(starts[own], counts[own])] = rows
        return joined, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and the bounds of each text in them.

        A special token's string inside a text becomes that special token. A null text is empty.
        """
        rows, counts = self._unit_rows(texts)
        return self._units.join(rows), self._units.sizes(rows, counts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        rows, counts = self._unit_rows(texts)  # may replace the cache, so it comes first
        return np.diff(self._units.sizes(rows, counts))

    def special_id(self, name: str) -> int:
        return self._special[name]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of joined token ids; bytes that are no valid UTF-8 become U+FFFD."""
        sizes = self._piece_sizes[ids]
        raw = self._piece_bytes[_spread(self._piece_starts[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[bounds].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=1)
def shared_vocabulary(tokenizer_json: str) -> ByteBpe:
    """One vocabulary per worker process, so that tasks share its cache."""
    return ByteBpe(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, decoded: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, ids array<int>) with the token ids of each whole text.

    With ``decoded``, a column of that name holds the text that the ids decode to. One row comes
    back per input row, repeated ids included; a null or empty text has an empty array.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_vocabulary(tokenizer_json)
        for batch in chunks(batches):
            ids, bounds = bpe.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            columns, names = [batch.column("id"), lists], ["id", "ids"]
            if decoded:
                columns.append(pa.array(bpe.decode(ids, bounds), pa.string()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, ids array<int>" + (", decoded string" if decoded else "")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode_ids(sequences: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
               ids_column: str = "ids") -> DataFrame:
    """Return (id, text): the text of each row's token ids; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_vocabulary(tokenizer_json)
        for batch in batches:
            lists = [own or [] for own in batch.column("ids").to_pylist()]
            bounds = np.append(0, np.cumsum([len(own) for own in lists], dtype=np.int64))
            ids = np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(bpe.decode(ids, bounds), pa.string())], ["id", "text"])

    rows = sequences.select(F.col(id_column).alias("id"),
                            F.col(ids_column).cast("array<int>").alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column)
