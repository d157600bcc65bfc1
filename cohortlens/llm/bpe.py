"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

Texts are split into words by the byte-level pattern; each distinct word of a
batch is encoded once. A word of up to ``SHORT`` bytes is a contiguous array of
parts with the merge rank of each adjacent pair beside it: find the smallest
rank, delete that boundary, refresh the two neighbouring ranks, repeat. Words of
equal length share one matrix, so each step runs over all of them at once.
Longer words would make that scan quadratic and use a heap of ranks instead.

Null texts encode as empty texts. Repeated rows encode alike; every column of
the input is kept, whatever its name.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import byte_sizes, ranges, read_table, spans_of

VOCABULARY_FILE = "byte_bpe_50k.json"
SHORT = 64
NO_RANK = 1 << 24
CHUNK_CHARS = 4_000_000
#: Marks a unit that doesn't begin with the space that parted it from the one before.
NO_SPACE = "\0"

#: White space as Unicode defines it; Python's own class also holds four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def character_class(kind: str) -> str:
    """The ranges of all characters whose Unicode category begins with ``kind``, for a bracket expression."""
    codes = (c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == kind)
    runs = [[c for _, c in run] for _, run in groupby(enumerate(codes), lambda x: x[1] - x[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def word_pattern(letters: str, digits: str) -> str:
    """The word pattern of byte-level BPE: contractions, letters, digits, signs, white space."""
    return rf" ?[{letters}]+| ?[{digits}]+|'(?:[stmd]|re|ve|ll)| ?[^{SPACE}{letters}{digits}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, index: dict[str, int], lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Join the values of each list's items; return them all and the number of values of each list."""
    used = np.fromiter(map(index.__getitem__, chain.from_iterable(lists)), np.int64)
    each = lengths[used]
    ends = np.concatenate([[0], np.cumsum(each)])[np.cumsum([0, *map(len, lists)])]
    return values[ranges(starts[used], each)], np.diff(ends)


@dataclass
class Vocabulary:
    """Merge ranks as an open-addressing hash table, and the bytes of every token.

    Its size is fixed by the vocabulary file, so it can be broadcast.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray
    token_starts: np.ndarray
    special: dict[str, int]
    probes: int
    words: re.Pattern
    ascii_words: re.Pattern
    space_run: re.Pattern
    special_split: re.Pattern

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file with a byte-level BPE model."""
        spec = json.loads(text)
        ids, symbols = spec["model"]["vocab"], byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: bytes(symbols[c] for c in name) for name, i in ids.items() if name not in special}
        names |= {i: content.encode() for content, i in special.items()}
        table = [names.get(i, b"") for i in range(max(names) + 1)]
        byte_ids = np.zeros(256, np.int64)
        for symbol, b in symbols.items():
            byte_ids[b] = ids[symbol]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([(ids[a] << 24) | ids[b] for a, b in merges], np.int64)
        merged = np.array([ids[a + b] for a, b in merges] + [0], np.int32)
        size = 1 << max(4, int(4 * len(keys)).bit_length())
        pairs, pair_ranks = np.full(size, -1, np.int64), np.full(size, NO_RANK, np.int32)
        slots, left, probes = cls._slot(keys, size), np.arange(len(keys)), 0
        while len(left):
            at = (slots[left] + probes) & (size - 1)
            free = pairs[at] < 0
            first = np.unique(at[free], return_index=True)[1]
            won = left[free][first]
            pairs[at[free][first]], pair_ranks[at[free][first]] = keys[won], won
            left, probes = np.setdiff1d(left, won), probes + 1
        lengths = np.array([len(t) for t in table], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(
            byte_ids, pairs, pair_ranks, merged, np.frombuffer(b"".join(table), np.uint8), starts, special, probes,
            re.compile(word_pattern(character_class("L"), character_class("N"))), re.compile(word_pattern("A-Za-z", "0-9")),
            re.compile(f" [{SPACE}]|[{SPACE}] |^ |\0"), re.compile("(" + "|".join(map(re.escape, special)) + ")"),
        )

    @staticmethod
    def _slot(keys: np.ndarray, size: int) -> np.ndarray:
        return ((keys * np.int64(0x9E3779B97F4A7C1 | 1)) >> np.int64(36)) & np.int64(size - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens, ``NO_RANK`` where they do not merge."""
        keys = (left.astype(np.int64) << 24) | right
        slots, out = self._slot(keys, len(self.pairs)), np.full(len(keys), NO_RANK, np.int32)
        todo = np.arange(len(keys))
        for probe in range(self.probes):
            at = (slots[todo] + probe) & (len(self.pairs) - 1)
            found = self.pairs[at]
            hit = found == keys[todo]
            out[todo[hit]] = self.pair_ranks[at[hit]]
            todo = todo[~hit & (found >= 0)]
            if not len(todo):
                break
        return out

    def encode_equal(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of one length, given as a bytes matrix with a column per word.

        Returns the tokens, a column per word, and the number of tokens of each word.
        """
        width, count = words.shape
        parts = self.byte_ids[words].astype(np.int32)
        lengths = np.full(count, width, np.int64)
        if width < 2:
            return parts, lengths
        # A rank and its place in one number: the smallest is the leftmost pair of the best rank.
        places = np.arange(width, dtype=np.int32)[:, None]
        keys = np.empty((width - 1, count), np.int32)
        for i in range(width - 1):
            keys[i] = self.ranks(parts[i], parts[i + 1]) * SHORT + i
        done, lost = parts.copy(), np.arange(count)
        while len(lost):
            best = keys.min(axis=0)
            open_ = best < NO_RANK * SHORT
            if not open_.all():
                done[:, lost[~open_]] = parts[:, ~open_]
                parts, keys, lost, best = parts[:, open_], keys[:, open_], lost[open_], best[open_]
                if not len(lost):
                    break
            at, new = best % SHORT, self.merged[best // SHORT]
            each = np.arange(len(lost))
            parts[:-1] = np.where(places[:-1] > at, parts[1:], parts[:-1])
            parts[at, each] = new
            keys[:-1] = np.where(places[: width - 2] > at, keys[1:] - 1, keys[:-1])
            lengths[lost] -= 1
            size = lengths[lost]
            keys[size - 1, each] = NO_RANK * SHORT + SHORT - 1
            before, after = each[at > 0], each[at + 1 < size]
            keys[at[before] - 1, before] = self.ranks(parts[at[before] - 1, before], new[before]) * SHORT + at[before] - 1
            keys[at[after], after] = self.ranks(new[after], parts[at[after] + 1, after]) * SHORT + at[after]
        return done, lengths

    def encode_long(self, word: bytes) -> np.ndarray:
        """Encode one long word with a heap of pair ranks over linked parts."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        first = self.ranks(parts[:-1], parts[1:])
        parts, after = parts.tolist(), [*range(1, len(word)), -1]
        before = [*range(-1, len(word) - 1)]
        heap = [(int(first[i]), i, parts[i], parts[i + 1]) for i in np.flatnonzero(first < NO_RANK)]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            pairs = [(x, after[x]) for x in (before[i], i) if x >= 0 and after[x] >= 0]
            if pairs:
                found = self.ranks(np.array([parts[x] for x, _ in pairs]), np.array([parts[y] for _, y in pairs]))
                for (x, y), r in zip(pairs, found.tolist(), strict=True):
                    if r < NO_RANK:
                        heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return np.array([p for p in parts if p >= 0], np.int32)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of distinct words: one flat array, with the start and length of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(sizes) - sizes
        starts, lengths, pieces, filled = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for size in np.unique(sizes[sizes <= SHORT]).tolist():
            if not size:
                continue
            which = np.flatnonzero(sizes == size)
            tokens, counts = self.encode_equal(flat[begins[which] + np.arange(size)[:, None]])
            pieces.append(tokens.T[np.arange(size) < counts[:, None]])
            starts[which], lengths[which] = filled + np.cumsum(counts) - counts, counts
            filled += int(counts.sum())
        for i in np.flatnonzero(sizes > SHORT).tolist():
            pieces.append(self.encode_long(words[i]))
            starts[i], lengths[i] = filled, len(pieces[-1])
            filled += len(pieces[-1])
        return np.concatenate(pieces) if pieces else np.zeros(0, np.int32), starts, lengths

    def units(self, text: str) -> list[str]:
        """Cut a text where words always part: before a lone space between two other characters.

        A text with runs of white space is one unit, and so is a special token.
        """
        if any(s in text for s in self.special):
            return [unit for piece in self.special_split.split(text) for unit in ([piece] if piece in self.special else self.units(piece))]
        if self.space_run.search(text):
            return [NO_SPACE + text]
        parts = text.split(" ")
        parts[0] = NO_SPACE + parts[0]
        return parts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one flat array, and the number of tokens of each text.

        The string of a special token becomes that token, as in the ``tokenizers`` library.
        """
        units = [self.units(text) for text in texts]
        known = {u: i for i, u in enumerate(dict.fromkeys(chain.from_iterable(units)))}
        found = []
        for unit in known:
            if unit in self.special:
                found.append([unit])
            else:
                unit = unit[1:] if unit[:1] == NO_SPACE else " " + unit
                found.append((self.ascii_words if unit.isascii() else self.words).findall(unit))
        seen = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(found)))}
        tokens, starts, lengths = self.encode_words([w.encode() for w in seen])
        for s, i in self.special.items():
            if s in known:
                starts[seen[s]], lengths[seen[s]] = len(tokens), 1
                tokens = np.append(tokens, np.int32(i))
        tokens, lengths = gather(tokens, starts, lengths, seen, found)
        return gather(tokens, np.cumsum(lengths) - lengths, lengths, known, units)

    def decode(self, tokens: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        starts = self.token_starts
        return self.token_bytes[ranges(starts[tokens], starts[tokens + 1] - starts[tokens])].tobytes()


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a vocabulary on the driver; by default the 50k file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return Vocabulary.parse(f.read())


def encoder(spark: SparkSession, vocabulary: Vocabulary):
    """A column function from text to ``array<int>`` tokens."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = []
            for start, end in spans_of(byte_sizes(batch), CHUNK_CHARS):
                tokens, counts = shared.value.encode([t or "" for t in batch[start:end].to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                done.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens, pa.int32())))
            yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(spark: SparkSession, vocabulary: Vocabulary):
    """A column function from ``array<int>`` tokens to text; bytes that are no UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [None if x is None else shared.value.decode(x.values.to_numpy()).decode("utf-8", "replace") for x in (s if s.is_valid else None for s in batch)],
                pa.string(),
            )

    return decode


def encode_column(df: DataFrame, text: Column, into: str, vocabulary: Vocabulary) -> DataFrame:
    """Add the tokens of ``text`` as column ``into``."""
    return df.withColumn(into, encoder(df.sparkSession, vocabulary)(text))


def decode_column(df: DataFrame, tokens: Column, into: str, vocabulary: Vocabulary) -> DataFrame:
    """Add the text of ``tokens`` as column ``into``."""
    return df.withColumn(into, decoder(df.sparkSession, vocabulary)(tokens))


def token_digest(spark: SparkSession, sf_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of both results."""
    return document_digest(read_table(spark, sf_dir, "documents"), load_vocabulary(vocabulary_path))


def document_digest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row with a ``doc_id`` and ``text``."""
    encoded = encode_column(docs.select("doc_id", "text"), F.col("text"), "tokens", vocabulary)
    decoded = decode_column(encoded.select("doc_id", "tokens"), F.col("tokens"), "decoded", vocabulary)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
