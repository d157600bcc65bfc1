"""Align the tokens of two tokenizers over the same text, and count which tokens stand for each other.

A byte offset where tokens of both end closes a group. A byte range of a text is a
``Fragment``: tokens of a group that began earlier, whole groups, and tokens of a
group still open. Fragments in a row compose to the fragment of the joined range,
in any bracketing, so very long texts are tokenized and aligned in pieces by many
tasks and put together over a tree.

No token of either tokenizer goes on beyond a single space between two other
characters, so texts are taken apart there, and each task tokenizes and aligns a
distinct word once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import byte_sizes, materialize, ranges, read_table, spans_of

RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for a space in the second tokenizer's pieces.
SPACE_SIGN = "▁"
CHUNK_BYTES = 1_000_000
#: Longer texts are cut into pieces of about this size, and their tokens into fragments of byte ranges.
PIECE_BYTES, RANGE_BYTES = 1 << 16, 1 << 14
FAN_IN = 16
#: Groups with more token pairs are first reduced to their distinct tokens.
SMALL_GROUP = 64
#: Pairs with at least this share of all are broadcast, so there are at most a million.
COMMON_SHARE = 1e-6
LINKED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, links array<long>"

#: A task forgets its aligned words when it has more than these.
MOST_WORDS = 300_000
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


@dataclass
class Fragment:
    """Tokens of both tokenizers that end in one byte range, and how many of each do up to every shared end.

    Tokens before the first shared end belong to a group that may have begun before the range, those after the
    last one to a group that may go on behind it.
    """

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    @classmethod
    def compose(cls, parts: list[Fragment]) -> Fragment:
        """The fragment of adjoining ranges; ``compose`` is associative."""
        before = [np.cumsum([0, *(len(side) for side in sides)]) for sides in ([p.a for p in parts], [p.b for p in parts])]
        return cls(
            np.concatenate([p.a for p in parts]), np.concatenate([p.b for p in parts]),
            np.concatenate([p.a_ends + n for p, n in zip(parts, before[0], strict=False)]), np.concatenate([p.b_ends + n for p, n in zip(parts, before[1], strict=False)]),
        )


@dataclass
class TokenizerPair:
    """The paths of a byte-level BPE rank file and a SentencePiece model; loaded where it is first used."""

    rank_path: str
    piece_path: str

    def __getstate__(self) -> dict:
        return {"rank_path": self.rank_path, "piece_path": self.piece_path, "files": self.files}

    @cached_property
    def files(self) -> tuple[bytes, bytes]:
        """Both files, read on the driver and sent to the tasks."""
        found = []
        for path in (self.rank_path, self.piece_path):
            with open(path, "rb") as f:
                found.append(f.read())
        return found[0], found[1]

    @cached_property
    def first(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.files[0].splitlines())}
        return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def second(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        """What each token of either tokenizer stands for."""
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        first = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        return first, [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE_SIGN, " ").encode() for i, p in enumerate(pieces)]

    @cached_property
    def token_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        first, second = (np.fromiter(map(len, table), np.int64, len(table)) for table in self.token_bytes)
        return first, second

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' tokens of a text with a space before it, or None if their bytes aren't the same as its own."""
        a, b = self.first.encode_ordinary(" " + text), self.second.encode(text, num_threads=1)
        data = (" " + text).encode()
        if any(b"".join(map(table.__getitem__, ids)) != data for table, ids in zip(self.token_bytes, (a, b), strict=True)):
            return None
        return np.array(a, np.int32), np.array(b, np.int32)

    def align(self, words: list[str]) -> tuple[Fragment, np.ndarray, np.ndarray]:
        """The fragment of all words with a space before each, the number of its shared ends up to the end of each word, and which words have tokens."""
        parts, good = [], np.ones(len(words), bool)
        for start in range(0, len(words), 2000):
            some = words[start : start + 2000]
            # White space or its sign at the edge of a word could join the next one's space.
            known = None if any(SPACE_SIGN in w or w != w.strip() for w in some) else self.tokens(" ".join(some))
            if known is None:
                each = [self.tokens(w) for w in some]
                good[start : start + 2000] = [x is not None for x in each]
                parts += [(*x, w) for x, w in zip(each, some, strict=True) if x]
            else:
                parts.append((*known, " ".join(some)))
        a, b = (np.concatenate([np.zeros(0, np.int32), *(p[i] for p in parts)]) for i in (0, 1))
        a_stops, b_stops = (np.cumsum(sizes[ids]) for sizes, ids in zip(self.token_sizes, (a, b), strict=True))
        shared = np.intersect1d(a_stops, b_stops, assume_unique=True)
        fragment = Fragment(a, b, np.searchsorted(a_stops, shared) + 1, np.searchsorted(b_stops, shared) + 1)
        sizes = np.array([len(w.encode()) + 1 for w in words], np.int64) * good
        return fragment, np.searchsorted(shared, np.cumsum(sizes), "right"), good


@lru_cache
def written_tokens(size: int) -> list[str]:
    """The tokens below ``size`` with a comma behind them, then with a bar, then with a semicolon."""
    return [f"{i}{sign}" for sign in ",|;" for i in range(size)]


def written_groups(found: Fragment, ends: np.ndarray) -> list[str]:
    """The groups up to each of ``ends``, from the one before, written as ``a1,a2|b1;a3|b2,b3``."""
    a_sizes, b_sizes = np.diff(found.a_ends, prepend=0), np.diff(found.b_ends, prepend=0)
    ids, signs = np.empty(len(found.a) + len(found.b), np.int64), np.zeros(len(found.a) + len(found.b), np.int64)
    ids[np.arange(len(found.a)) + np.repeat(found.b_ends - b_sizes, a_sizes)] = found.a
    ids[np.arange(len(found.b)) + np.repeat(found.a_ends, b_sizes)] = found.b
    signs[found.a_ends + found.b_ends - b_sizes - 1], signs[found.a_ends + found.b_ends - 1] = 1, 2
    size = 1 << int(ids.max(initial=0)).bit_length()
    texts = list(map(written_tokens(size).__getitem__, (signs * size + ids).tolist()))
    stops = np.concatenate([[0], found.a_ends + found.b_ends])[np.concatenate([[0], ends])].tolist()
    return ["".join(texts[i:j])[:-1] for i, j in pairwise(stops)]


def digest(groups: str) -> str:
    """The SHA-256 of written groups; none have an empty one."""
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def words_of(texts: list[str | None]) -> tuple[list[list[str]], dict[str, None]]:
    """Cut each text at its lone spaces; null and empty texts have no words. Returns the distinct words too."""
    found = [t.split(" ") if t else [] for t in texts]
    distinct = dict.fromkeys(chain.from_iterable(found))
    odd = {w for w in distinct if not w or w != w.strip()}
    if odd:
        found = [words if odd.isdisjoint(words) else LONE_SPACE.split(t) for t, words in zip(texts, found, strict=True)]
        distinct = dict.fromkeys(chain.from_iterable(found))
    return found, distinct


class WordTable:
    """The words that a task has aligned so far: their joined fragments, and where each word's groups lie."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.clear()

    def clear(self) -> None:
        none = np.zeros(0, np.int64)
        self.index: dict[str, int] = {}
        self.written: list[str] = []
        self.whole, self.ends, self.good = Fragment(none.astype(np.int32), none.astype(np.int32), none, none), none, none.astype(bool)

    def learn(self, words: list[str]) -> None:
        """Align words that aren't known yet."""
        found, ends, good = self.pair.align(words)
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))
        self.written += written_groups(found, ends)
        self.ends = np.concatenate([self.ends, ends + len(self.whole.a_ends)])
        self.good = np.concatenate([self.good, good])
        self.whole = Fragment.compose([self.whole, found])

    def align(self, texts: list[str | None]) -> tuple[Fragment, np.ndarray, list[str]]:
        """The joined fragments of all texts, the number of its shared ends up to the end of each text, and each text's groups as text.

        A text that is null, empty or not kept by a tokenizer has no tokens.
        """
        if len(self.index) > MOST_WORDS:
            self.clear()
        found, distinct = words_of(texts)
        self.learn([w for w in distinct if w not in self.index])
        used = np.fromiter(map(self.index.__getitem__, chain.from_iterable(found)), np.int64)
        texts_of = np.repeat(np.arange(len(found)), np.fromiter(map(len, found), np.int64, len(found)))
        if not self.good[used].all():
            keep = ~np.isin(texts_of, texts_of[~self.good[used]])
            used, texts_of = used[keep], texts_of[keep]
        counts = np.diff(self.ends, prepend=0)
        groups = ranges((self.ends - counts)[used], counts[used])
        sides = []
        for tokens, stops in ((self.whole.a, self.whole.a_ends), (self.whole.b, self.whole.b_ends)):
            sizes = np.diff(stops, prepend=0)
            each = sizes[groups]
            sides.append((tokens[ranges((stops - sizes)[groups], each)], np.cumsum(each)))
        per_text = np.bincount(texts_of, counts[used], len(found)).astype(np.int64)
        words, stops = list(map(self.written.__getitem__, used.tolist())), np.searchsorted(texts_of, np.arange(len(found) + 1)).tolist()
        written = [";".join(words[i:j]) for i, j in pairwise(stops)]
        return Fragment(sides[0][0], sides[1][0], sides[0][1], sides[1][1]), np.cumsum(per_text), written


def links_of(found: Fragment, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct linked token pairs of each text: the text's place, the pair as one number, and its links.

    A pair is linked once for each of its tokens' occurrences that share a group. ``ends`` has the number of groups up to each text's end.
    """
    a, b = found.a.astype(np.int64), found.b.astype(np.int64)
    a_sizes, b_sizes = np.diff(found.a_ends, prepend=0), np.diff(found.b_ends, prepend=0)
    a_starts, b_starts = found.a_ends - a_sizes, found.b_ends - b_sizes
    texts = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    small = a_sizes * b_sizes <= SMALL_GROUP
    repeats = np.repeat(b_sizes[small], a_sizes[small])
    others = ranges(np.repeat(b_starts[small], a_sizes[small]), repeats)
    parts = [((np.repeat(a[ranges(a_starts[small], a_sizes[small])], repeats) << 32) | b[others], np.repeat(texts[small], (a_sizes * b_sizes)[small]), np.ones(len(others), np.int64))]
    for i in np.flatnonzero(~small).tolist():
        (first, m), (second, n) = (np.unique(ids[start : start + size], return_counts=True) for ids, start, size in ((a, a_starts[i], a_sizes[i]), (b, b_starts[i], b_sizes[i])))
        pairs = ((first << 32)[:, None] | second).ravel()
        parts.append((pairs, np.full(len(pairs), texts[i]), (m[:, None] * n).ravel()))
    pairs, places, links = (np.concatenate(c) for c in zip(*parts, strict=True))
    distinct, of = np.unique(pairs, return_inverse=True)
    held, at = np.unique(places * len(distinct) + of, return_inverse=True)
    return held // max(len(distinct), 1), distinct[held % max(len(distinct), 1)], np.bincount(at, links, len(held)).astype(np.int64)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """A list column from flat values and the end of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, pa.int64()))


def linked_rows(doc_ids: pa.Array, found: Fragment, ends: np.ndarray, written: list[str]) -> pa.RecordBatch:
    """Rows of ``LINKED_SCHEMA`` for texts whose groups end at ``ends``."""
    places, pairs, links = links_of(found, ends)
    stops = np.searchsorted(places, np.arange(len(ends)), "right")
    counts = [np.diff(np.concatenate([[0], n])[ends], prepend=0) for n in (found.a_ends, found.b_ends)]
    columns = [doc_ids, *map(pa.array, counts), pa.array(np.diff(ends, prepend=0)), pa.array(map(digest, written), pa.string()), lists(pairs, stops), lists(links, stops)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "links"])


def align_long(texts: DataFrame, pair) -> DataFrame:
    """Align ``doc_id, text`` rows whose texts are too long for one task's share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, doc_id, text in (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True)):
            at, start = 0, 0
            while at < len(text):
                space = LONE_SPACE.search(text, at + PIECE_BYTES)
                piece = text[at : space.start()] if space else text[at:]
                yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "start": start, "text": piece}])
                start += len(piece.encode()) + 1
                at = space.end() if space else len(text)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(pair.value)
        for row, doc_id, start, text in (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("row", "doc_id", "start", "text")), strict=True)):
            found, ends, _ = table.align([text])
            stops = [start + np.cumsum(sizes[ids]) for sizes, ids in zip(pair.value.token_sizes, (found.a, found.b), strict=True)]
            size = len(text.encode()) + 1
            bounds = np.unique([start, *range(start - start % RANGE_BYTES + RANGE_BYTES, start + size, RANGE_BYTES), start + size])
            a, b = (np.searchsorted(s, bounds, "right") for s in stops)
            closed = np.searchsorted(stops[0][found.a_ends - 1], bounds, "right")
            for i in range(len(bounds) - 1):
                groups = slice(closed[i], closed[i + 1])
                values = [found.a[a[i] : a[i + 1]], found.b[b[i] : b[i + 1]], found.a_ends[groups] - a[i], found.b_ends[groups] - b[i]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row]), pa.array([doc_id], pa.int64()), pa.array([int(bounds[i])]), pa.array([bool(len(ends) and ends[-1])]), *(lists(v, np.array([len(v)])) for v in values)],
                    ["row", "doc_id", "start", "good", "a", "b", "a_ends", "b_ends"],
                )

    def composed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("start").combine_chunks()
        parts = [Fragment(*(np.array(v, np.int64) for v in values)) for values in zip(*(rows[c].to_pylist() for c in ("a", "b", "a_ends", "b_ends")), strict=True)]
        whole = Fragment.compose(parts)
        values = [whole.a, whole.b, whole.a_ends, whole.b_ends]
        good = all(rows["good"].to_pylist())
        return pa.Table.from_arrays([*(rows[c].slice(0, 1) for c in ("row", "doc_id", "start")), pa.array([good]), *(lists(v, np.array([len(v)])) for v in values)], rows.column_names)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            kept = row["good"][0].as_py()
            whole = Fragment(*(row[c].flatten().to_numpy().astype(np.int64) if kept else np.zeros(0, np.int64) for c in ("a", "b", "a_ends", "b_ends")))
            ends = np.array([len(whole.a_ends)])
            yield linked_rows(row["doc_id"], whole, ends, written_groups(whole, ends))

    # Written once, the pieces are dealt to tasks like any other rows.
    pieces = materialize(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, "row long, doc_id long, start long, text string"), "long-text-pieces")
    schema = "row long, doc_id long, start long, good boolean, a array<long>, b array<long>, a_ends array<long>, b_ends array<long>"
    found = materialize(pieces.mapInArrow(fragments, schema), "token-fragments")
    longest, width = found.agg(F.max("start")).first()[0] or 0, RANGE_BYTES
    while width <= longest or width == RANGE_BYTES:
        width *= FAN_IN
        found = found.groupBy("row", F.floor(F.col("start") / width)).applyInArrow(composed, schema)
    return found.mapInArrow(finished, LINKED_SCHEMA)


def align_documents(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Align both tokenizers' tokens of all rows of ``doc_id, text``, each text with a space before it.

    Returns ``doc_id, n_a, n_b, n_groups``: the numbers of tokens and groups; ``groups_sha256``: the SHA-256 of
    the groups written as ``a1,a2|b1;a3|b2,b3`` (empty without tokens); ``pairs``: the distinct pairs of linked
    tokens, the first one's id in the upper 32 bits; and ``links``, how often each pair is linked. A
    text that is null, empty, or whose tokens' bytes differ from its own has no tokens. Repeated rows are aligned
    alike; an empty table gives no rows. A document's tokens must fit into a task's memory, as its text must.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shared.value)
        for batch in batches:
            for start, end in spans_of(byte_sizes(batch["text"]), CHUNK_BYTES):
                part = batch.slice(start, end - start)
                yield linked_rows(part["doc_id"], *table.align(part["text"].to_pylist()))

    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.octet_length("text") > PIECE_BYTES, F.lit(False))
    return texts.where(~is_long).mapInArrow(aligned, LINKED_SCHEMA).union(align_long(texts.where(is_long), shared))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, docs, best``: how many rows have each token pair linked, and whether no other pair of its first token has more."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "pair-counts")
    first = F.shiftright("pair", 32).alias("first")
    most = counts.groupBy(first).agg(F.max("docs").alias("most"))
    return counts.withColumn("first", first).join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Judge each row of ``align_documents`` by how common its token pairs are in all rows.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: ``n_best`` counts the
    links to the most common partner of their first token, ties included; ``count_sum`` adds up, over all links, the rows that have their pair linked.

    Common pairs are looked up in a broadcast table of bounded size. The others are joined
    with their counts; as none of them is common, no key of that join is hot.
    """
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "linked-tokens")
    counts = materialize(link_counts(aligned), "pair-ranks")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    common = counts.where(F.col("docs") >= COMMON_SHARE * total).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "docs", "best")))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = shared.value
        for batch in batches:
            for start, end in spans_of(np.diff(batch["pairs"].offsets.to_numpy()).tolist(), CHUNK_BYTES // 2):
                part = batch.slice(start, end - start)
                pairs, links = part["pairs"].flatten().to_numpy(), part["links"].flatten().to_numpy()
                places = np.repeat(np.arange(part.num_rows), np.diff(part["pairs"].offsets.to_numpy()))
                distinct, of = np.unique(pairs, return_inverse=True)
                at = np.searchsorted(known, distinct).clip(max=max(len(known) - 1, 0))
                is_common = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
                values = [np.where(is_common, v[at], 0) if len(known) else np.zeros(len(distinct)) for v in (best, docs)]
                sums = [np.bincount(places, x, part.num_rows).astype(np.int64) for x in (links, *(v[of] * links for v in values))]
                rare = ~is_common[of]
                stops = np.searchsorted(places[rare], np.arange(part.num_rows), "right")
                yield pa.RecordBatch.from_arrays([part["row"], *map(pa.array, sums), lists(pairs[rare], stops), lists(links[rare], stops)], ["row", "n_links", "n_best", "count_sum", "rare", "links"])

    sums = materialize(aligned.select("row", "pairs", "links").mapInArrow(scored, "row long, n_links long, n_best long, count_sum long, rare array<long>, links array<long>"), "common-links")
    rare = sums.select("row", F.explode(F.arrays_zip("rare", "links")).alias("r")).select("row", F.col("r.rare").alias("pair"), "r.links").join(counts, "pair")
    rare = rare.select("row", F.lit(0).alias("n_links"), F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"), (F.col("links") * F.col("docs")).alias("count_sum"))
    totals = sums.select(rare.columns).union(rare).groupBy("row").agg(*(F.sum(c).alias(c) for c in rare.columns[1:]))
    return aligned.join(totals, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def load_pair(rank_path: str | None = None, piece_path: str | None = None) -> TokenizerPair:
    """Two public tokenizers; by default those in ``TOKENIZER_DIR``."""
    at = lambda path, name: path or os.path.join(os.environ["TOKENIZER_DIR"], name)
    return TokenizerPair(at(rank_path, RANK_FILE), at(piece_path, PIECE_FILE))


def alignment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every stored document."""
    return score_links(align_documents(read_table(spark, sf_dir, "documents"), load_pair()))
