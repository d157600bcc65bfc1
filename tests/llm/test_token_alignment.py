"""Token alignment against a plain version with the tokenizers' own libraries. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import token_alignment as alignment
from cohortlens.llm.bpe import VOCABULARY_FILE, byte_symbols

chosen = random.Random(4)
TEXTS = [
    None, "", " ", "  ", "a", "a ", " a", "two  spaces", "x ▁y", "x▁ y", "▁", "<|endoftext|> hello <s> <0x41>", "a\0b c", "a\x1c b", "é ﬁ ½ ①", "\n\n a \n b\r\n\tc", "日本語 テキスト" * 20, "🙂🙂 👩‍👩‍👧 x",
    "a" * 5000, "a" * 70_000 + " b" * 40_000, "word " * 30_000 + "▁", " ".join(chosen.choice(["river", "stone.", "\nx", "ß"]) for _ in range(40_000)) + "  end",
    *("".join(chosen.choice(" \n\tabé's.1 ") for _ in range(60)) for _ in range(200)), "a", "river stone",
]


def expected(rows):
    """Rows as ``score_links`` returns them, from whole texts and single tokens."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    first.encode_special_tokens = True
    second, symbols = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_FILE)), byte_symbols()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(parts):
        return {int(stop): i + 1 for i, stop in enumerate(np.cumsum([len(p) for p in parts]))}

    found, held = [], Counter()
    for doc_id, text in rows:
        a, b, groups = [], [], []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            parts = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a], [piece_bytes(i) for i in b]
            if any(b"".join(p) != (" " + text).encode() for p in parts):
                a, b = [], []
            else:
                stops, i, j = [ends(p) for p in parts], 0, 0
                for stop in sorted(stops[0].keys() & stops[1].keys()):
                    groups.append((a[i : stops[0][stop]], b[j : stops[1][stop]]))
                    i, j = stops[0][stop], stops[1][stop]
        links = Counter()
        for x, y in groups:
            ys = Counter(y)
            for m, times in Counter(x).items():
                links.update({(m, n): times * others for n, others in ys.items()})
        held.update(links.keys())
        found.append((doc_id, a, b, groups, links))
    most = Counter()
    for (m, _), n in held.items():
        most[m] = max(most[m], n)
    written = lambda groups: ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
    return sorted(
        (
            doc_id, len(a), len(b), len(groups), links.total(), sum(n for pair, n in links.items() if held[pair] == most[pair[0]]),
            sum(n * held[pair] for pair, n in links.items()), hashlib.sha256(written(groups).encode()).hexdigest() if a else "",
        )
        for doc_id, a, b, groups, links in found
    )


@pytest.mark.parametrize("share", [alignment.COMMON_SHARE, 0.01, 2], ids=["all common", "some common", "none common"])
def test_alignment_equals_the_plain_version(spark, monkeypatch, share):
    monkeypatch.setattr(alignment, "COMMON_SHARE", share)
    rows = list(enumerate(TEXTS)) + [(4, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("a", F.lit("clashes")).repartition(3)
    assert sorted(tuple(r) for r in alignment.score_links(alignment.align_documents(docs, alignment.load_pair())).collect()) == expected(rows)


def test_fragments_compose_in_any_bracketing():
    parts = [alignment.Fragment(*(np.array(x, np.int64) for x in p)) for p in [([1, 2], [3], [1], [0]), ([4], [], [], []), ([5], [6, 7], [1], [1]), ([], [8], [], [])]]
    join = alignment.Fragment.compose
    for other in (join([join(parts[:2]), join(parts[2:])]), join([parts[0], join([join(parts[1:3]), parts[3]])])):
        whole = join(parts)
        assert all((getattr(whole, c) == getattr(other, c)).all() for c in ("a", "b", "a_ends", "b_ends"))


def test_no_documents_and_stored_ones(spark, sf0001):
    assert alignment.score_links(alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), alignment.load_pair())).count() == 0
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in alignment.alignment_report(spark, sf0001).collect()) == expected(rows)
