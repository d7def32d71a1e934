"""Aligned tokens of two tokenizers, against whole texts encoded by the libraries.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripwright.llm import token_pairs

LEFT, RIGHT = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [
    None, "", " ", "  ", "a", "a ", " a", "  two  spaces ", "tab\tand\nline\n\n", "a\n \n b \n", "don't stop, it's ２０２５.", "▁ marked", "a▁b", "\x00\x1c odd", "\x1c \x1c x",
    "中文 и русский 😀", "x" * 3000, "ab " * 3000, "<|endoftext|> </s> <s>", "  nb sp 　 x", "é é ﬁ",
]


def brute_force(texts: list[str | None]) -> list[tuple]:
    """All columns but the id, from whole texts."""
    left = Tokenizer.from_file(LEFT)
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=RIGHT)
    char = token_pairs.byte_of_char()
    made, counts = [], Counter()
    for text in texts:
        a, b = left.encode(" " + (text or ""), add_special_tokens=False).ids, right.encode(text or "")
        sides = [[bytes(char[c] for c in left.id_to_token(i)) for i in a], [bytes([int(p[1:-1], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(right.id_to_piece, b))]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in sides):
            made.append(([], [], [], ""))
            continue
        ends = [{end: k for k, end in enumerate(accumulate(map(len, s)))} for s in sides]
        common = sorted(ends[0].keys() & ends[1].keys())
        links = [(a[ends[0][e]], b[ends[1][e]]) for e in common]
        groups, i, j = [], 0, 0
        for e in common:
            groups.append(",".join(map(str, a[i : ends[0][e] + 1])) + "|" + ",".join(map(str, b[j : ends[1][e] + 1])))
            i, j = ends[0][e] + 1, ends[1][e] + 1
        counts.update(links)
        made.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(len(a), len(b), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest) for a, b, links, digest in made]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    parts = [" ", "  ", " the", "thing", "\n", "é", "中", "😀", "▁", "\x00", "12", ".", "ll", " he", "的", "\t", " "]
    return ODD + ["".join(rng.choices(parts, weights=[4, 1, 9, 9, 1, 2, 1, 1, 0.1, 0.1, 3, 3, 3, 9, 1, 0.5, 0.5], k=rng.randrange(60))) for _ in range(1500)] + ["a copy, repeated."] * 500


@pytest.mark.parametrize("chunk_chars", [token_pairs.CHUNK_CHARS, 300])
def test_alignment_equals_brute_force(spark, texts, chunk_chars, monkeypatch):
    monkeypatch.setattr(token_pairs, "CHUNK_CHARS", chunk_chars)
    docs = spark.createDataFrame([(k, t, "old", 1) for k, t in enumerate(texts)], "doc_id bigint, text string, run string, n_best int").repartition(3)
    out = sorted(map(tuple, token_pairs.align_documents(docs, LEFT, RIGHT, classes=5).collect()))
    assert out == [(k, *row) for k, row in enumerate(brute_force(texts))]


def test_runs_are_merged_in_parts(texts):
    own = token_pairs.Aligner(LEFT, RIGHT)
    links = [pairs for *_, pairs in own.align([t or "" for t in texts])]
    whole_counts, counts = {}, {}
    whole = dict(token_pairs.make_runs(links, own.n_left, own.n_right, 3, whole_counts))
    runs = [(k, chunk, run, None) for chunk in range(0, len(links), 20) for k, run in token_pairs.make_runs(links[chunk : chunk + 20], own.n_left, own.n_right, 3, counts)]
    for k in whole:
        assert sum(run[0] == k for run in runs) > 2 * token_pairs.MERGED_TOGETHER
        packed, same = (token_pairs.pack_counts(*c[k].total()) for c in (counts, whole_counts))
        assert packed == same
        rows = [run for run in runs if run[0] == k]
        rows.insert(len(rows) // 2, (k, 0, None, packed))
        parts = [(chunk + d, s, b) for chunk, docs, sums, best in token_pairs.shares(iter(rows), own.n_left) for d, s, b in zip(docs, sums, best)]
        (_, docs, sums, best), = token_pairs.shares(iter([(k, 0, whole[k], None), (k, 0, None, packed)]), own.n_left)
        assert parts == list(zip(docs, sums, best))


def test_classes_are_split_among_tasks(spark, texts, monkeypatch):
    monkeypatch.setattr(token_pairs, "MERGED_TASKS", 3)  # 11 tasks are merged in three steps
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(11)
    out = sorted(map(tuple, token_pairs.align_documents(docs, LEFT, RIGHT, classes=2).collect()))
    assert out == [(k, *row) for k, row in enumerate(brute_force(texts))]


def test_no_texts_have_no_tokens(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id bigint, text string")
    assert {tuple(r)[1:] for r in token_pairs.align_documents(docs, LEFT, RIGHT).collect()} == {(0, 0, 0, 0, 0, "")}
    assert token_pairs.align_documents(docs.limit(0), LEFT, RIGHT).count() == 0
