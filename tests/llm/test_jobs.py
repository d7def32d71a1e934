"""The corpus jobs and the pipeline over a folder of small tables made up for the tests, value by value."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from tripwright.llm import jobs, quality_rules

WORDS = "the of and harbour winter lantern bridge quietly seven stone river märz ferry rope tide sail north keel lighthouse gull".split(" ")


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", ",", "ing", "ed", "ly", str(rng.randrange(90))]) for _ in range(n))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(21)
    found: dict[int, str | None] = {k: prose(rng, 150) for k in range(100)}
    found |= {100 + k: found[k] for k in range(5)}  # copies
    found |= {110: None, 111: "", 112: " \n", 113: "short", 114: "word " * 200}  # rejected by rule
    found |= {120 + k: " ".join(f"zxq{rng.randrange(60)} click" for _ in range(80)) for k in range(40)}  # poor by label
    return found | {200: prose(rng, 60) + " " + " ".join(f"question{k}" for k in range(14)) + " " + prose(rng, 60)}  # holds a benchmark item


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = f"file://{tmp_path_factory.mktemp('tables')}"
    tables = {
        "documents": ([(k, t, "en", "web", len(t or ""), "old", 1) for k, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, `row` int"),
        "labels": ([(k, int(not 110 <= k < 200), 0) for k in texts], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(7, " ".join(f"question{k}" for k in range(12))), (10, "question1 question2 question3"), (8, None)], "item_id bigint, text string"),
        "pages": ([(1, "http://A.example.org/es/1?x", "<p>a"), (2, None, None)], "page_id bigint, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{path}/empty/{name}.parquet")
    return path


def rows_of(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_pieces_and_token_files(spark, folder, texts):
    pieces = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    want = {k: pieces.encode(t or "", add_eos=True) for k, t in texts.items()}
    assert rows_of(jobs.document_pieces(spark, folder)) == {k: (len(i), sha(" ".join(map(str, i))), sha(pieces.decode(i))) for k, i in want.items()}
    words, start, written = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json")), 0, {}
    for k in sorted(texts):
        ids = words.encode(texts[k] or "", add_special_tokens=False).ids + [2]
        written[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_of(jobs.document_token_files(spark, folder)) == written


def test_aligned_tokens(spark, folder, texts):
    found = rows_of(jobs.document_token_pairs(spark, folder))
    pieces = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    left = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    for k, t in texts.items():
        n_a, n_b, n_groups, n_links, n_best, count_sum, digest = found[k]
        assert (n_a, n_b) == ((len(left.encode(" " + t).ids), len(pieces.encode(t))) if t else (0, 0))
        assert n_groups == n_links >= n_best and count_sum >= n_links and (digest == "") == (not t)


def test_leaks_copies_shards_and_measures(spark, folder, texts):
    leaks = rows_of(jobs.benchmark_contamination(spark, folder))
    assert leaks[200][1:] == (12, 2, sha("10,7"), True)
    assert {r[1:] for k, r in leaks.items() if k != 200} == {(0, 0, sha(""), False)} and leaks[113][0] == 1
    copies = rows_of(jobs.near_duplicate_documents(spark, folder))
    assert all(copies[100 + k] == copies[k] and copies[k][1] <= k for k in range(5))
    assert copies[110] == copies[112] == ("0" * 16, 110)
    shards = rows_of(jobs.document_shards(spark, folder))
    for k, (size, crc, law, shard, _, grown) in shards.items():
        data = (texts[k] or "").encode()
        assert (size, crc, law) == (len(data) + 8, zlib.crc32(data), "key") and grown in (shard, 24)
    measured = rows_of(jobs.document_quality_rules(spark, folder))
    for k, (n_words, *others, repeated, failed, kept) in measured.items():
        assert (n_words, *others, repeated) == quality_rules.measure((texts[k] or "").encode())
        assert failed == (n_words < 50 or 100 * repeated > 50 * n_words) and not (failed and kept)
    assert all(measured[k][5] for k in range(110, 115)) and all(measured[k][6] for k in range(100))


def test_addresses_and_scores(spark, folder, texts):
    assert rows_of(jobs.url_verdicts(spark, folder)) == {1: ("a.example.org", "/es/1", "example.org/es/", "block", None), 2: ("", "", None, "allow", None)}
    scores = rows_of(jobs.document_quality_scores(spark, folder))
    for k, (held_out, score, predicted) in scores.items():
        assert held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and predicted == (score >= 0.3)
    assert all(scores[k][2] == 1 for k in range(100)) and all(scores[k][2] == 0 for k in range(120, 160))


def test_pipeline_keeps_clean_documents_once(spark, folder, texts):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_rules", "quality_classifier", "near_copies", "benchmark_leaks", "encode"]
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "row"]
    found = {r["doc_id"]: r for r in out.collect()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sorted(k % 100 for k in found) == list(range(100)) and set(found) <= set(range(105))
    assert all(r["text"] == texts[k] and list(r["ids"]) == pieces.encode(r["text"], add_eos=True) for k, r in found.items())
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


@pytest.mark.parametrize("job", [
    jobs.document_pieces, jobs.document_token_files, jobs.document_token_pairs, jobs.benchmark_contamination, jobs.near_duplicate_documents,
    jobs.document_shards, jobs.document_quality_rules, jobs.url_verdicts, jobs.document_quality_scores, jobs.page_texts,
])
def test_empty_tables_give_no_rows(spark, folder, job):
    assert job(spark, f"{folder}/empty").count() == 0
