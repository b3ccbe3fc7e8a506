"""Byte-pair encoding, against the library that the rank files are made for."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from fundlens.llm import jobs
from fundlens.llm.byte_pairs import STRETCH, BytePairs, decode_tokens, encode_texts
from fundlens.llm.chat import PATTERN
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), "rb") as file:
        return file.read()


def encoding(coder):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def test_halves_join_to_the_direct_encoding(ranks):
    coder, pick = BytePairs.from_rank_file(ranks), random.Random(3)
    for alphabet in ("a", "ab", "aA", "etaoinshr", "=-", "́é", "0123456789", "漢字かな"):
        for size in (1, 2, 3, 7, 8, 9, 33, 100, 1000):
            data = "".join(pick.choice(alphabet) for _ in range(size)).encode()
            assert coder.encode_bytes(data) == coder.merged(data)
            cut = pick.randrange(1, len(data)) if len(data) > 1 else 0
            if cut:
                assert coder.join(coder.merged(data[:cut]), coder.merged(data[cut:])) == coder.merged(data)


# texts made up to meet every branch of the split pattern
TEXTS = [
    None, "", " ", "\n\n  x", "it's  we'll 'S '", "a b \x1c\x1d c", "tab\t\tend  ", "x" * 70_000, " " * 70_000 + "y", "12 345,6789.0",
    "<|endoftext|> é\U0001f600‍ 漢字", ("word  two\n" * 20_000), "'" * 5000, "ab" * (STRETCH // 2) + " c",
]


def test_texts_encode_like_the_library_and_read_back(spark, ranks):
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    got = decode_tokens(encode_texts(rows, ranks), ranks).collect()
    whole = encoding(BytePairs.from_rank_file(ranks))
    assert len(got) == len(TEXTS)
    for r in got:
        text = TEXTS[r["doc_id"]] or ""
        assert r["tokens"] == whole.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    assert encode_texts(rows.limit(0), ranks).count() == 0


def test_unknown_ids_and_null_tokens_decode_to_nothing(spark, ranks):
    coder = BytePairs.from_rank_file(ranks)
    assert coder.decode(np.array([coder.ranks[b"a"], 10**6])) == b"a"
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id long, tokens array<int>")
    assert [bytes(r["decoded"]) for r in decode_tokens(rows, ranks).collect()] == [b"", b""]


def test_document_digests(spark):
    root = str(data_dir() / "odd")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        whole = encoding(BytePairs.from_rank_file(file.read()))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for r in spark.read.parquet(f"{root}/documents.parquet").collect():
        ids = whole.encode_ordinary(r["text"] or "")
        want.append((r["doc_id"], len(ids), digest(" ".join(map(str, ids)).encode()), digest((r["text"] or "").encode())))
    assert sorted(tuple(r) for r in jobs.tokenized_documents(spark, root).collect()) == sorted(want)
