import os
import random

import pytest
import tiktoken

from agora.llm import byte_pairs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'s", "'re", "'", " ", "  ", "\n", "　", " ", "a", "the", "tion", "é", "中文", "😀", "1", "23", "!!", "<|endoftext|>", "I'm", "ß",
          "aaa", "ababab", "\x00", "\\", '"', "und", "xq", "\r\n\t"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def codec(spark):
    return byte_pairs.Codec(spark, RANKS)


def test_matches_the_library_and_returns_the_text(spark, codec, library):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(14))) for _ in range(1500)]
    texts += [None, "", "x" * 20_000, "word " * 20_000, "".join(rng.choice("abcdefgh") for _ in range(300)), texts[0]]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for frequent in (0, 300_000):
        got = codec.decode(codec.encode(docs, frequent=frequent)).collect()
        assert len(got) == len(texts)
        for row in got:
            text = texts[row.doc_id] or ""
            assert row.ids == library.encode_ordinary(text), text[:80]
            assert bytes(row.data) == text.encode()


def test_unknown_ids_and_empty_tables(spark, codec):
    ids = spark.createDataFrame([([0, 60_000],), ([],), (None,)], "ids array<int>")
    assert [r.data for r in codec.decode(ids).collect()] == [None, b"", None]
    assert codec.encode(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_rare_words_with_several_merges_a_step_match_the_library(spark, codec, library):
    rng = random.Random(2)
    parts = ["en", "th", "elle", "tion", "oure", "é", "ing", "pa", "sh", "aa", "a", "ß", "中", "1", "9"]
    words = [" " + "".join(rng.choice(parts) for _ in range(rng.randrange(1, 9))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    got = codec.encode(docs, frequent=0).collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode_ordinary(w) for i, w in enumerate(words)}
