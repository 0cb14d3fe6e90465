import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm import token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["'s", "'re", "'ll", "'l", "'", " ", "  ", "\n", "\t", "\r\n", "　", " ", "a", "the", "ing", "é", "中", "😀", "1", "23",
          "!!", "<|endoftext|>", "<|", "|>", "I'm", "É", "word", "\x1c", "x"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_every_prefix_matches_the_library(library):
    counter, rng = token_counts.PrefixCounter(VOCABULARY), random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(12)))
        got = np.cumsum(np.frombuffer(counter.steps(text), np.int8), dtype=int).tolist()
        assert got == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)], text


def test_stored_counts_answer_budget_questions(spark, library):
    texts = [None, "", "short", "The quick brown fox " * 300, "x" * 20_000, "y\n\n\n   z " * 50]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, steps string")
    counted = token_counts.prefix_counts(docs, VOCABULARY).select(
        "doc_id", "n_bytes", "n_tokens",
        token_counts.characters_within("steps", F.lit(20)).alias("cut"),
        token_counts.tokens_before("steps", F.lit(7)).alias("seven"),
    )

    def size(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for row in counted.collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens, row.seven) == (len(text.encode()), size(text), size(text[:7]))
        assert size(text[: row.cut]) <= 20
        assert all(size(text[:n]) > 20 for n in range(row.cut + 1, min(len(text), row.cut + 300) + 1))
    assert token_counts.prefix_counts(docs.limit(0), VOCABULARY).count() == 0


def test_long_runs_are_not_remembered(library):
    counter, runs = token_counts.PrefixCounter(VOCABULARY), ["中文" * 40, "x" * 64, "word"]
    for text in runs * 2:
        assert sum(np.frombuffer(counter.steps(text), np.int8).tolist()) == len(library.encode(text, add_special_tokens=False).ids)
    assert set(counter.runs) == set(runs[1:])
