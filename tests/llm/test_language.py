import random

import pytest

from agora.llm import language

# Common words from which the tests make up texts.
WORDS = {
    "en": "the of and to in is that it was for with as his they this have from one had word but not what all were when your said there",
    "de": "der die und den von das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird über",
    "fr": "le la les des et en un une du dans qui que est pour pas sur plus par avec ce il sont mais comme nous vous être cette même",
    "ru": "и в не на что он как это по но они все так его за был только уже для вот от меня еще нет сказал когда даже ничего",
}


def prose(lang, n, rng):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(lang, prose(lang, rng.randrange(20, 80), rng)) for lang in WORDS for _ in range(60)]
    rows += [(None, prose("fr", 30, rng)), ("en", None), ("en", "")]
    return language.train(spark, spark.createDataFrame(rows, "lang string, text string"))


def test_unseen_texts_are_recognised(spark, model):
    rng = random.Random(2)
    rows = [(i, lang, prose(lang, rng.randrange(4, 60), rng)) for i, lang in enumerate(list(WORDS) * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict(spark, docs, model).collect()}
    right = sum(got[i] == lang for i, lang, _ in rows)
    assert right / len(rows) > 0.97


def test_filter_returns_all_languages_of_an_ngram(model):
    shares = model.shares([b"the and with", "nicht über".encode(), "сказал".encode()])
    order = {lang: i for i, lang in enumerate(model.languages)}
    assert shares[0].argmax() == order["en"] and shares[1].argmax() == order["de"] and shares[2].argmax() == order["ru"]


def test_corrected_shares_of_noise_are_near_zero():
    import numpy as np

    rng = np.random.default_rng(0)
    model = language.LanguageModel.build({"x": rng.integers(0, 2**40, 3000, dtype=np.uint64)}, slot_bits=12)
    assert model.false_rate[0] > 0.2
    noise = bytes(rng.integers(97, 123, 50_000, dtype=np.uint8))
    assert model.shares([noise])[0, 0] < 0.02


def test_odd_texts(spark, model):
    rows = [(1, None, 0.5), (2, "", 0.5), (3, " 123 !? \n", 0.5), (4, "…—", 0.5), (None, "the and of", 0.5), (6, "é", 0.5),
            (7, "the of and to in is that " * 20_000, 0.5), (8, "中文", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score double")
    got = {r.doc_id: r for r in language.predict(spark, docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und"] * 4
    assert got[1].score == 0
    assert got[None].lang_pred == got[7].lang_pred == "en"
    assert got[6].lang_pred in WORDS and got[8].lang_pred in WORDS
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.predict(spark, docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id int, lang string, text string")
    model = language.train(spark, docs)
    assert [tuple(r) for r in language.predict(spark, docs, model).collect()] == [(1, "und", 0.0)]


def test_one_labelled_text_teaches_a_language(spark):
    # Invented texts; copies of the only Spanish one don't make it count more.
    rows = [(f"the plan joins table number {i} with the others", "en") for i in range(40)] + [("el plan une las tablas con las otras", "es")] * 30
    model = language.train(spark, spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(1, "las tablas del plan"), (2, "the other table")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(spark, docs, model).collect()}
    assert found[1][0] == "es" and found[2][0] == "en" and min(score for _, score in found.values()) >= 0.2
