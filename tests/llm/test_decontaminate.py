import random
import re
import unicodedata

from agora.llm import decontaminate


def shingles(text, size):
    found, inside = [], False
    for c in (text or "").casefold():
        alone = unicodedata.name(c, "").startswith(("CJK UNIFIED", "HIRAGANA", "KATAKANA", "THAI"))
        letter = unicodedata.category(c)[0] in "LNM"
        if letter and inside and not alone:
            found[-1] += c
        elif letter:
            found.append(c)
        inside = letter and not alone
    return found, {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def by_comparing_all(docs, items):
    out = set()
    for doc_id, text in docs:
        for item_id, item in items:
            size = min(5, len(shingles(item, 1)[0]))
            if size:
                wanted = shingles(item, size)[1]
                share = len(wanted & shingles(text, size)[1]) / len(wanted)
                if share >= 0.8:
                    out.add((doc_id, item_id, round(share, 9)))
    return out


def test_matches_comparing_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["Ärger", "été", "x1", "Straße", "ΣΟΦΟΣ", "हिन्दी", "“so”", "a—b", "東京タワー", "ภาษา", *(f"w{i}" for i in range(300))]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", ". "]) for _ in range(n))

    items = [(i, prose(rng.choice([2, 5, 6, 16, 40, 200]))) for i in range(40)]
    docs = []
    for i in range(150):
        parts = [prose(rng.choice([0, 3, 50, 3000]))]
        for _ in range(rng.randrange(3)):
            piece = re.split(r"(?<=\s)", rng.choice(items)[1])
            for _ in range(rng.randrange(3)):
                piece[rng.randrange(len(piece))] = "changed "
            parts += ["".join(piece).upper(), prose(5)]
        docs.append((i, " ".join(parts)))
    got = decontaminate.leaks(
        spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in got.collect()} == by_comparing_all(docs, items)
    assert got.count() > 50


def test_odd_rows_and_blocks(spark):
    items = [(1, "one two three four five six"), (2, None), (3, ""), (4, "?!"), (5, "short item"), (5, "short item")]
    docs = [(1, None, 7), (2, "", 7), (3, "ONE two, three four five six!", 7), (3, "one two three four five six", 7),
            (None, "a short item here", 7), (9, "one two three four five", 7), (10, "shorts item", 7)]
    docs = spark.createDataFrame(docs, "doc_id int, text string, item_id int")
    items = spark.createDataFrame(items, "item_id int, text string")
    expected = [("3", 1), ("3", 1), ("None", 5), ("None", 5)]
    for block in (16_000_000, 10):
        got = decontaminate.leaks(spark, docs, items, block_chars=block)
        assert sorted((str(r.doc_id), r.item_id) for r in got.collect()) == expected
    kept = decontaminate.drop_leaks(spark, docs, items)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "10", "2", "9", "None"]
    assert decontaminate.leaks(spark, docs.limit(0), items).count() == 0
    assert decontaminate.leaks(spark, docs, items.limit(0)).count() == 0


def test_letters_beyond_ascii(spark):
    items = [(1, "Größe und Maß der été naïve Straße"), (2, "the quick brown fox jumps over"), (3, "東京は日本の首都です")]
    docs = [(1, "…GRÖSSE UND MASS DER ÉTÉ NAÏVE STRASSE…"), (2, "He said “the quick—brown fox” jumps over…"), (3, "私は東京は日本の首都ですと言った"),
            (4, "東京 größer")]
    got = decontaminate.leaks(
        spark, spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]
