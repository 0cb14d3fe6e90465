import numpy as np
import xxhash

from agora.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, marks, radius):
    """Smallest reachable id by comparing every pair."""
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, marks):
            for j, b in zip(ids, marks):
                if bin(a ^ b).count("1") <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_matches_bit_counting():
    for text in (None, "", " \t", "One", "one two", "a b c", "A  b\nc d", "é È x y z", "x y " * 500):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_components_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    marks = []
    for _ in range(12):
        mark = int(rng.integers(0, 2**63)) * 2
        for _ in range(10):
            marks.append(mark)
            for bit in rng.integers(0, 64, int(rng.integers(0, 5))):
                mark ^= 1 << int(bit)
    marks = list(dict.fromkeys([*marks, 0, 7, 2**64 - 1]))
    frame = spark.createDataFrame([(int(np.uint64(m).astype(np.int64)),) for m in marks], "fingerprint long")
    expected = components(list(range(len(marks))), marks, 3)
    for gather, tile in ((8192, 512), (4, 3)):
        edges = [(r.a, r.b) for r in simhash.links(frame, radius=3, tile=tile, gather=gather).collect()]
        index = {int(np.uint64(m).astype(np.int64)): i for i, m in enumerate(marks)}
        label = list(range(len(marks)))
        for _ in marks:
            for a, b in edges:
                low = min(label[index[a]], label[index[b]])
                label[index[a]] = label[index[b]] = low
        assert dict(enumerate(label)) == expected


def test_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, None, 1), (3, "", 1), (8, text, 2), (9, text + " more", 2), (10, text.upper(), 2), (2, "other words here", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark, docs).collect()}
    assert got == {5: 3, 3: 3, 8: 8, 9: 8, 10: 8, 2: 2}
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0
