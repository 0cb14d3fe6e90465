"""The columns that the corpus jobs return, worked out again in plain Python for whole tables with NULLs and repeated rows."""
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import tokenizers
import xxhash

from agora.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def documents(root):
    return pq.read_table(f"{root}/documents.parquet").to_pylist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    """Only A-Z in lower case."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def by_document(table, *columns):
    rows = table.select("doc_id", *columns).collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_counts(spark, root, documents):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    expected = {}
    for d in documents:
        n = len(library.encode(d["text"] or "", add_special_tokens=False).ids)
        expected[d["doc_id"]] = (len((d["text"] or "").encode()), n, n > 1024)
    assert by_document(jobs.document_tokens(spark, root), "n_bytes", "n_tokens", "over_limit") == expected


def test_token_ids(spark, root, documents):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library, expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), {}
    for d in documents:
        ids = library.encode_ordinary(d["text"] or "")
        expected[d["doc_id"]] = (len(ids), sha(",".join(map(str, ids))), sha(d["text"] or ""))
    assert by_document(jobs.document_token_ids(spark, root), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def test_personal_data_by_form(spark, root, documents):
    digits = lambda text: re.sub("[^0-9]", "", text)
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    expected = {}
    for d in documents:
        spans = {kind: [m.span() for m in re.finditer(form, d["text"] or "") if fits(m[0])] for kind, (form, fits) in forms.items()}
        listed = ",".join(f"{kind}:{a}:{b}" for kind in forms for a, b in spans[kind])
        expected[d["doc_id"]] = (*[len(spans[kind]) for kind in forms], sha(listed))
    found = by_document(jobs.personal_data_spans(spark, root), "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert {i: row[4] for i, row in found.items()} == {i: row[4] for i, row in expected.items()}
    # Spans found by their surroundings come on top.
    assert all(a >= b for i in found for a, b in zip(found[i][:4], expected[i][:4]))


def test_near_copies(spark, root, documents):
    marks = {}
    for d in documents:
        words = [w for w in re.split("[\x20\x09-\x0D]+", lower(d["text"])) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        bits = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), seed=42)] for b in range(64) if h >> b & 1)
        marks[d["doc_id"]] = sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))
    ids = sorted(marks)
    values, group = np.array([marks[i] for i in ids], dtype=np.uint64), np.array(ids)
    linked = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    while True:
        smallest = np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (smallest == group).all():
            break
        group = smallest
    expected = {i: (f"{marks[i]:016x}", g) for i, g in zip(ids, group.tolist())}
    assert by_document(jobs.near_copies(spark, root), "fingerprint", "component_id") == expected


def test_languages(spark, root, documents):
    found = by_document(jobs.document_languages(spark, root), "held_out", "lang_pred", "score")
    known, right = {d["lang"] for d in documents if d["lang"]}, []
    for d in documents:
        held_out, predicted, score = found[d["doc_id"]]
        assert held_out == (zlib.crc32(str(d["doc_id"]).encode()) % 5 == 0) and 0 <= score <= 1
        letters = any(c.isalpha() for c in d["text"] or "")
        assert predicted in known if letters else predicted == "und"
        if held_out and letters and d["lang"]:
            right.append(predicted == d["lang"])
    assert len(found) == len(documents) and np.mean(right) > 0.95


def test_resampling(spark, root, documents):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    own = {d["doc_id"]: words(d["text"]) for d in documents}
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    source = Counter(bucket(w) for ws in own.values() for w in ws)
    target = Counter(bucket(w) for r in pq.read_table(f"{root}/benchmark.parquet").to_pylist() for w in words(r["text"]))
    s, t = source.total() + 10_000, target.total() + 10_000
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * s / ((source[b] + 1) * t))) for b in source}
    expected = {}
    for i, ws in own.items():
        weight, h = sum(gain[bucket(w)] for w in ws), int(sha(f"2024:{i}")[:8], 16)
        expected[i] = [len(ws), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in own if len(own[i]) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[: len(able) // 10], 1):
        expected[i][3] = rank
    found = by_document(jobs.resampled_documents(spark, root), "n_features", "weight", "score", "rank")
    assert found == {i: tuple(row) for i, row in expected.items()}


def test_source_divergence(spark, root, documents):
    count, seen = defaultdict(Counter), defaultdict(Counter)
    for d in documents:
        lang, source = d["lang"] or "", d["source"] or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(d["text"]))
        count[lang, source].update(terms)
        count[lang, None].update(terms)
        seen[lang].update(set(terms))
    kept = {lang: [w for w, n in seen[lang].items() if n >= 30] for lang, _ in count}
    share = {}
    for (lang, source), n in count.items():
        total = sum(n[w] for w in kept[lang]) + 5 * len(kept[lang])
        share[lang, source] = {w: 1 + 10**9 * (n[w] + 5) // total for w in kept[lang]}
    expected = set()
    for (lang, source), p in share.items():
        if source is None:
            continue
        whole = share[lang, None]
        others = {o: sum(abs(p[w] - q[w]) for w in p) for (other, o), q in share.items() if other == lang and o not in (None, source)}
        telling = {w: p[w] - whole[w] for w in p if count[lang, source][w] and p[w] > whole[w]}
        for part, items, most in (("pair", others, None), ("term", telling, 50)):
            ranked = sorted(items.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            expected |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    rows = jobs.source_divergence(spark, root).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_nearest_vectors(spark, root):
    rows = pq.read_table(f"{root}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    usable = {r["vec_id"]: r["embedding"] for r in rows if r["embedding"] and None not in r["embedding"]}
    usable = {i: np.array(v, dtype=np.float64) for i, v in usable.items() if np.isfinite(v).all() and any(v)}
    found = defaultdict(list)
    for r in jobs.nearest_vectors(spark, root).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(found) == {i for i in usable if i % 20 == 0}
    for query, near in found.items():
        scores = {i: float(usable[query] @ v) for i, v in usable.items() if i != query}
        best = sorted(scores.values(), reverse=True)[:20]
        assert [rank for rank, _, _ in near] == list(range(1, len(best) + 1)) and len({i for _, i, _ in near}) == len(near)
        assert [score for _, _, score in near] == pytest.approx(best, abs=1e-9)
        assert [scores[i] for _, i, _ in near] == pytest.approx(best, abs=1e-9)
        assert all(a < b for (_, a, x), (_, b, y) in zip(near, near[1:]) if x == y)


def test_page_jobs(spark, root):
    pages = {r["page_id"]: r for r in pq.read_table(f"{root}/pages.parquet").to_pylist()}
    verdicts = {r.page_id: r for r in jobs.page_verdicts(spark, root).collect()}
    articles = {r.page_id: r for r in jobs.page_articles(spark, root).collect()}
    assert set(verdicts) == set(articles) == set(pages)
    for i, page in pages.items():
        split = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (lower(split[1]), split[2]) if split else ("", "")
        fits = [r for r in jobs.PAGE_RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (verdicts[i].host, verdicts[i].path, verdicts[i].rule) == (host, path, rule)
        assert verdicts[i].verdict in ([jobs.PAGE_RULES[rule]] if rule else ["allow", "block"])
        assert articles[i].url == page["url"] and articles[i].n_chars == len(articles[i].text)
