import re
from collections import Counter, defaultdict

import pytest

from agora.llm import jobs, source_audit


def by_hand(rows, min_docs, top):
    """Every language's terms against every source, in whole numbers."""
    sources, docs_with, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sources[lang].add(source)
        docs_with[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = {}
    for lang, group in sources.items():
        kept = [t for t, n in docs_with[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {source: shares(counts[lang, source]) for source in group}
        q = shares(sum((counts[lang, source] for source in group), Counter()))
        for source in group:
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode()) for other in group - {source}]
            terms = [(q[t] - p[source][t], t.encode()) for t in kept if counts[lang, source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                for rank, (value, item) in enumerate(found, 1):
                    out[lang, source, part, item.decode()] = (-value, rank)
    return out


def as_dict(found):
    rows = found.collect()
    out = {(r.lang, r.source, r.part, r.item): (r.value, r.rank) for r in rows}
    assert len(out) == len(rows)
    return out


# Invented texts: copies in several sources, NULLs, a source without terms and a language with a single source.
ROWS = [
    ("the plan joins the tables", "en", "a"), ("the plan joins the tables", "en", "a"), ("the plan joins the tables", "en", "b"),
    ("The Tables shuffle, the plan waits", "en", "b"), ("shuffle the tables twice", "en", "c"), ("123 456", "en", "d"),
    ("", "en", "e"), (None, "en", None), ("der Plan für die Tabelle", "de", "a"), ("der Plan", "de", "a"),
    ("le plan", None, "a"), ("le plan", None, "b"), (None, "xx", "a"), ("!", "xx", "b"),
] * 3


@pytest.mark.parametrize("most_terms", [3, 400_000])
@pytest.mark.parametrize("min_docs", [1, 4, 1000])
def test_equals_a_plain_loop(spark, min_docs, most_terms, monkeypatch):
    monkeypatch.setattr(source_audit, "MOST_TERMS", most_terms)
    docs = spark.createDataFrame(ROWS, "text string, lang string, source string").repartition(4)
    assert as_dict(source_audit.divergence(docs, min_docs, top=2)) == by_hand(ROWS, min_docs, 2)


def test_empty_table(spark):
    assert source_audit.divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_job_over_all_documents(spark, sf001):
    found = jobs.source_divergence(spark, sf001)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang", "source").collect()
    assert as_dict(found) == by_hand(docs, 30, 50)
