"""Find personal data in texts, and learn from its surroundings where more of it hides.

E-mail addresses, IP addresses, card numbers, phone numbers and secret keys are found by their
form. These are the seeds: the label or the two words before a seed are a lexical pattern. Words and
groups of digits that look like identifiers or addresses and follow the same patterns are candidates. Patterns
and identifiers form a graph, in which a pattern is as trustworthy as what follows
it and an identifier as its patterns; a few rounds of scoring settle both. Identifiers that
come to be trusted stand in for seeds wherever else they occur, and so teach new patterns.
Candidates after a trusted pattern are reported as the kind that the pattern
introduces. Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORMAL = ("email", "ip", "card", "phone")
KINDS = (*FORMAL, "secret")

# Possessive quantifiers and the tests on what precedes keep matching linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Keys and tokens: at least 32 hexadecimal digits, both letters and numbers.
    "secret": r"(?<![A-Za-z0-9])(?=[a-fA-F]*+[0-9])(?=[0-9]*+[a-fA-F])[0-9a-fA-F]{32,}+(?![A-Za-z0-9])",
    "candidate": "|".join((
        # Addresses, also written out: name@host, name [at] host [dot] org, name at host dot org.
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++"
        r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]++)*+|\x20at\x20[A-Za-z0-9-]++(?:\x20dot\x20[A-Za-z0-9-]++)++)",
        # Groups of digits, five digits at least, joined by a space, dot, hyphen or brackets.
        r"(?<![A-Za-z0-9_-])(?=\(?[0-9](?:[\x20.()-]{0,2}[0-9]){4})\(?[0-9](?:(?:[\x20.-]?\(|\)[\x20.-]?|[\x20.-])?[0-9])++(?![A-Za-z0-9_])",
        # At least five letters, digits, _ or -, at least one of them a digit.
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{5,}+",
        # Names without digits, such as first.last.
        r"(?<![A-Za-z0-9._-])(?=[A-Za-z._]{5})[A-Za-z]++(?:[._][A-Za-z]++)++",
    )),
}

# A label at the start of a line, such as "Phone:", or else two words.
LABEL, TWO_WORDS = r"(?:^|\n)[\t\x20]*(\S{1,40}(?:\x20\S{1,40})?[:=])\s*$", r"(\S+\s+\S+)\s*$"

_PART = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once."""
    return F.transform(F.array(value), use)[0]


def _running_total(numbers: Column) -> Column:
    """The sum of an array's numbers up to and including each.

    Adding to an array copies it, so totals are formed within short parts and moved on by those before.
    """

    def scan(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda totals, x: F.concat(totals, F.array(F.element_at(totals, -1) + x)))

    def move(parts: Column, before: Column) -> Column:
        return F.flatten(F.transform(parts, lambda part, i: F.transform(F.slice(part, 2, _PART), lambda total: total + F.get(before, i))))

    def split(numbers: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor(F.size(numbers) / _PART).cast("int"))
        return F.transform(places, lambda i: scan(F.slice(numbers, i * _PART + 1, _PART)))

    return _once(_once(numbers, split), lambda parts: _once(
        scan(F.transform(parts, lambda part: F.element_at(part, -1))), lambda before: move(parts, before)))


def _spans(text: Column, pattern: str) -> Column:
    """All matches with their place in code points, their text and the label or the two words before them."""

    def measure(part: Column) -> Column:
        near = F.right(part["gap"], F.lit(80))
        label = F.regexp_extract(near, LABEL, 1)
        before = F.when(label != "", label).otherwise(F.regexp_extract(near, TWO_WORDS, 1))
        return F.struct((F.length(part["gap"]) + F.length(part["hit"])).alias("size"), part["hit"].alias("value"),
                        F.lower(F.regexp_replace(before, r"\s+", " ")).alias("before"))

    def place(part: Column, end: Column) -> Column:
        return F.struct((end - F.length(part["value"])).alias("start"), end.alias("end"), part["value"].alias("value"), part["before"].alias("before"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What follows the last match is no gap; its match is NULL.
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit")), lambda part: part["hit"].isNotNull())
    return _once(F.transform(parts, measure), lambda found: F.zip_with(found, _running_total(F.transform(found, lambda part: part["size"])), place))


def _meets(span: Column, kind: str) -> Column:
    """Whether ``span`` overlaps one of the spans of ``kind``, which are sorted and don't overlap each other.

    A binary search counts those that start before its end; only the last of them can reach into it.
    """

    def halve(state: Column, _: Column) -> Column:
        middle = F.shiftright(state["low"] + state["high"], 1)
        earlier = F.get(kind, middle)["start"] < span["end"]
        return F.when(state["low"] >= state["high"], state).otherwise(
            F.struct(F.when(earlier, middle + 1).otherwise(state["low"]).alias("low"), F.when(earlier, state["high"]).otherwise(middle).alias("high")))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(kind) + 1)).cast("int"))
    last = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(kind).alias("high")), halve, lambda state: F.get(kind, state["low"] - 1))
    return (F.size(kind) > 0) & F.coalesce(last["end"] > span["start"], F.lit(False))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number passes the Luhn check: every second digit from the right counts double, less 9 above 9."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _genuine(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(13, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _only_genuine(kind: str) -> Column:
    return F.filter(kind, lambda span: _genuine(kind, span["value"]))


def _tagged(kind: str, *fields: str) -> Column:
    return F.transform(kind, lambda span: F.struct(F.lit(kind).alias("kind"), *[span[f].alias(f) for f in fields]))


def locate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The seeds and candidates of every document, without its text.

    Columns are ``doc_id``, ``text_hash``, one array of spans per kind, and ``candidate``, the
    identifier-like words that overlap no seed.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    raw = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"), *[_spans(text, p).alias(k) for k, p in PATTERNS.items()]
    )
    seeds = raw.select(
        "doc_id", "text_hash", "candidate",
        *[_only_genuine(k).alias(k) for k in KINDS],
    )
    return seeds.withColumn("candidate", F.filter("candidate", lambda c: ~reduce(or_, [_meets(c, k) for k in KINDS])))


def learn_patterns(located: DataFrame, rounds: int = 3, trust: float = 0.7, support: int = 3) -> DataFrame:
    """Patterns that introduce one kind of personal data: ``before``, ``kind`` and ``confidence``.

    A pattern's confidence is the mean of its identifiers' confidence, seeds counting 1 for their own kind and 0 for
    others; that of a candidate is the best among its patterns. A pattern needs ``support`` different
    identifiers of the kind that are seeds or, from the second round on, candidates with a confidence of ``trust``.
    """
    tagged = [_tagged(k, "before", "value") for k in (*KINDS, "candidate")]
    edges = (
        located.select(F.explode(F.concat(*tagged)).alias("edge")).select("edge.*")
        .where("before <> ''").groupBy("before", "value", "kind").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    seen = edges.groupBy("before").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") >= support)
    seeds = edges.where("kind <> 'candidate'").groupBy("before", "kind").agg(F.count(F.lit(1)).alias("mass"), F.count(F.lit(1)).alias("sure"))
    candidates = edges.where("kind = 'candidate'").select("before", "value")
    scored = None
    for _ in range(rounds):
        known = seeds
        if scored is not None:
            values = candidates.join(scored, "before").groupBy("value", "kind").agg(F.max("confidence").alias("score"))
            gained = candidates.join(values, "value").groupBy("before", "kind").agg(
                F.sum("score").alias("mass"), F.count_if(F.col("score") >= trust).alias("sure"))
            known = seeds.unionByName(gained).groupBy("before", "kind").agg(F.sum("mass").alias("mass"), F.sum("sure").alias("sure"))
        scored = known.where(F.col("sure") >= support).join(seen, "before").select(
            "before", "kind", (F.col("mass") / F.col("all")).alias("confidence")).checkpoint()
    return scored.where(F.col("confidence") >= trust).groupBy("before").agg(
        F.max_by("kind", F.struct("confidence", "kind")).alias("kind"), F.max("confidence").alias("confidence")
    )


def _notation(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind as in KINDS, then start, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", trust: float = 0.7, support: int = 3) -> DataFrame:
    """Personal data of every document, one row per input row.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``n_secret`` (found by form), ``n_learned``
    (found by a learned pattern only), ``n_found`` (all of these), and as text the spans of the first four kinds
    found by form (``formal``) and all (``spans``). NULL counts as empty and has none. Other columns of
    ``docs`` are ignored.
    """
    located = locate(docs, id_column, text_column).checkpoint()
    patterns = learn_patterns(located, trust=trust, support=support)
    hidden = (
        located.select("doc_id", "text_hash", F.explode("candidate").alias("c")).join(patterns, F.col("c.before") == F.col("before"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set(F.struct("kind", F.col("c.start").alias("start"), F.col("c.end").alias("end"))).alias("learned"))
    )
    joined = located.join(hidden, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    learned = F.coalesce("learned", F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    formal = F.concat(*[_tagged(k, "start", "end") for k in FORMAL])
    every = F.concat(formal, _tagged("secret", "start", "end"), learned)
    return joined.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], F.size(learned).cast("long").alias("n_learned"),
        F.size(every).cast("long").alias("n_found"), _notation(formal).alias("formal"), _notation(every).alias("spans"),
    )
