import random
import re

from agora.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def genuine(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain(text):
    found = [(k, m) for k, form in FORMS.items() for m in re.finditer(form, text or "")]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in found if genuine(k, m.group()))


def test_forms_match_plain_search(spark):
    # All identifiers here are made up for the test.
    rng = random.Random(7)
    pieces = ["a.b@c.de", "x@y", "@", ".", "-", " ", "  ", "1", "42", "255", "256", "007", "10.0.0.1", "4539578763621486", "4539 5787-6362 1486",
              "+1 (555) 010-9999", "+", "(", ")", "é", "😀", "\n", "word", "_", "%", "+44", "000", "1.2.3.4.5"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(14))) for _ in range(4000)]
    texts += [None, "", "1" * 50_000, "a" * 50_000, "a.b@c.de " * 1000, "+1" + " " * 50_000, "1 " * 30_000, "a@b.c_d@e.f"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    got = {r.doc_id: r.formal for r in personal_data.find_personal_data(docs).select("doc_id", "formal").collect()}
    assert {i: (texts[i], f) for i, f in got.items() if f != plain(texts[i])} == {}
    assert len(got) == len(texts)


def test_patterns_discover_hidden_identifiers(spark):
    # Phone numbers and order numbers made up for the test.
    rows = [(i, f"Please call me at +1 555 010 {1000 + i} today. Your order number 77{i}55 has left.") for i in range(20)]
    rows += [(100, "If late, call me at 5550107777 or write."), (100, "If late, call me at 5550107777 or write."),
             (None, "So call me\nat 555-010-8888."), (101, "The order number 7712345 is here."), (102, None)]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    learned = sorted((str(r.doc_id), r.spans) for r in got if r.n_learned)
    assert learned == [("100", "phone:20:30"), ("100", "phone:20:30"), ("None", "phone:14:26")]
    assert all(r.n_phone == 1 for r in got if r.doc_id is not None and r.doc_id < 20)


def test_patterns_discover_numbers_in_groups_and_written_addresses(spark):
    # Phone numbers and addresses made up for the test.
    rows = [(i, f"Please call me at +1 555 010 {1000 + i} today. Better write mail to user{i}@example.org soon.") for i in range(20)]
    hidden = ["555 010 8888", "(555) 010-8888", "555.010.8888", "5550108888"]
    written = ["jane@intranet", "jane [at] example [dot] org", "jane at example dot org", "jane.doe"]
    rows += [(100 + i, f"So call me at {x}. Thanks") for i, x in enumerate(hidden)]
    rows += [(200 + i, f"Or write mail to {x}, thanks") for i, x in enumerate(written)]
    rows += [(300, "1 " * 30_000), (301, "a." * 30_000), (302, "a at b dot " * 5000), (303, "(" * 50_000)]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {100 + i: f"phone:14:{14 + len(x)}" for i, x in enumerate(hidden)}
    expected |= {200 + i: f"email:17:{17 + len(x)}" for i, x in enumerate(written)}
    assert {r.doc_id: r.spans for r in got if r.n_learned} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(docs).count() == 0


def test_trusted_identifiers_teach_new_patterns(spark):
    """Made-up numbers: some without a telling form follow "call me at", and the same ones stand after another label."""
    rows = [(i, f"Please call me at +1 555 010 {1000 + i} today.") for i in range(20)]
    rows += [(100 + i, f"So call me at 555010{2000 + i}.") for i in range(5)]
    rows += [(200 + i, f"Name: Ann\nMobile: 555010{2000 + i}\nOrder: 8{i}") for i in range(5)]
    rows += [(300 + i, f"Name: Bob\nMobile: 555 010 {3000 + i}") for i in range(2)]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in got if i >= 200} == {200 + i: "phone:18:28" for i in range(5)} | {300 + i: "phone:18:30" for i in range(2)}


def test_share_of_hidden_identifiers_found(spark):
    """Of numbers planted without their telling form among other numbers, at least nine in ten are found and few others."""
    draw = random.Random(3)
    leads = {"phone": ["call me at", "my number is", "text us on"], None: ["order code was", "it weighs about", "built in year"]}
    rows, planted = [], set()
    for i in range(600):
        kind = draw.choice([*leads])
        number = f"555010{draw.randrange(1000, 9999)}"
        text = f"{'word ' * draw.randrange(5)}So {draw.choice(leads[kind])} {'+1 ' if kind and draw.random() < 0.6 else ''}{number} then."
        planted |= {i} if kind and "+" not in text else set()
        rows.append((i, text))
    found = {r.doc_id for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.n_learned}
    assert len(planted) > 80 and len(found & planted) >= 0.9 * len(planted) and len(found - planted) <= 0.05 * len(found)


def test_long_logs(spark):
    # A made-up log file with an address and a few numbers on each of its lines.
    log = "\n".join(f"2025-03-01 10:{i % 60:02} GET /page{i} from 10.0.{i % 250}.7 took {i}123ms" for i in range(20_000))
    row, = personal_data.find_personal_data(spark.createDataFrame([(1, log)], "doc_id long, text string")).collect()
    assert row.n_ip == 20_000 and row.formal == plain(log)


def test_secret_keys(spark):
    # Keys made up for the test.
    texts = ['token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', "1" * 40, "abcdef" * 6, "24be64439e3e", None]
    got = personal_data.find_personal_data(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_secret, r.n_found, r.spans, r.formal) for r in got} == {0: (1, 1, "secret:9:49", "")} | {i: (0, 0, "", "") for i in range(1, 5)}
