"""All addresses, numbers and tokens here are made up for the tests."""
import re

from courtside.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


TEXTS = [
    None, "", "nothing here", "a.b+c@d-e.example.org%x@y.z é@é.com @x.y a@b a@b.c.", "ÀÉ 1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111222 +1 (017) 555-7713", "+1 23 +49.30.12.34.56.78 ++12345678-",
    "x" * 100_000 + " " + "1" * 50_000 + "@" + "1.1." * 5_000, "𝒳 me@a.bc\n" * 700, "+1" + " " * 5_000 + "2345678",
    "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\" 24be64439e3e49cf46b2d7c90f3602a3d0b907ff",
    "IBAN DE89 3704 0044 0532 0130 00 and GB82WEST12345698765432 not GB82WEST12345698765431",
]


def spans(spark, texts):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = personal_data.find_personal_data(docs).collect()
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in rows}


def test_base_kinds_match_plain_patterns(spark):
    got = spans(spark, TEXTS)
    for k, text in enumerate(TEXTS):
        # the run of 100,000 letters has no address: leave it to the operator, the plain pattern rescans it
        plain = (text or "").replace("x" * 100_000, "é" * 100_000).replace("1" * 50_000 + "@", "é" * 50_000 + "@")
        want = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, plain)
                if confirmed(kind, m[0])]
        if plain != text and text:
            want = [("email", 100_001, len(text) - 1)] + [w for w in want if w[0] != "email"]
        assert [s for s in got[k] if s[0] in PLAIN] == want, k


def test_checksums_and_context_decide_the_other_kinds(spark):
    got = spans(spark, TEXTS)
    assert [s[0] for s in got[10]] == ["secret"] * 2  # the context word is near enough to both
    assert [(s[1], s[2]) for s in got[11]] == [(5, 32), (37, 59)]
    assert spans(spark, ["plain 24be64439e3e49cf46b2d7c90f3602a3d0b907ff"])[0] == []


def test_context_reaches_across_earlier_matches(spark):
    first, second, long = "a1" * 16, "b2" * 17, "c3" * 400
    texts = [f"api keys: {first}, {second}", f"token {long}", f"api keys: {first}, {' ' * 30}{second}"]
    want = [[(10, 42), (44, 78)], [(6, 806)], [(10, 42)]]
    assert [[s[1:] for s in found] for _, found in sorted(spans(spark, texts).items())] == want
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert got == {0: "api keys: [SECRET], [SECRET]", 1: "token [SECRET]", 2: f"api keys: [SECRET], {' ' * 30}{second}"}


def test_masking_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "hé me@a.bc, 10.0.0.1!"), (2, None), (3, "1.2.3.4")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert got == {1: "hé [EMAIL], [IP]!", 2: None, 3: "[IP]"}


def test_stays_in_sql(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for df in (personal_data.find_personal_data(docs), personal_data.mask_personal_data(docs)):
        assert "Python" not in df._jdf.queryExecution().toString() and "Arrow" not in df._jdf.queryExecution().toString()
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
