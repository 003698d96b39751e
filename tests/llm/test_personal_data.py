import random
import re

from pyspark.sql import functions as F

from cumulus.llm.personal_data import find_personal_data
from tests.llm.tables import documents, odd_rows


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def brute(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(kind, m.start(), m.end(), m[0]) for kind, pattern, good in rules for m in re.finditer(pattern, text or "") if good(m)]


# all made up
SECRET = 'token = "0123456789abcdef0123456789abcdef01234567"'


def test_base_spans_equal_brute_force_and_stay(spark):
    rng = random.Random(8)
    pieces = ["a.b@c.de", "x@y", "@", "4111 1111 1111 1111", "4111111111111111", "12-34", "+1 (555) 555-0100", "+", "1.2.3.4", "256.1.1.1", "1.2.3.4.5", "..", "é😀", " ", ",", "_x@c.org", "0000 ", "a%b+c-d@e-f.g-h.i", "\n", "7", "-"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(40)))) for i in range(1500)]
    rows += [*odd_rows(), (9001, "1" * 40_000), (9002, "a" * 40_000), (9003, "1 " * 20_000), (9004, "a@" + "b." * 20_000 + "c"), (9005, "1." * 9000)]
    docs = documents(spark, rows).withColumn("base", F.lit("clash")).withColumn("maybe", F.lit(1))
    out = find_personal_data(docs).collect()
    seen = sorted(((r.doc_id, [tuple(s) for s in r.base]) for r in out), key=str)
    assert seen == sorted(((d, brute(t)) for d, t in rows), key=str)
    for r in out:
        assert r.spans[: len(r.base)] == r.base


def test_classifier_adds_secrets_and_leaves_prose(spark):
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choice(["the", "donaudampfschifffahrtsgesellschaft", "of", "2024", "reading"]) for _ in range(30))
    rows = [(i, f"{prose()} {SECRET.replace('4567', str(1000 + i))} {prose()}" if i % 3 == 0 else prose()) for i in range(300)]
    for r in find_personal_data(documents(spark, rows)).collect():
        assert [s.kind for s in r.spans] == (["code"] if r.doc_id % 3 == 0 else [])
        assert all(rows[r.doc_id][1][s.start : s.end] == s.value for s in r.spans)


def test_short_secrets_and_bracketed_area_codes_are_found(spark):
    rng = random.Random(10)
    prose = lambda: " ".join(rng.choice(["the", "key", "of", "2024,", "reading", "(see", "page", "12)"]) for _ in range(20))
    # passwords and phone numbers are made up
    phrase = " ".join(["c0rrect horse battery staple"] * 6)
    hidden = [
        (f'passwd="{phrase}"', phrase, "code"),
        ('password = "Tr0ub4dor3"', "Tr0ub4dor3", "code"), ("pwd: hunter2.", "hunter2", "code"), ("PASSWORD='two w0rds, one'", "two w0rds, one", "code"),
        ("call (555) 123-4567 today", "(555) 123-4567", "number"), ("phone: (030) 1234 567, ext.", "(030) 1234 567", "number"), (SECRET, SECRET[9:-1], "code"), ("", None, None),
    ]
    rows = [(i, f"{prose()} {hidden[i % 8][0]} {prose()}") for i in range(400)]
    for r in find_personal_data(documents(spark, rows)).collect():
        _, value, kind = hidden[r.doc_id % 8]
        assert [(s.kind, s.value) for s in r.spans] == ([(kind, value)] if value else [])
        assert all(rows[r.doc_id][1][s.start : s.end] == s.value for s in r.spans)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
