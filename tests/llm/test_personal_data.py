"""Personal data finds against the patterns stated plainly in Python, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from fieldvalue.llm import personal_data as pd_

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pd_.find_personal_data(docs).collect():
        got = [(s.kind, s.start, s.end) for s in r.personal_data if s.kind != "iban"]
        assert got == plain_spans(r.text), r.text
        assert all(s.text == r.text[s.start:s.end] for s in r.personal_data)


def test_same_spans_as_plain_patterns(spark):
    # Invented addresses and numbers; 4111 1111 1111 1111 is the well-known test card.
    check(spark, [None, "", "write a.b@c.de_f@g.h now", "é😀 x@y.z.", "x@y@w.com", "4111 1111-1111 1111 and 4111111111111112",
                  "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1 99999999999999.1.1.1", "+1 (017) 555-7713, +12 3", "+1 2 3 4 5 6 7 8 9 0 )",
                  "7" * 5000, "1 " * 9000, "a" * 50_000 + "@b", "a@b." * 3000 + "c", "1.1.1.1 " * 3000])


def test_same_spans_on_random_texts(spark):
    rng = random.Random(5)
    check(spark, ["".join(rng.choice("a1 23.-+@()é\n4") for _ in range(200)) for _ in range(300)])


def test_checksums_and_context(spark):
    texts = [(1, "IBAN GB82 WEST 1234 5698 7654 32 ok"), (2, "GB83WEST12345698765432"), (3, "call me: +1 (017) 555-7713")]  # made up
    rows = {r.doc_id: r.personal_data for r in pd_.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end, s.score) for s in rows[1]] == [("iban", 5, 32, 1.0)]
    assert rows[2] == [] and rows[3][0].score == pd_.PLAIN_SCORE + pd_.CONTEXT_BONUS


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, not real accounts.
    numbers = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES9121000418450200051332", "PL61 1090 1014 0000 0712 1981 2874",
               "SE45 5000 0000 0583 9825 7466", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"IBAN {n}{after}" for n in numbers for after in (" BIC: ABCDEFGH", " 2024 1000", " A", ", ok", "")]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in pd_.find_personal_data(docs).collect():
        assert [s.text for s in r.personal_data if s.kind == "iban"] == [n for n in numbers if n in r.text], r.text


def test_clashing_columns_and_digest(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a@b.c", "kept"), (2, None, None)], "doc_id long, text string, email_hits string")
    out = pd_.find_personal_data(docs)
    assert out.columns == [*docs.columns, "personal_data"] and {r.email_hits for r in out.collect()} == {"kept", None}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pd_.personal_data_spans(spark, str(tmp_path)).collect()}
    assert rows[1].base_sha256 == hashlib.sha256(b"email:0:5").hexdigest() and rows[1].spans == "email:0:5"
    assert rows[2].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[2].n_email == 0
    assert pd_.find_personal_data(docs.limit(0)).collect() == []


def test_many_finds_and_repeated_rows(spark):
    text = "mail x@a.bc now " * 30_000
    docs = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")
    found = [r.personal_data for r in pd_.find_personal_data(docs).orderBy("doc_id").collect()]
    assert found[0] == found[1] and found[2] == []
    assert [s.start for s in found[0]] == list(range(5, len(text), 16)) and all(text[s.start:s.end] == "x@a.bc" for s in found[0])
    assert pd_.find_personal_data(docs.limit(0)).collect() == []
