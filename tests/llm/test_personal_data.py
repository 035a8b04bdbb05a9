"""Personal data in texts. All names, numbers and addresses here are made up for the tests."""

import random
import re
import time

import pytest

from listenlab.llm import pii, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or kind == "ip" and all(int(p) < 256 for p in found.split(".")) or kind == "phone" and 10 <= len(digits) <= 15


def by_plain_search(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, form) in enumerate(PLAIN.items()) for m in re.finditer(form, text) if passes(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_plain_kinds_match_a_plain_search():
    draw = random.Random(1)
    parts = ["a", "é", "b.c", "@", ".", "-", "_", "%", " ", "x@y.z", "@q.r-s", "+1", "+", "(", ") ", "127.0.0.1", "4111 1111 1111 1111", "4111-1111", "255", "256.1", "007", "٣", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts + list("0123456789") * 3) for _ in range(draw.randint(1, 40)))
        assert [(s.kind, s.start, s.end) for s in pii.find_personal_data(text) if s.kind in pii.ALWAYS] == by_plain_search(text), text


def test_checksums():
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")
    assert pii.passes_mod_97("GB82WEST12345698765432") and not pii.passes_mod_97("GB82WEST12345698765423")
    text = "Pay to DE89 3704 0044 0532 0130 00 BEFORE JUNE, not to DE88 3704 0044 0532 0130 00."
    (span,) = pii.find_personal_data(text)
    assert span.kind == "iban" and text[span.start : span.end] == "DE89 3704 0044 0532 0130 00"


@pytest.mark.parametrize("text, kinds", [
    ("Call me: (030) 555-0199 after six", ["national_phone"]), ("lot (030) 555-0199 was sold", []),
    ("SSN 078-05-1120", ["social_security"]), ("part 078-05-1120", []),
    ("She was born 1980-02-29 in Ulm", ["birth_date"]), ("Updated 1980-02-29", []),
    ("phone +1 (523) 555-1055", ["phone"]), ("1.1.1.1", ["ip"]), ("", []), (None, []), ("9" * 100_000, [])])
def test_words_nearby_decide(text, kinds):
    assert [s.kind for s in pii.find_personal_data(text)] == kinds


def test_context_moves_the_score():
    scores = [pii.find_personal_data(text)[0].score for text in ("release 10.2.3.4 is out", "see 10.2.3.4 there", "login from 10.2.3.4")]
    assert scores == sorted(scores) and scores[0] < pii.THRESHOLD < scores[2]


@pytest.mark.parametrize("part", ["a", "1", "1.", "+1 ", "@", "a@", "a@b.c,", "AB12 ", "A1", "1-", "(1) ", ". "])
def test_time_follows_the_length(part):
    def seconds(copies):
        start = time.process_time()
        pii.find_personal_data(part * copies)
        return time.process_time() - start

    seconds(1000)
    assert seconds(160_000) < 0.1 + 30 * seconds(16_000)


def test_masking_and_the_table_job(spark, tmp_path):
    text = "Ärger? Mail jo.doe@mail.example.com or 4111 1111 1111 1111; release 10.2.3.4"
    docs = spark.createDataFrame([(1, text, "k"), (2, None, "k"), (3, "", None), (3, "", None)], "doc_id long, text string, kind string")
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns and [r.text for r in masked.orderBy("doc_id").collect()] == ["Ärger? Mail [email] or [card]; release 10.2.3.4", None, "", ""]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(1, 1, 1, 0), *[(0, 0, 0, 0)] * 3]
    assert rows[0].spans == ",".join(f"{k}:{a}:{b}" for k, a, b in by_plain_search(text)) and rows[1].spans == ""
