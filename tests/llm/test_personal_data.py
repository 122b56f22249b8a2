"""Personal data found by Spark against plain Python. All numbers and addresses are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

from qalens.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, text: str) -> bool:
    digits = [int(x) for x in text if x.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text: str | None) -> str:
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, text or "") if passes(kind, m.group()))


def spans(spark, texts, **more):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, spans int")
    rows = personal_data.find_personal_data(docs, ["doc_id", "spans"], **more).collect()
    return [r.spans for r in sorted(rows, key=lambda r: r.doc.doc_id)]


def test_plain_kinds_match_their_patterns(spark, tmp_path):
    rng = random.Random(5)
    parts = ["a@b.c", "%d@e-f.g", "x", "@", ".", "-", " ", "+", "1", "22", "300", "0255", "4111 1111-1111 1111",
             "4111111111111111", "(", ")", "é", "😀", "\n", "_", "+1 (555) 123-4567", "1.2.3.4", "DE89", "000"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", "7" * 2_000, "a" * 2_000, "1.2.3.4 " * 2000, "+" + "1 " * 5000, "a@b.c " * 300, "a@b.c " * 300]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "a@b.c")]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.list_personal_data(spark, str(tmp_path)).collect()}
    for i, text in docs:
        want = expected(text)
        assert found[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert [found[i][f"n_{k}"] for k in PATTERNS] == [want.count(f"{k}:") for k in PATTERNS]
        assert set(filter(None, want.split(","))) <= set(found[i].spans.split(","))


def test_checksums_and_context(spark):
    texts = [
        "Pay to DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432 today",
        "Pay to DE88 3704 0044 0532 0130 00 today",
        "Please call 555-123-4567 after six",
        "Part 555-123-4567 is out of stock",
        "my ssn is 123-45-6789", "article 123-45-6789",
        "amex card 378282246310005", "number 378282246310005",
        "call +1 555-123-4567",
    ]
    found = [[(s.kind, s.text) for s in row] for row in spans(spark, texts)]
    assert found == [
        [("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB82WEST12345698765432")], [],
        [("local_phone", "555-123-4567")], [], [("social_security", "123-45-6789")], [],
        [("short_card", "378282246310005")], [], [("phone", "+1 555-123-4567")]]
    near, alone = spans(spark, ["mail: a@b.c", "a@b.c"])
    assert near[0].score > alone[0].score >= personal_data.LEAST_SCORE
    assert spans(spark, []) == []
