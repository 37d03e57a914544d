"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from fieldbook.llm import personal_data
from invented import ODD_TEXTS, invented_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(t):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, t or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, m.start(), m.end()))
    return out


TEXTS = [
    "a.b@c.de", "é x@y.z.w, x@y.z", "a@b.com_x@y.z", "a@b a@@b.c @b.c x@.c", "q@w.e.r.t@y.u", "1.2.3.4.5.6.7.8", "1.2.3.256 10.0.0.1",
    "0000255.1.2.3 1.2.3.0999", "4111 1111 1111 1111", "4111-1111-1111-1111 4111111111111112", "4111  1111 1111 1111", "79927398713 0000000000000",
    "+1 (469) 555-3334 and", "+12 +123456789 + 1", "+1 2 3 4 5 6 7 8 9 (0) 1 2 3 4 5 6 7", "5 4111 1111 1111 1111", "+4915112345678@mail.example.com",
    "a" * 3000 + "@" + "b" * 3000, "1" * 6000, "1 " * 6000, "9.9.9.9" * 3, "x1@2.3.4.5",
]


def test_confirmed_spans_match_plain_patterns(documents):
    random_ = random.Random(8)
    texts = TEXTS + ODD_TEXTS + ["".join(random_.choices("01 .-+@a4(", k=60)) for _ in range(400)]
    rows = personal_data.personal_data_report(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = by_hand(texts[row.doc_id])
        names = [f"{k}:{a}:{b}" for k, a, b in want]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest(), (texts[row.doc_id][:80], names, row.spans[:200])
        assert tuple(row)[1:5] == tuple(sum(k == kind for k, _, _ in want) for kind in PATTERNS)
        assert set(names) <= set(row.spans.split(","))


def test_trees_leave_plain_numbers_alone(documents):
    """Confirmed data in some texts; others hold quantities and dates only."""
    prose = invented_texts(200, seed=11, words=20)
    texts = [
        f"{t} call +1 (469) 555-{1000 + i} or user{i}@mail.example.com" if i % 2 else f"{t} 12,50 2024-01-{i % 28 + 1:02d}"
        for i, t in enumerate(prose)
    ]
    for row in personal_data.personal_data_report(documents(texts)).collect():
        assert (row.n_email, row.n_phone) == ((1, 1) if row.doc_id % 2 else (0, 0))
        assert row.doc_id % 2 or row.spans == ""


def test_trees_learn_from_every_proposal(spark, monkeypatch):
    n, learnt = 30_000, []
    proposals = spark.range(n).selectExpr(
        "id AS doc_id", "'number' AS pattern", "if(id % 3 = 0, '(469) 555-3334', '2024 01 02 03') AS match", "'call ' AS before",
        "'' AS after", "0L AS start", "14L AS end", "'phone' AS kind", "id % 3 = 0 AS known",
    )
    fit = personal_data.GBTClassifier.fit

    def recorded(self, rows):
        learnt.append(rows.agg({"weight": "sum"}).first()[0] if "weight" in rows.columns else rows.count())
        return fit(self, rows)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", recorded)
    assert personal_data._selected(proposals).count() == 0
    assert learnt == [proposals.filter("pmod(xxhash64(doc_id, start, kind), 4) <> 0").count()]


def test_redaction(documents):
    docs = documents(["é a.b@c.de, or 10.0.0.1!", None, "nothing here", "+4915112345678@mail.example.com", ""])
    out = personal_data.redacted(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {0: "é [EMAIL], or [IP]!", 1: None, 2: "nothing here", 3: got[3], 4: ""}
    assert re.fullmatch(r"\[(EMAIL|PHONE)\]", got[3])
