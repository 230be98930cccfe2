import random
import re
import time

import numpy as np
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import privacy

# All addresses, numbers and keys in this file are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["a@b.c", "x@y", "@", "a.b+c@d-e.f.g.", "1.2.3.4", "256.1.1.1", "1.2.3.4.5", "001.2.3.4", "4111 1111-1111 1111",
          "4111111111111112", "12", "+1 (234) 555-0100", "+1", "+44 20.7946-0958 ", "-", " ", "\n", "é", "+", ".", "7", "word"]


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) + sum(digits[-1::-2])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


def test_patterns_match_their_definitions():
    rng = random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choices(PIECES, k=rng.randint(1, 9)))
        assert privacy.pattern_spans(text) == plain_spans(text), text


def test_long_runs_are_quick():
    for text in ("1" * 200_000, "1." * 100_000, "a@" * 50_000, "+1 " * 60_000, "a" * 300_000 + "@b.c"):
        privacy.pattern_spans(text)
        list(privacy.candidates(text, []))


def secrets(count):
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    return [f"{prose(i, 12)} password={key()} {prose(i, 5)} token = \"{key()}\", on 2021-03-04 at 12:30 for 15.99 km2" for i in range(count)]


def test_credentials_are_added_and_pattern_spans_stay(spark):
    texts = [*ODD_TEXTS, *secrets(30), "mail me@host.example now", prose(7, 90)]
    rows = {r.doc_id: r for r in privacy.private_spans(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].base] == plain_spans(text)
        assert set(map(tuple, rows[i].base)) <= set(map(tuple, rows[i].spans))
        found = [text[s.start:s.end] for s in rows[i].spans if s.kind == "secret"]
        assert found == (re.findall(r"[0-9a-f]{32}", text) if text else [])


def test_unreliable_voters_are_found_out():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.4
    said = np.stack([np.where(rng.random(4000) < right, truth, ~truth) for right in (0.95, 0.9, 0.9, 0.85, 0.5, 0.5, 0.5)])
    codes = (said.T * 2 * 3 ** np.arange(privacy.VOTERS)).sum(axis=1)
    codes, at, counts = np.unique(codes, return_inverse=True, return_counts=True)
    labels = privacy.estimate_labels(codes, counts)[at] > 0.5
    majority = said.sum(axis=0) > 3
    assert (labels == truth).mean() > max(0.95, (majority == truth).mean())


def test_empty_table(spark):
    assert privacy.private_spans(documents(spark, [])).count() == 0


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6 + "@ ", "1" + "." * 10**6 + "x", "a@" * 10**5, "a.b@c" * 10**5):
        start = time.process_time()
        found = privacy.pattern_spans(text)
        list(privacy.candidates(text, found))
        assert time.process_time() - start < 2
