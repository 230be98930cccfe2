"""Personal data and credentials in text, found by patterns and weak supervision.

E-mail and IP addresses, card and phone numbers follow fixed patterns. Other
strings that may be credentials are candidates: labelling functions (patterns,
word lists, context) vote on each, expectation-maximisation over all documents
estimates how reliable each of them is, and a logistic classifier trained on
the resulting probabilities decides. Votes and traits take few combinations, so
both models are fitted on the counts of combinations, which cover every
candidate of the corpus in a table of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airepi.llm.tables import stored, text_slices

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

TRACE = re.compile(r"[0-9@=]")
# An e-mail address is some of the first, an @, and the second.
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*+")
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Published formats of access keys and tokens.
KEY_FORMATS = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|xox[abpr]-[\w-]{10,}|AIza[\w-]{35}|eyJ[\w-]{10,}\.|sk_live_\w{16,}")
SECRET_WORDS = re.compile(r"pass(?:word|wd|phrase)|pwd|secret|token|api.?key|credential|bearer|private.?key|auth", re.I)
PLAIN_NUMBER = re.compile(r"[0-9.,:/%+()-]+(?:st|nd|rd|th|km|kg|cm|mm|am|pm)?", re.I)
LINK = re.compile(r"https?:|www\.|\.(?:html?|php|jpe?g|png|gif|pdf|css|js)\b", re.I)
WORD_END = re.compile(r"\s|$")
LABEL = re.compile(r"""(?:[\w.-]*[=:](?!//))?["'(<\[]*""")
AFTER_VALUE = "\"')>].,;!?"

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    """E-mail addresses, looked for around each @, in time that grows with the text's length alone."""
    done, at = 0, text.find("@")
    while at >= 0:
        name = EMAIL_NAME.match(text[done:at][::-1]).end()
        domain = EMAIL_DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end(), "email"
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers; matches that fail their check are dropped."""
    found = list(emails(text))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 12 <= len(number := digits_of(m[0])) <= 19 and luhn(number):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def votes(value: str, before: str) -> list[int]:
    """What each labelling function says of a candidate: 1 credential, -1 not, 0 no opinion."""
    letters, figures = sum(map(str.isalpha, value)), sum(map(str.isdigit, value))
    mixed = letters >= 2 and figures >= 2
    return [
        1 if KEY_FORMATS.search(value) else 0,
        1 if mixed and len(value) >= 16 else -1 if len(value) < 8 else 0,
        1 if SECRET_WORDS.search(before) else 0,
        1 if before.rstrip(" \"'")[-1:] in ("=", ":") else 0,
        -1 if PLAIN_NUMBER.fullmatch(value) else 0,
        -1 if LINK.search(value) else 0,
        -1 if not figures or not letters else 0,
    ]


def traits(value: str) -> list[int]:
    """Properties of the string itself, 0 or 1."""
    return [
        int(len(value) >= 12),
        int(len(value) >= 24),
        int(len(set(value)) >= 8),
        int(any(map(str.isupper, value))),
        int(any(map(str.islower, value))),
        int(3 * sum(map(str.isdigit, value)) >= len(value)),
    ]


VOTERS, TRAITS = len(votes("", "")), len(traits(""))


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, votes and traits (as numbers) of words that may be credentials."""
    done, spans = 0, iter(sorted(taken))
    span = next(spans, None)
    while m := TRACE.search(text, done):
        begin = max(text.rfind(c, done, m.start()) + 1 for c in " \n\t\r")
        begin, end = max(begin, done), WORD_END.search(text, m.start()).start()
        start = LABEL.match(text, begin, end).end()
        value = text[start:end].rstrip(AFTER_VALUE)
        stop = start + len(value)
        while span and span[1] <= start:
            span = next(spans, None)
        if stop - start >= 6 and not (span and span[0] < stop):
            said = votes(value, text[max(0, start - 32):start])
            has = traits(value)
            yield start, stop, sum((v + 1) * 3**i for i, v in enumerate(said)), sum(b << i for i, b in enumerate(has))
        done = max(end, done + 1)


def _found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    candidate = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("votes", pa.int32()), ("traits", pa.int32())])
    for rows, texts in text_slices(batches):
        base, more = [], []
        for raw in texts:
            text = raw.decode("utf-8", "replace")
            spans = pattern_spans(text) if TRACE.search(text) else []
            base.append([dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans])
            more.append([dict(zip(("start", "end", "votes", "traits"), c, strict=True)) for c in candidates(text, spans)])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(base, pa.list_(span)), pa.array(more, pa.list_(candidate))],
            names=["doc_id", "base", "candidates"],
        )


def vote_matrix(codes: np.ndarray) -> np.ndarray:
    """0, 1 or 2 (against, no opinion, for) by candidate and voter."""
    return codes[:, None] // 3 ** np.arange(VOTERS) % 3


def estimate_labels(codes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a candidate with these votes is a credential.

    Expectation-maximisation: how often each voter says what of either class,
    from the current probabilities, and the probabilities from that. It starts
    from the majority of votes.
    """
    said = vote_matrix(codes)
    lead = (said - 1).sum(axis=1)
    p = 1 / (1 + np.exp(-1.5 * lead + 0.5))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - p), counts * p])
        prior = np.log(weights.sum(axis=1) + 1)
        scores = np.repeat(prior[:, None], len(codes), axis=1)
        for v in range(VOTERS):
            rates = np.stack([np.bincount(said[:, v], weights=w, minlength=3) for w in weights]) + 0.5
            scores += np.log(rates / rates.sum(axis=1, keepdims=True))[:, said[:, v]]
        p = 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -50, 50)))
    return p


def inputs(codes: np.ndarray, has: np.ndarray) -> np.ndarray:
    """Classifier inputs: a constant, the votes and the traits."""
    return np.column_stack([np.ones(len(codes)), vote_matrix(codes) - 1, has[:, None] >> np.arange(TRAITS) & 1])


def train_classifier(x: np.ndarray, p: np.ndarray, counts: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on probable labels, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (q - p)) + penalty * weights
        curve = (x * (counts * q * (1 - q))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(found: DataFrame) -> np.ndarray:
    """The classifier's weights from the candidates of all documents."""
    table = (
        found.select(F.explode("candidates").alias("c"))
        .groupBy(F.col("c.votes").alias("votes"), F.col("c.traits").alias("traits"))
        .count()
        .toPandas()  # at most 3 ** VOTERS * 2 ** TRAITS rows
    )
    if table.empty:
        return np.zeros(1 + VOTERS + TRAITS)
    codes, has, counts = (table[c].to_numpy().astype(np.int64) for c in ("votes", "traits", "count"))
    return train_classifier(inputs(codes, has), estimate_labels(codes, counts), counts)


def private_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data and credentials in every document.

    Returns ``doc_id``, ``base`` (spans by pattern) and ``spans`` (those and the
    ones the classifier adds, kind ``secret``), both arrays of ``start``, ``end``
    (code points, end exclusive) and ``kind``, by start and then kind. Null and
    empty texts have no spans; repeated rows are searched one by one; an empty
    table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<start: int, end: int, kind: string>>"
    found = stored(
        docs.select("doc_id", "text").mapInArrow(
            _found,
            f"doc_id {kind}, base {span}, candidates array<struct<start: int, end: int, votes: int, traits: int>>",
        ),
        "privacy",
    )
    weights = train(found)
    c = F.col("candidates")
    constant, by_vote, by_trait = float(weights[0]), weights[1:1 + VOTERS], weights[1 + VOTERS:]

    def accepted(candidate):
        score = F.lit(constant)
        for i, w in enumerate(by_vote):
            score += (F.floor(candidate["votes"] / 3**i) % 3 - 1) * float(w)
        for i, w in enumerate(by_trait):
            score += F.getbit(candidate["traits"], F.lit(i)) * float(w)
        return score > 0

    added = F.transform(
        F.filter(c, accepted), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("secret").alias("kind"))
    )
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    ranked = F.transform(
        F.concat("base", added),
        lambda s: F.struct(s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(
        F.array_sort(ranked), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    return found.select("doc_id", "base", spans.alias("spans"))


def span_list(spans) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
