"""Personal data in texts: exact patterns, completed by a skip-chain random field.

Four patterns find e-mail addresses, IP addresses, card and phone numbers.
Other mentions of the same data often break the pattern, such as a phone
number without its country code. So all tokens with digits or an @ form a
conditional random field per document: neighbours are linked, and so are
distant tokens with equal or similar content. Pattern matches are fixed
evidence, and loopy message passing carries their labels along the links, so
that mentions of one thing are labelled alike throughout a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickweave.llm.tables import documents, text_or_empty

KINDS = ("email", "ip", "card", "phone")
TRAIN_DOCUMENTS = 3000  # about so many documents, chosen by hash, teach the weights
TRAIN_TOKENS = 30_000   # and at most so many of their tokens
CONFIDENT = 0.95        # marginal probability at which a token is added

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can't start inside a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
MARK = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            end = m.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[Span]:
    """Pattern matches by kind, then start; ends are exclusive code points."""
    if not MARK.search(text):
        return []
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = "".join(DIGIT.findall(m[0]))
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(DIGIT.findall(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


class Field:
    """The tokens of a text with a digit or @, their links and their fixed labels.

    Label 0 is no personal data, others are KINDS in order. ``links`` has token
    pairs and, for each, whether they are neighbours (0) or alike (1).
    """

    def __init__(self, text: str, base: list[Span]):
        self.spans: list[tuple[int, int]] = []
        end = 0
        while m := MARK.search(text, end):
            start = m.start()
            while start > end and not text[start - 1].isspace():
                start -= 1
            end = m.end()
            while end < len(text) and not text[end].isspace():
                end += 1
            while not text[start].isalnum() and text[start] not in "+(@":
                start += 1
            last = end
            while not text[last - 1].isalnum() and text[last - 1] not in ")@":
                last -= 1
            self.spans.append((start, last))
        self.labels = np.zeros(len(self.spans), int)
        self.fixed = np.zeros(len(self.spans), bool)
        starts = np.array([a for a, _ in self.spans])
        ends = np.array([b for _, b in self.spans])
        for kind, a, b in base:
            i, j = np.searchsorted(ends, a, "right"), np.searchsorted(starts, b, "left")
            self.labels[i:j] = KINDS.index(kind) + 1
            self.fixed[i:j] = True
        self.features = np.array([self._features(text[a:b]) for a, b in self.spans])
        links, mentions = [], {}
        for i, (a, b) in enumerate(self.spans):
            if i and not text[self.spans[i - 1][1]:a].strip():
                links.append((i - 1, i, 0))
            # Alike: the same token, or the same last seven digits however written.
            token, digits = text[a:b].lower(), "".join(DIGIT.findall(text[a:b]))
            for key in {token if len(token) > 3 else "", "#" + digits[-7:] if len(digits) >= 7 else ""} - {""}:
                mentions.setdefault(key, []).append(i)
        for same in mentions.values():
            links += [(a, b, 1) for a, b in zip(same, same[1:])]
            # Evidence reaches each mention at once, not only from one to the next.
            at = next((n for n, i in enumerate(same) if self.fixed[i]), None)
            if at is not None:
                links += [(same[at], i, 1) for n, i in enumerate(same) if abs(n - at) > 1 and not self.fixed[i]]
        self.links = np.array(links, int).reshape(-1, 3)

    @staticmethod
    def _features(token: str) -> list[int]:
        digits, others = len(DIGIT.findall(token)), len(token) - len(DIGIT.findall(token))
        letters = sum(c.isalpha() for c in token)
        return [1, "@" in token, digits == 0, 1 <= digits <= 3, 4 <= digits <= 7, 8 <= digits <= 15, digits > 15,
                others == 0, letters > 0, letters > digits, "-" in token, "(" in token, "+" in token,
                token.count(".") == 3, 0 < token.count(".") < 3]

    def neighbour_labels(self) -> np.ndarray:
        """For each token, kind of link and label: how many linked tokens have it."""
        counts = np.zeros((len(self.spans), 2, len(KINDS) + 1))
        for a, b in ((0, 1), (1, 0)):
            np.add.at(counts, (self.links[:, a], self.links[:, 2], self.labels[self.links[:, b]]), 1)
        return counts


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class Weights:
    """Token weights for each feature and label, and the pull of the two kinds of links."""

    def __init__(self, features: np.ndarray, neighbours: np.ndarray, labels: np.ndarray,
                 steps: int = 400, rate: float = 0.5, decay: float = 1e-3):
        """Fitted by pseudo-likelihood: each token's label given those of its links."""
        self.tokens = np.zeros((15, len(KINDS) + 1))
        self.links = np.array([1.0, 1.0])
        truth = np.eye(len(KINDS) + 1)[labels]
        for _ in range(steps if len(labels) else 0):
            scores = features @ self.tokens + np.einsum("nkl,k->nl", neighbours, self.links)
            gap = truth - _softmax(scores)
            self.tokens += rate * (features.T @ gap / len(labels) - decay * self.tokens)
            self.links += rate * (np.einsum("nkl,nl->k", neighbours, gap) / len(labels) - decay * self.links)
        self.links = np.maximum(self.links, 0)  # linked tokens attract or ignore each other


def marginals(field: Field, weights: Weights) -> np.ndarray:
    """Label probabilities of each token, by loopy message passing until the messages settle.

    Should they swing instead, ever smaller steps bring them to rest.
    """
    own = field.features @ weights.tokens
    own[field.fixed] = -1e3
    own[field.fixed, field.labels[field.fixed]] = 0
    own -= own.max(axis=1, keepdims=True)
    source = np.concatenate([field.links[:, 0], field.links[:, 1]])
    target = np.concatenate([field.links[:, 1], field.links[:, 0]])
    pull = np.exp(np.tile(weights.links[field.links[:, 2]], 2))[:, None]
    back = np.roll(np.arange(len(source)), len(source) // 2)  # the same link the other way
    messages = np.zeros((len(source), own.shape[1]))
    step, rounds = 0.5, 0
    while len(source) and step > 1e-4:
        belief = own.copy()
        np.add.at(belief, target, messages)
        given = _softmax(belief[source] - messages[back])
        new = np.log(given * (pull - 1) + 1)  # of pull for the same label and 1 for others
        new -= new.max(axis=1, keepdims=True)
        if np.abs(new - messages).max() < 1e-4:
            break
        messages += step * (new - messages)
        rounds += 1
        if rounds % (100 + len(field.spans)) == 0:  # time enough for a label to cross the text
            step /= 2
    np.add.at(own, target, messages)
    return _softmax(own)


def added_spans(text: str, base: list[Span], weights: Weights) -> list[Span]:
    """Spans beyond the patterns' that the field is confident about; neighbours of one kind join."""
    if not base:
        return []  # nothing to be consistent with
    field = Field(text, base)
    if field.fixed.all():
        return []
    chance = marginals(field, weights)
    label = chance.argmax(axis=1)
    found: list[Span] = []
    joined = {int(b) for a, b, alike in field.links if not alike and label[a] == label[b] and not field.fixed[a]}
    for i in np.flatnonzero(~field.fixed & (label > 0) & (chance.max(axis=1) >= CONFIDENT)).tolist():
        start, end = field.spans[i]
        kind = KINDS[label[i] - 1]
        if i in joined and found and found[-1][0] == kind and found[-1][2] == field.spans[i - 1][1]:
            start = found.pop()[1]
        found.append((kind, start, end))
    return [span for span in found if _possible(text, *span)]


def _possible(text: str, kind: str, start: int, end: int) -> bool:
    """A whole card number has to pass its check digit; shortened mentions have none."""
    digits = "".join(DIGIT.findall(text[start:end]))
    return kind != "card" or len(digits) < 16 or luhn(digits)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            if base := base_spans(text):
                field = Field(text, base)
                near = field.neighbour_labels().reshape(len(field.spans), -1)
                rows += np.column_stack([field.labels, field.features, near]).astype(float).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["values"])


def learn(docs: DataFrame) -> Weights:
    """Weights from the pattern matches of a bounded sample of documents."""
    buckets = 1 << 20
    share = min(buckets, buckets * TRAIN_DOCUMENTS // max(1, docs.count()) + 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) < share).select(text_or_empty().alias("text"))
    rows = [r["values"] for r in sample.mapInArrow(_examples, "values array<double>").limit(TRAIN_TOKENS).collect()]
    values = np.array(rows, float).reshape(len(rows), -1) if rows else np.zeros((0, 26))
    return Weights(values[:, 1:16], values[:, 16:].reshape(len(values), 2, len(KINDS) + 1), values[:, 0].astype(int))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find(docs: DataFrame, weights: Weights | None = None) -> DataFrame:
    """doc_id, the number of pattern matches of each kind, base_spans and spans of every row.

    Spans read ``kind:start:end``, joined by commas, by kind and then start.
    ``spans`` also has those that the random field adds. Null and empty texts
    have none; repeated rows are searched one by one; other columns are
    ignored; an empty table gives an empty result.
    """
    model = weights or learn(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, bases, everything = [], [], []
            for text in batch["text"]:
                text = text.as_py()
                base = base_spans(text)
                kinds = [kind for kind, _, _ in base]
                counts.append([kinds.count(kind) for kind in KINDS])
                bases.append(_joined(base))
                everything.append(_joined(sorted(base + added_spans(text, base, model),
                                                 key=lambda s: (KINDS.index(s[0]), s[1]))))
            columns = np.array(counts, np.int64).reshape(-1, len(KINDS)).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c.copy()) for c in columns], pa.array(bases, pa.string()),
                 pa.array(everything, pa.string())],
                ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_spans", "spans"])

    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")).mapInArrow(
        run, f"doc_id bigint, {counts}, base_spans string, spans string")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping ones, the first."""
    parts, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(parts) + text[end:]


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` and ``n_chars`` set anew; a null text stays null."""
    model = learn(docs)

    @F.pandas_udf(StringType())
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            base = base_spans(text) if text else []
            return redacted(text, base + added_spans(text, base, model)) if base else text
        return pd.Series([one(t) for t in texts], dtype=object)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), clean("text").alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length(F.coalesce("clean", F.lit(""))).cast("bigint")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def pii_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: pattern matches by kind, their digest, and all spans."""
    return find(documents(spark, data_dir)).select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
