"""Personal data found by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The field then labels what the patterns leave open: other long numbers, and
repeats of a mailbox name without its domain. Its nodes are these candidates
and the pattern matches of one document, in order. Neighbours share a
potential, and so do distant candidates with the same key (the last seven
digits, or the mailbox name); loopy message passing carries the label of
``+1 (555) 010-4477`` to a later ``010-4477``. Pattern matches keep their
labels. All weights come from counts over the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: outside, then the kinds.
LABELS = ("other", *KINDS)

_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![A-Za-z0-9_])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9_])")
_DIGIT = re.compile(r"[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # kind's place in KINDS, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    after, at = 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        name = len(before) - len(before.rstrip(_MAILBOX))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield 0, at - name, domain.end()
        after = domain.end() if domain else at + 1
        at = text.find("@", after)


def pattern_spans(text: str) -> list[Span]:
    """Pattern matches by kind, then start."""
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NO_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                spans.append((3, *m.span()))
    return spans


@dataclass(frozen=True)
class Node:
    """A candidate; ``label`` is 0 where no pattern matched."""

    start: int
    end: int
    label: int
    key: str
    shape: str


def _shape(part: str) -> tuple[str, str]:
    """Key and shape of a candidate: what repeats share, and what its look tells."""
    if "@" in part:
        return part.partition("@")[0].lower(), "mailbox"
    digits = _NO_DIGIT.sub("", part)
    if len(digits) < 7:
        return part, "short"
    size = "7-8" if len(digits) < 9 else "9-12" if len(digits) < 13 else "13-19" if len(digits) < 20 else "20+"
    marks = "".join(c for c in " (.-" if c in part)
    return digits[-7:], f"{size}{marks}{'*' if len(digits) > 12 and luhn(digits) else ''}"


def _numbers(text: str):
    """Long numbers; one too long for any kind is taken apart at its spaces."""
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() < 20 or len(_NO_DIGIT.sub("", m[0])) < 20:
            yield m.span()
            continue
        for part in re.finditer(r"[^ ]+", m[0]):
            if len(part[0]) >= 7:
                yield m.start() + part.start(), m.start() + part.end()


def document_nodes(text: str, spans: list[Span]) -> list[Node]:
    """Pattern matches and open candidates of a text, in order."""
    nodes = [Node(s, e, kind + 1, *_shape(text[s:e])) for kind, s, e in spans]
    taken = sorted((s, e) for _, s, e in spans)
    found = list(_numbers(text)) if _DIGIT.search(text) else []
    names = {n.key for n in nodes if n.label == 1 and len(n.key) >= 5 and not n.key.isalpha()}
    if names:
        words = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        again = re.compile(rf"(?<![A-Za-z0-9._%+-])(?:{words})(?![A-Za-z0-9_%+@-])", re.I | re.A)
        found += [m.span() for m in again.finditer(text)]
    at, last = 0, 0
    for start, end in sorted(found):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start < last or at < len(taken) and taken[at][0] < end:
            continue
        last, part = end, text[start:end]
        key, shape = (part.lower(), "mailbox?") if part.lower() in names else _shape(part)
        nodes.append(Node(start, end, 0, key, shape))
    return sorted(nodes, key=lambda n: (n.start, n.end, n.label))


def _repeats(nodes: list[Node]):
    """Places of each candidate and the one before it with the same key."""
    seen: dict[str, int] = {}
    for i, node in enumerate(nodes):
        if node.key in seen:
            yield seen[node.key], i
        seen[node.key] = i


@dataclass
class EntityField:
    """Weights of the field, from counts of labels, neighbours and repeats."""

    counts: dict[str, int] = field(default_factory=dict)
    #: Count that "other" has for each shape before any is seen.
    outside: float = 10.0
    #: Marginal probability from which an open candidate is reported.
    sure: float = 0.8
    rounds: int = 10

    @staticmethod
    def observations(nodes: list[Node]) -> list[str]:
        """What one document adds to the counts."""
        linked = {i for pair in _repeats(nodes) for i in pair}
        out = [f"shape {n.shape} {n.label}" for i, n in enumerate(nodes) if n.label or i not in linked]
        out += [f"next {a.label} {b.label}" for a, b in pairwise(nodes)]
        return out + [
            f"repeat {int(nodes[a].label == nodes[b].label)}"
            for a, b in _repeats(nodes) if nodes[a].label and nodes[b].label
        ]

    def _shape_weights(self, shape: str) -> np.ndarray:
        n = np.array([self.counts.get(f"shape {shape} {k}", 0) for k in range(len(LABELS))], float)
        n += 0.5
        n[0] += self.outside
        return np.log(n / n.sum())

    def _next_weights(self) -> np.ndarray:
        size = len(LABELS)
        n = np.array([[self.counts.get(f"next {a} {b}", 0) + 1.0 for b in range(size)] for a in range(size)])
        ratio = n * n.sum() / (n.sum(1, keepdims=True) * n.sum(0, keepdims=True))
        return np.clip(np.log(ratio), -1, 1)

    def _repeat_weights(self) -> np.ndarray:
        same, other = (self.counts.get(f"repeat {k}", 0) + 1 for k in (1, 0))
        return np.eye(len(LABELS)) * max(0.0, math.log(same / other * (len(LABELS) - 1)))

    def added_spans(self, nodes: list[Node]) -> list[Span]:
        """Open candidates that the field labels as personal data."""
        if all(n.label for n in nodes):
            return []
        own = np.array([self._shape_weights(n.shape) for n in nodes])
        for i, node in enumerate(nodes):
            if node.label:
                own[i] = np.where(np.arange(len(LABELS)) == node.label, 0.0, -50.0)
        follow, repeat = self._next_weights(), self._repeat_weights()
        edges = [(a, a + 1, follow) for a in range(len(nodes) - 1)]
        edges += [(a, b, repeat) for a, b in _repeats(nodes)]
        if not edges:
            belief = own
        else:
            source = np.array([e[0] for e in edges] + [e[1] for e in edges])
            target = np.array([e[1] for e in edges] + [e[0] for e in edges])
            weight = np.array([e[2] for e in edges] + [e[2].T for e in edges])
            back = np.roll(np.arange(len(source)), len(edges))
            message = np.zeros((len(source), len(LABELS)))
            for _ in range(self.rounds):
                belief = own.copy()
                np.add.at(belief, target, message)
                sent = np.logaddexp.reduce((belief[source] - message[back])[:, :, None] + weight, axis=1)
                message = (message + sent - sent.max(1, keepdims=True)) / 2
            belief = own.copy()
            np.add.at(belief, target, message)
        share = np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])
        best = share.argmax(1)
        return [
            (int(k) - 1, n.start, n.end)
            for n, k, p in zip(nodes, best, share.max(1), strict=True)
            if not n.label and k and p >= self.sure
        ]


def fit_entity_field(docs: DataFrame, text: str = "text") -> EntityField:
    """Counts over all documents; their number is bounded by the kinds of shapes, not by rows."""

    @F.arrow_udf("array<string>")
    def observe(texts: pa.Array) -> pa.Array:
        return pa.array(
            [EntityField.observations(document_nodes(t, pattern_spans(t))) if t else [] for t in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    seen = docs.select(F.explode(observe(text)).alias("seen")).groupBy("seen").count()
    return EntityField(dict(map(tuple, seen.collect())))


def _text_spans(text: str, model: EntityField) -> tuple[list[Span], list[Span]]:
    """Pattern matches of a text, and these with what the field adds."""
    matches = pattern_spans(text)
    return matches, sorted(matches + model.added_spans(document_nodes(text, matches)))


def _masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind, overlapping ones together."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, model: EntityField, text: str = "text", out: str = "found") -> DataFrame:
    """``docs`` with a struct column ``out`` of two arrays of (kind, start, end).

    ``base`` holds the pattern matches, ``spans`` these and what the field
    adds, both by kind as in ``KINDS``, then start. Places are code points,
    ends exclusive. A NULL or empty text has none.
    """
    spans_type = "array<struct<kind:string,start:int,end:int>>"
    item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<base:{spans_type},spans:{spans_type}>")
    def find(texts: pa.Array) -> pa.Array:
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]
        base, every = [], []
        for t in texts.to_pylist():
            matches, spans = _text_spans(t or "", model)
            base.append(named(matches))
            every.append(named(spans) if len(spans) > len(matches) else base[-1])
        return pa.StructArray.from_arrays([pa.array(base, item), pa.array(every, item)], ["base", "spans"])

    return docs.withColumn(out, find(text))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are replaced together under the name of the first. All
    rows and other columns stay; a NULL text stays NULL.
    """
    model = fit_entity_field(docs, text)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([_masked(t, _text_spans(t, model)[1]) if t else t for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text, mask(text))
