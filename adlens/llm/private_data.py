"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find what is written by the book. A skip-chain conditional random field then
labels the tokens that the patterns leave open. Its nodes are the tokens with a digit or an
@; no other token can be part of such data. Chain edges join neighbours, and skip edges join
tokens further apart that are the same or share their digits or mailbox. Loopy belief propagation over both
makes a number that is clearly a phone number in one place count as one elsewhere. The
patterns' own finds are fixed evidence, and they are what the field is trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: About how many documents the field is trained on at most, drawn by a hash of their text.
TRAINING_DOCUMENTS = 2000
#: How sure the field must be of a token that no pattern found.
SURE = 0.95
ROUNDS = 10

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
TELLING = re.compile(r"[0-9@]")
Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in MAILBOX:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            last = found.end()
            yield 0, start, last
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all that the patterns find, by kind and place."""
    found = list(_emails(text))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


class Graph(NamedTuple):
    """The tokens of a text, what they look like, the labels that patterns give them, and pairs of tokens."""

    places: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _features(token: str) -> list[float]:
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    return [1.0, "@" in token, "." in token, "+" in token, "(" in token or ")" in token, "-" in token, letters > 0,
            letters > digits, token.count(".") == 3, *(digits == n for n in range(1, 5)), 5 <= digits <= 9, 10 <= digits <= 12,
            13 <= digits <= 15, 16 <= digits <= 19, digits > 19, len(token) > digits + letters]


def _alike(token: str) -> str:
    """What similar tokens have in common: the mailbox, or the last digits of a long enough number."""
    digits = re.sub("[^0-9]", "", token)
    return token.partition("@")[0].lower() if "@" in token else digits[-7:] if len(digits) >= 7 else token


def token_graph(text: str, spans: list[Span]) -> Graph | None:
    """The graph of a text, or None if it has no token with a digit or an @."""
    places = [m.span() for m in WORD.finditer(text) if TELLING.search(m[0])]
    if not places:
        return None
    labels = np.full(len(places), OTHER)
    starts = np.array([a for a, _ in places])
    for kind, start, end in spans:
        first = int(np.searchsorted(starts, start, "right")) - 1
        labels[max(first, 0):int(np.searchsorted(starts, end))] = kind
    near = [i for i in range(len(places) - 1) if places[i + 1][0] - places[i][1] == 1]
    last: dict[str, int] = {}
    skip = []
    for i, (a, b) in enumerate(places):
        key = _alike(text[a:b])
        if key in last:
            skip.append((last[key], i))
        last[key] = i
    pairs = lambda found: np.array(found, int).reshape(-1, 2)
    return Graph(places, np.array([_features(text[a:b]) for a, b in places], float), labels,
                 pairs([(i, i + 1) for i in near]), pairs(skip))


class Field(NamedTuple):
    """Potentials: of a label given a token's features, and of the labels of a chain or a skip pair."""

    node: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit_field(graphs: list[Graph], steps: int = 300) -> Field:
    """Trains each kind of potential by itself: node weights by regularised softmax regression,
    pairs by how often two labels meet, against chance."""
    size = len(_features(""))
    if not graphs:
        return Field(np.zeros((size, OTHER + 1)), np.zeros((OTHER + 1, OTHER + 1)), np.zeros((OTHER + 1, OTHER + 1)))
    x, labels = np.concatenate([g.features for g in graphs]), np.concatenate([g.labels for g in graphs])
    goal, weights = np.eye(OTHER + 1)[labels], np.zeros((size, OTHER + 1))
    for _ in range(steps):
        guess = np.exp(x @ weights)
        guess /= guess.sum(axis=1, keepdims=True)
        weights += x.T @ (goal - guess) / len(x) - 1e-3 * weights

    def pair(which: str) -> np.ndarray:
        counts = np.ones((OTHER + 1, OTHER + 1))
        for g in graphs:
            ends = getattr(g, which)
            np.add.at(counts, (g.labels[ends[:, 0]], g.labels[ends[:, 1]]), 1)
        share = counts / counts.sum()
        return np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0)))

    return Field(weights, pair("chain"), pair("skip"))


def marginals(graph: Graph, field: Field) -> np.ndarray:
    """The probability of each label for each token, by loopy belief propagation.

    Tokens that a pattern labelled keep that label. All messages are sent at once in each
    round and damped by half, so that loops settle."""
    own = graph.features @ field.node
    fixed = graph.labels != OTHER
    own[fixed] = np.where(np.eye(OTHER + 1)[graph.labels[fixed]] > 0, 0.0, -30.0)
    ends = np.concatenate([graph.chain, graph.skip])
    if len(ends):
        table = np.concatenate([np.broadcast_to(t, (len(e), *t.shape)) for t, e in ((field.chain, graph.chain), (field.skip, graph.skip))])
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        table = np.exp(np.concatenate([table, table.transpose(0, 2, 1)]))
        back = np.roll(np.arange(len(source)), len(ends))
        sent = np.zeros((len(source), OTHER + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            out = belief[source] - sent[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            new = np.log(np.einsum("es,est->et", out, table))
            sent = (sent + new - new.max(axis=1, keepdims=True)) / 2
        own = own.copy()
        np.add.at(own, target, sent)
    own = np.exp(own - own.max(axis=1, keepdims=True))
    return own / own.sum(axis=1, keepdims=True)


def added_spans(text: str, graph: Graph, field: Field) -> list[Span]:
    """Runs of tokens that the field is sure of and no pattern touches, without outer punctuation."""
    found: list[Span] = []
    belief = marginals(graph, field)
    next_to = set(map(tuple, graph.chain.tolist()))
    before = None
    for i in np.flatnonzero((graph.labels == OTHER) & (belief[:, :OTHER].max(axis=1) >= SURE)).tolist():
        start, end = graph.places[i]
        kind = int(belief[i].argmax())
        core = text[start:end].strip(".,;:!?\"'*#$%&|=<>[]{}")
        start = text.index(core, start)
        if before is not None and (before, i) in next_to and found[-1][0] == kind:
            found[-1] = (kind, found[-1][1], start + len(core))
        else:
            found.append((kind, start, start + len(core)))
        before = i
    return found


def private_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """What the patterns find in ``text``, and what the field adds."""
    base = pattern_spans(text)
    graph = token_graph(text, base)
    return base, added_spans(text, graph, field) if graph else []


def train_field(docs: DataFrame, text_col: str = "text") -> Field:
    """A field trained on a draw of ``TRAINING_DOCUMENTS`` documents, those with any digit or @.

    Copies of a text count once, so the driver gets no more when one is copied often."""
    drawn = F.pmod(F.xxhash64(text_col), F.lit(max(docs.count(), 1))) < TRAINING_DOCUMENTS
    rows = docs.where(drawn & F.col(text_col).rlike("[0-9@]")).select(F.col(text_col).alias("text")).distinct().collect()
    return fit_field([g for r in rows if (g := token_graph(r["text"], pattern_spans(r["text"])))])


def find_private(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, added)`` for every row, both arrays of ``(kind, start, end)`` in code points,
    end exclusive. Null and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [private_spans(t.as_py() or "", field) for t in part.column("text")]
                named = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in f[i]] for f in found], kind) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *named], ["id", "base", "added"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    shape = "array<struct<kind: string, start: bigint, end: bigint>>"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, base {shape}, added {shape}")
            .withColumnRenamed("id", id_col))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with the name of its kind in place of each span; overlapping spans are one."""
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= last:
            parts += [text[last:start], f"<{KINDS[kind].upper()}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mask_private(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` masked. Null texts stay null."""
    @F.pandas_udf(T.StringType())
    def mask(texts):
        return texts.map(lambda t: masked(t, sum(private_spans(t, field), [])), na_action="ignore")

    return docs.withColumn(text_col, mask(F.col(text_col)))
