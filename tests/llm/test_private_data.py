"""Personal data: the patterns against plain searches, and what the field adds. All data is made up for the test."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.private_data import (KINDS, find_private, fit_field, mask_private, passes_luhn, pattern_spans,
                                     private_spans, token_graph)

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                yield KINDS.index(kind), *m.span()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "1", "25", "255", "4111111111111111", "+1", " ", "-", "(", ")", "é", "b.c", "_"]), max_size=25))
def test_patterns_match_plain_searches(parts):
    text = "".join(parts)
    assert pattern_spans(text) == list(plain_spans(text))


def texts():
    number = lambda k: f"({200 + k % 700}) 555-{1000 + k * 7 % 9000}"
    return [f"please call +1 {number(k)} or write to person{k}@mail.example.com about version 2.0 of {1900 + k % 100}" for k in range(200)]


def test_a_number_known_elsewhere_in_the_text_is_found_again():
    field = fit_field([token_graph(t, pattern_spans(t)) for t in texts()])
    text = "call +1 (212) 555-0199 today. " + "word " * 50 + "again: (212) 555-0199 in 1999, version 2.0"
    base, added = private_spans(text, field)
    assert base == [(3, 5, 22)]
    assert {text[a:b] for _, a, b in added} <= {"(212) 555-0199", "555-0199", "(212)"} and added
    assert private_spans("version 2.0 of 1999 has 12 parts", field) == ([], [])


def test_columns_and_odd_rows(spark):
    field = fit_field([])
    rows = [(1, "a@b.cd and 10.0.0.1"), (2, None), (3, ""), (4, "9" * 100_000), (5, "🙂 a@b.cd")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in find_private(docs, field).collect()}
    assert found == {1: [("email", 0, 6), ("ip", 11, 19)], 2: [], 3: [], 4: [], 5: [("email", 2, 8)]}
    masked = {r["doc_id"]: r["text"] for r in mask_private(docs, field).collect()}
    assert masked[1] == "<EMAIL> and <IP>" and masked[2] is None and masked[5] == "🙂 <EMAIL>"


def test_a_million_characters_without_a_space_take_seconds():
    began = time.perf_counter()
    text = "汉" * 1_000_000
    assert token_graph(text, []) is None and len(token_graph(text + " a1", []).labels) == 1
    assert time.perf_counter() - began < 10
