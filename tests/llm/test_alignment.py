"""Token groups against a byte-by-byte comparison of both tokenizers. All texts are made up for the test."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adlens.llm import alignment
from adlens.llm.alignment import align_tokens, load_encoder, rate_links, shared_ends

ODD = [None, "", " ", "a", "\n\n  two  spaces\t", "<|endoftext|> and </s> <s>", "has ▁ the blank sign", "naïve café 汉字かな 😀‍",
       "nul \x00 byte", "x" * 5000, " ", "tail "]


@pytest.fixture(scope="module")
def encoders():
    return load_encoder("byte_bpe_50k.json"), load_encoder("piece_bpe_32k.model")


def expected(text, left, right):
    if not text:
        return []
    model, sp, whole = left, right, b" " + text.encode()
    ids = model.encode(" " + text, add_special_tokens=False).ids
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable}
    for k, b in enumerate(b for b in range(256) if b not in printable):
        byte[chr(256 + k)] = b
    rows = [[(i, bytes(byte[c] for c in model.id_to_token(i))) for i in ids],
            [(i, bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode())
             for i in sp.encode(text)]]
    if any(b"".join(b for _, b in r) != whole for r in rows):
        return []
    ends = []
    for row in rows:
        at, found = 0, {}
        for i, b in row:
            at += len(b)
            found[at] = i
        ends.append(found)
    groups, before = [], 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append(tuple(tuple(i for e, i in side.items() if before < e <= end) for side in ends))
        before = end
    return groups


def test_groups_match_a_walk_over_the_bytes(spark, encoders):
    folder = os.environ["TOKENIZER_DIR"]
    model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    sp = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("etaoin shrdlu,.\nEé汉 ") for _ in range(rng.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, groups string")
    aligned = align_tokens(docs, *encoders).cache()
    got = {r["doc_id"]: [tuple(tuple(map(int, side.split(","))) for side in g.split("|")) for g in r["groups"].split(";") if g] for r in aligned.collect()}
    want = {k: expected(t, model, sp) for k, t in enumerate(texts)}
    assert got == want
    assert {r["doc_id"]: (r["n_left"], r["n_right"]) for r in aligned.collect()} == {
        k: tuple(sum(len(g[side]) for g in groups) for side in (0, 1)) for k, groups in want.items()}

    links = {k: [(a[-1], b[-1]) for a, b in groups] for k, groups in want.items()}
    counts = Counter(x for row in links.values() for x in row)
    highest = {b: max(n for (_, c), n in counts.items() if c == b) for _, b in counts}
    rated = rate_links(aligned.select("doc_id", "links")).collect()
    assert {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in rated} == {
        k: (sum(counts[x] == highest[x[1]] for x in row), sum(counts[x] for x in row)) for k, row in links.items()}


@pytest.mark.parametrize("steps", [1, 2, 7, 1000])
def test_pieces_of_the_merge_find_all_shared_ends(steps):
    rng = np.random.default_rng(steps)
    for sizes in [(0, 0), (0, 5), (9, 0), (40, 90), (300, 300)]:
        left, right = (np.sort(rng.choice(400, n, replace=False)) for n in sizes)
        a, b = shared_ends(left, right, steps)
        assert left[a].tolist() == right[b].tolist() == sorted(set(left.tolist()) & set(right.tolist()))


def test_empty_tables_and_repeated_rows(spark, encoders):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two")], "doc_id int, text string")
    assert len({tuple(map(str, r["groups"])) for r in align_tokens(docs, *encoders).collect()}) == 1
    none = align_tokens(docs.limit(0), *encoders).select("doc_id", "links")
    assert rate_links(none).count() == 0


def test_long_runs_of_white_space(encoders):
    """Runs of a million signs, before a word and at the end, get the IDs that the public encoder gives them."""
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 1_000_001 + "a", "one" + " \n" * 500_000 + "x y", "one" + "\n" * 300_000, "a" + "\u3000" * 200_000 + "\nb" + " " * 150_000]
    encode, _ = alignment._opened(encoders[0])
    for text, ids in zip(texts, encode(texts)):
        assert ids == model.encode(" " + text, add_special_tokens=False).ids
