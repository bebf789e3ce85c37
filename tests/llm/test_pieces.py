"""SentencePiece encoding: exact round trips, and segmentations no other one beats."""

from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.pieces import BLANK, decode_texts, encode_texts, encoder, load_vocabulary


@lru_cache
def vocabulary():
    return load_vocabulary()


def spelled(ids):
    """The text of piece IDs, worked out piece by piece."""
    own = {i: bytes([b]) for b, i in enumerate(vocabulary().bytes)}
    return b"".join(own.get(i) or vocabulary().pieces[i].replace(BLANK, " ").encode() for i in ids).decode()[1:]


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n▁ab")), max_size=60))
def test_texts_come_back_exactly(text):
    assert spelled(encoder(vocabulary())(text)) == text


def test_no_segmentation_scores_higher():
    v = vocabulary()
    score = {p: s for p, s, ok in zip(v.pieces, v.scores, v.usable) if ok}

    @lru_cache(None)
    def best(rest):
        return 0.0 if not rest else max(score[rest[:k]] + best(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in score)

    for text in ("internationally", "the cat sat on the mat", "unbelievable rereading"):
        found = sum(v.scores[i] for i in encoder(v)(text))
        assert abs(found - best(BLANK + text.replace(" ", BLANK))) < 1e-6


def test_columns_and_odd_rows(spark):
    texts = ["plain words", "", None, "日本語 and 🙂", "x" * 50_000, "a▁b", "plain words"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, token_ids string")
    encoded = encode_texts(docs, vocabulary())
    rows = {r["id"]: r for r in decode_texts(encoded.drop("text"), vocabulary()).collect()}
    assert [rows[i]["text"] for i in range(len(texts))] == texts
    assert rows[1]["token_ids"] == [] and rows[2]["token_ids"] is None
    assert encode_texts(docs.limit(0), vocabulary()).count() == 0
