"""SentencePiece encoding and decoding of whole columns.

An Aho-Corasick automaton over all pieces reports, in one pass over the text, every piece
that ends at each character. Each report relaxes the best score of that position, so the
pass is also the Viterbi search for the segmentation with the highest total score.
Characters without a piece are written as byte pieces, so decoding gives back the exact text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from adlens.llm.words import pieces as text_pieces

BLANK = "▁"
KEPT_WORDS = 1 << 18


class Vocabulary(NamedTuple):
    """Pieces by ID, their log-probabilities, and the IDs of the 256 bytes."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    bytes: tuple[int, ...]
    usable: tuple[bool, ...]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    Some files hold merge ranks instead of log-probabilities. Those become the logarithm of
    a frequency that falls with the rank, by Zipf's law."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usable = tuple(not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids)
    raw = np.array([model.get_score(i) for i in ids])
    ranked = bool(np.all(raw == np.round(raw))) and raw.min() < -1000
    scores = -np.log(2.7 - raw) - np.log(np.log(len(raw))) if ranked else raw
    return Vocabulary(tuple(model.id_to_piece(i) for i in ids), tuple(scores.tolist()),
                      tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)), usable)


@lru_cache(maxsize=2)
def encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """A function from a text to its piece IDs. It remembers the words it has met, up to a bound."""
    automaton = ahocorasick.Automaton()
    known = [i for i, ok in enumerate(vocabulary.usable) if ok]
    for i in known:
        automaton.add_word(vocabulary.pieces[i], (len(vocabulary.pieces[i]), vocabulary.scores[i], i))
    automaton.make_automaton()
    unknown = min(vocabulary.scores[i] for i in known) - 10
    matches, to_bytes = automaton.iter, vocabulary.bytes

    def segment(word: str) -> tuple[int, ...]:
        best, back = [0.0], [(0, -1)]
        for end, (length, score, piece) in matches(word):
            while len(best) <= end + 1:
                best.append(best[-1] + unknown)
                back.append((1, -1))
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], back[end + 1] = total, (length, piece)
        back += [(1, -1)] * (len(word) + 1 - len(back))
        found, at = [], len(word)
        while at:
            length, piece = back[at]
            found += [piece] if piece >= 0 else [to_bytes[b] for b in reversed(word[at - 1].encode())]
            at -= length
        return tuple(reversed(found))

    # No piece goes on past a blank or a line end, so what lies between them is segmented alone.
    joint = [vocabulary.pieces[i] for i in known]
    inner = any(re.search(f"[^{BLANK}]{BLANK}", p) for p in joint)
    line = "" if any("\n" in p for p in joint) else "\n"
    words = re.compile("(?s).+" if inner else f"{BLANK}*[^{BLANK}{line}]+|{BLANK}+|\n+").findall
    memory: dict[str, tuple[int, ...]] = {}

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        for k, part in enumerate(text.split(BLANK)):
            if k:
                ids += [to_bytes[b] for b in BLANK.encode()]  # the blank sign itself, as bytes
            part = (" " * (not k) + part).replace(" ", BLANK) if text else ""
            for word in words(part):
                if (found := memory.get(word)) is None:
                    if len(memory) >= KEPT_WORDS:
                        memory.clear()
                    found = segment(word)
                    if len(word) < 100:
                        memory[word] = found
                ids += found
        return ids

    return encode


def _with(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in schema if f.name != name] + [T.StructField(name, kind)])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the piece IDs of each text, which replace a column of that name.

    A null text has null IDs, an empty one has none."""
    schema = _with(docs.schema, ids_col, T.ArrayType(T.IntegerType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            for part in text_pieces(batch, text_col):
                flat, ends = [], [0]
                for text in part.column(text_col):
                    flat.append(np.array(encode(text.as_py() or ""), np.int32))
                    ends.append(ends[-1] + len(flat[-1]))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(flat)),
                                               mask=part.column(text_col).is_null())
                yield _filled(part, ids_col, ids, schema)

    return docs.mapInArrow(run, schema)


def decode_texts(rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of each list of piece IDs, which replaces a column of that name.

    Null IDs have a null text. Bytes that are no UTF-8 become replacement characters."""
    schema = _with(rows.schema, text_col, T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {i: bytes([b]) for b, i in enumerate(vocabulary.bytes)}
        table = pa.array([own.get(i, p.replace(BLANK, " ").encode() if ok else b"")
                          for i, (p, ok) in enumerate(zip(vocabulary.pieces, vocabulary.usable))], pa.binary())
        for batch in batches:
            ids = batch.column(ids_col)
            lists = pa.ListArray.from_arrays(_starts(ids), table.take(ids.flatten()))
            joined = pc.if_else(ids.is_null(), None, pc.binary_join(lists, b""))
            try:
                texts = pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)
            except pa.ArrowInvalid:
                texts = pa.array([None if b is None else b.decode(errors="replace")[1:] for b in joined.to_pylist()], pa.string())
            yield _filled(batch, text_col, texts, schema)

    return rows.mapInArrow(run, schema)


def _starts(lists: pa.ListArray) -> pa.Array:
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.cumsum([0, *lengths]), pa.int32())


def _filled(batch: pa.RecordBatch, name: str, values: pa.Array, schema: T.StructType) -> pa.RecordBatch:
    columns = [values if f.name == name else batch.column(f.name) for f in schema]
    return pa.RecordBatch.from_arrays(columns, [f.name for f in schema])
