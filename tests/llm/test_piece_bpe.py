"""SentencePiece encoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lexigram.llm.piece_bpe import Normalizer, PieceBpe, decode_pieces, encode_pieces, message_fields
from lexigram.llm.words import text_bytes

import pyarrow as pa

# Made-up texts with odd spaces, marks, rare characters and control pieces' names.
TEXTS = [None, "", " ", "   ", "\n", "a  b\n\n c ", " x", "▁a▁ b", "<s> x</s><0x0A>", "don't 12³ é́", "ა日本\U0001f600 \x00",
         "ab" * 5000, "word " * 3000, "a" * 997]


def random_texts(count: int) -> list[str]:
    draw = random.Random(5)
    letters = ["a", "b", "the", "ing", " ", "  ", "\t", "\n", "　", "é", "é", "ﬁ", "①", "カ", "ﾞ", "ｶ", "Å", "한", "日", "½", "​", "▁", "."]
    return ["".join(draw.choices(letters, k=draw.randrange(12))) for _ in range(count)]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("extra", [True, False])
def test_normalisation_equals_the_library(rule, extra):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=extra
    )
    spec = next(value for number, value in message_fields(library.serialized_model_proto()) if number == 3)
    texts = [text or "" for text in TEXTS] + random_texts(3000)
    data, offsets = text_bytes(pa.array(texts))
    normal, source, rows, ends = Normalizer(spec)(data, offsets)
    for k, text in enumerate(texts):
        expected, places = library.normalize(text, with_offsets=True)
        own = normal[rows[k] : rows[k + 1]].tobytes().decode()
        assert own == expected, repr(text)
        if not expected:
            continue
        # The library counts characters where this counts bytes.
        begins = [*(source[rows[k] : rows[k + 1]][(normal[rows[k] : rows[k + 1]] & 0xC0) != 0x80] - offsets[k]).tolist(), int(ends[k] - offsets[k])]
        assert [len(text.encode()[:at].decode()) for at in begins] == list(places), repr(text)


def test_pieces_and_their_spans_equal_the_library(spark, model_file):
    texts = TEXTS + random_texts(500)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = [(k, text, "mine", "kept") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, IDS string, lang string").repartition(3)
    encoded = encode_pieces(docs, model_file)
    assert encoded.columns == ["doc_id", "text", "ids", "lang", "bounds"]
    for row in encoded.collect():
        text = row.text or ""
        ids, at = (np.frombuffer(value, np.uint32).tolist() for value in (row.ids, row.bounds))
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        spans = [(piece.begin, piece.end) for piece in library.encode(text, return_type="proto").pieces]
        assert [*zip(at[1:-2], at[2:-1])] == spans
        assert (at[0], at[-1]) == (0, len(text.encode()))
    decoded = {row.doc_id: row.text for row in decode_pieces(encoded.drop("text"), model_file).collect()}
    assert decoded == {k: library.decode(library.encode(text or "")) for k, text in enumerate(texts)}


def test_any_ids_are_decoded_like_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    draw = random.Random(6)
    # Made up: mostly byte pieces, which rarely form characters, and control ids anywhere.
    rows = [(k, [draw.choice([draw.randrange(259), draw.randrange(32000), 29871]) for _ in range(draw.randrange(9))]) for k in range(500)]
    packed = [(k, bytearray(np.array(ids, np.uint32).tobytes())) for k, ids in rows]
    decoded = decode_pieces(spark.createDataFrame([*packed, (-1, None)], "doc_id bigint, ids binary"), model_file)
    assert {row.doc_id: row.text for row in decoded.collect()} == {-1: "", **{k: library.decode(ids) for k, ids in rows}}


def test_tables_without_rows_and_without_marks(spark, model_file):
    docs = spark.createDataFrame([(1, "made-up text"), (1, "made-up text"), (None, None)], "doc_id bigint, text string")
    assert encode_pieces(docs.where(F.lit(False)), model_file).count() == 0
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = encode_pieces(docs, model_file, begin=False, end=False).collect()
    assert sorted(np.frombuffer(row.ids, np.uint32).tolist() for row in found) == sorted([[], *[library.encode("made-up text")] * 2])


def test_other_models_are_refused(model_file):
    with open(model_file, "rb") as file:
        model = file.read()
    # Corrupted for the test: without its pieces, the model has no byte pieces.
    with pytest.raises(ValueError):
        PieceBpe(model[-1000:][model[-1000:].index(b"\x12") :])
