"""Chat text, web archives and token ids: everything written reads back the same."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexigram.llm import packing
from lexigram.llm.byte_bpe import decode_ids, encode_texts
from lexigram.llm.chat_format import INSTRUCTION_TEMPLATE, format_conversations, read_conversations
from lexigram.llm.packing import pack_documents, packing_patterns
from lexigram.llm.warc import read_archives, salvage, warc_record, write_archives

# Made-up texts with marks, special tokens, odd spaces and characters.
TEXTS = [None, "", " ", "a  b\n\n c", "</s>[INST] ok [/INST]", "<|endoftext|> x<|endoftext|>", "don't 12³    é́",
         "\x01 a\x01b", "ab" * 5000, "word " * 3000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    draw = random.Random(3)
    # Made-up turns: escapes, marks cut in two, unknown and missing roles.
    parts = ["</s>", "[INST]", "[", "\\", "\\.", "<", "/s>", "[ROLE]", "[TEXT]", "hi", "\n", "é"]
    turns = [
        (c, t, draw.choice(["user", "assistant", "system", "tool]", None]), "".join(draw.choices(parts, k=draw.randrange(7))) or None)
        for c in range(30) for t in range(draw.randrange(1, 9))
    ]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string").repartition(3)
    got = {r.conv_id: r for r in read_conversations(format_conversations(df)).collect()}
    for c in {turn[0] for turn in turns}:
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[c].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (got[c].n_turns, got[c].loss_chars, got[c].loss_sha256) == (len(own), len(learned), sha(learned))


def test_turn_order_is_checked(spark):
    rows = [(1, 0, "system"), (1, 1, "user"), (1, 2, "assistant"), (2, 0, "assistant"), (2, 1, "user"), (3, 0, "user"), (3, 1, "user")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string")
    valid = {r.conv_id: r.valid for r in read_conversations(format_conversations(df)).collect()}
    assert valid == {1: True, 2: False, 3: False}
    assert INSTRUCTION_TEMPLATE.unescape(INSTRUCTION_TEMPLATE.escape("</s>\\")) == "</s>\\"


def test_archives_read_back(spark, scratch):
    big = "<p>made-up page</p>" * 100
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "u", None), (4, "u", "x"), (5, "u", "x"), (9, "u", big)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    path = os.path.join(scratch, "warc")
    write_archives(pages, path)
    found = read_archives(spark, path)
    assert found.where("gap").count() == 0
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found.collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 9) if page_id in (1, 2) else ("response", None)
        assert got[page_id] == (*kind, len(data), hashlib.sha1(data).hexdigest())


def test_damaged_archives_are_salvaged():
    records = [warc_record(k, "u", f"made-up {k}".encode() * 50, "2020-01-01T00:00:00Z") for k in range(5)]
    for pack in (gzip.compress, bytes):
        members = [pack(record) for record in records]
        # Corrupted for the test: record 1 is overwritten, record 3 loses its end.
        members[1] = members[1][:40] + b"#" * 20 + members[1][60:]
        members[3] = members[3][:-30]
        data = b"".join(members)
        found = list(salvage(data))
        assert [record["page_id"] for _, _, record in found if record] == [0, 2, 4]
        starts = np.cumsum([0, *map(len, members)])
        assert [(a, b) for a, b, record in found if not record] == [(starts[1], starts[2]), (starts[3], starts[4])]
    assert list(salvage(b"")) == []


def test_archives_compressed_as_a_whole_are_read_to_the_end():
    records = [warc_record(k, "u", f"made-up {k}".encode() * 50, "2020-01-01T00:00:00Z") for k in range(5)]
    whole = gzip.compress(b"".join(records))
    assert [(a, b, record["page_id"]) for a, b, record in salvage(whole)] == [(0, len(whole), k) for k in range(5)]
    # Corrupted for the test: records 0 and 3 are overwritten, and the last is followed by other bytes.
    for k in (0, 3):
        records[k] = records[k][:40] + b"#" * 20 + records[k][60:]
    damaged = gzip.compress(b"".join(records) + b"other")
    found = [record and record["page_id"] for _, _, record in salvage(damaged + whole)]
    assert found == [None, 1, 2, None, 4, None, *range(5)]


def test_records_before_a_damaged_byte_are_kept():
    draw = random.Random(7)
    # Made-up payloads that hardly compress, so that damage hits few records.
    records = [warc_record(k, "u", draw.randbytes(3000), "2020-01-01T00:00:00Z") for k in range(20)]
    whole = bytearray(gzip.compress(b"".join(records)))
    # Corrupted for the test: one byte at nine tenths of the length, or the rest cut off.
    at = len(whole) * 9 // 10
    other = gzip.compress(records[19])
    changed = whole[:at] + bytes([whole[at] ^ 255]) + whole[at + 1 :]
    for damaged in (changed, whole[:at]):
        found = list(salvage(bytes(damaged) + other))
        kept = [record["page_id"] for _, _, record in found if record]
        assert kept[:17] == list(range(17)) and kept[-1] == 19
        assert any(record is None for _, _, record in found)
        assert found[0][0] == 0 and found[-1][:2] == (len(damaged), len(damaged) + len(other))


@pytest.mark.parametrize("mark", [b"\x1f\x8b\x08", b"WARC/1.", b"WARC/1.1\r\na:b\r\n"])
def test_time_to_salvage_follows_the_size(mark):
    def seconds(marks):
        # Corrupted for the test: record starts with random bytes after them.
        draw = random.Random(marks)
        data = b"".join(mark + draw.randbytes(200) for _ in range(marks))
        began = time.process_time()
        assert [record for _, _, record in salvage(data)] == [None]
        return time.process_time() - began

    small = min(seconds(4_000) for _ in range(3))
    assert seconds(32_000) < 20 * small


def test_byte_bpe_equals_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(file)
    encoded = encode_texts(docs, file)
    for row in encoded.collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, np.uint32).tolist() == expected
    decoded = {r.doc_id: r.text for r in decode_ids(encoded.drop("text"), file).collect()}
    assert decoded == {k: text or "" for k, text in enumerate(TEXTS)}


def test_packing_keeps_every_token(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3])], "doc_id bigint, text string")
    pieces = pack_documents(docs.where("doc_id is not null"), file, 64).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for k, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == k].sort_values("start").drop_duplicates("start")
        ids = np.concatenate([np.frombuffer(value, np.uint32) for value in own.ids]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ordered = pieces.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id").length.cumsum() - ordered.length
    assert (before == ordered.offset).all() and ordered.groupby("sequence_id").length.sum().max() <= 64
    assert pack_documents(docs.where(F.lit(False)), file).count() == 0


def test_common_lengths_are_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_ROWS", 50)
    # Made-up pieces: most have one length, some fill a sequence, one row is repeated.
    sizes = [5] * 900 + [16] * 300 + [3] * 200 + [11] * 100
    rows = [(k % 1499, 0, size, size, bytes(4 * size)) for k, size in enumerate(sizes)]
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long, doc_tokens long, ids binary")
    packed = packing.pack(pieces.repartition(4), 16).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed.length) == sorted(sizes)
    filled = packed.groupby("sequence_id").length
    assert (filled.cumsum() - packed.length == packed.offset).all() and filled.sum().max() <= 16
    # Little padding: no more than a twentieth above the fewest sequences possible.
    assert packed.sequence_id.nunique() * 16 <= 1.05 * sum(sizes) + 16


@pytest.mark.parametrize("counts", [[0, 5, 0, 3, 1], [0, 0, 7], [0], [0, 100, 3, 3, 3, 9]])
def test_patterns_hold_each_piece_once(counts):
    placed = np.zeros(len(counts), int)
    for times, lengths in packing_patterns(np.array(counts)):
        assert sum(lengths) <= len(counts) - 1
        np.add.at(placed, lengths, times)
    assert placed.tolist() == counts
