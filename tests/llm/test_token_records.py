"""Record files of token ids: exact round trips, the framing byte by byte, and damaged files."""

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fibrelift.llm.checksums import masked_checksums
from fibrelift.llm.token_records import WordEncoder, framed, read_records, unframed, write_records

PATH = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
SCHEMA = "doc_id long, text string, file string, offset string"


def masked(data):
    """Masked CRC-32C, bit by bit."""
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
    crc = state ^ 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_framing_is_the_one_of_record_files():
    pick = random.Random(2)
    records = [pick.randbytes(2 * n) for n in (1, 2, 3, 4, 5, 31, 32, 33, 700)]
    frames, offsets = framed(records)
    plain = b"".join(struct.pack("<QI", len(r), masked(struct.pack("<Q", len(r)))) + r + struct.pack("<I", masked(r)) for r in records)
    assert frames == plain
    assert unframed(frames, offsets) == records
    assert unframed(frames, offsets[::-2]) == records[::-2]
    for at in (3, 9, 20, len(frames) - 1):
        with pytest.raises(ValueError):
            unframed(frames[:at] + bytes([frames[at] ^ 1]) + frames[at + 1:], offsets)


def test_known_checksum():
    data = np.frombuffer(b"123456781234567812", dtype="<u2")
    assert masked_checksums(data, np.array([0, 4]), np.array([4, 8])).tolist() == [masked(b"12345678")] * 2


def test_words_give_the_ids_of_whole_texts():
    pick = random.Random(6)
    parts = ["don't", "it's", "'s", "''", "A", "Ab", "É", "é", "ß", "İ", "Σ", "9", "10", ",", ".", "!?", "...", "…", " ", "\n", " ", "　", "<|endoftext|>",
             "<|ENDOFTEXT|>", "|>", "_", "日本", "🙂", "́"]
    tokenizer, encode = Tokenizer.from_file(PATH), WordEncoder(PATH)
    texts = ["".join(pick.choices(parts, k=pick.randrange(9))) for _ in range(4000)]
    for text, ids in zip(texts, encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, encode.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert list(encode(pa.array([None, ""], pa.string()))) == [b"", b""]


def test_round_trip_in_order_and_shuffled(spark, scratch_dir):
    pick = random.Random(8)
    texts = [" ".join(f"word{pick.randrange(500)}" for _ in range(pick.randrange(200))) for _ in range(300)] + [None, "", "\n", "long text, " * 50000]
    rows = [(i * 3, t, "mine", "mine") for i, t in enumerate(texts)] + [(None, "no id", None, None), (6, "same id", None, None), (9, texts[3], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    index = write_records(docs, f"file://{scratch_dir}/records", PATH, end_id=2)
    tokenizer = Tokenizer.from_file(PATH)
    want = {}
    for doc_id, text, *_ in rows:
        want.setdefault(doc_id, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    for asked in (index, index.orderBy(F.rand(1)), index.where("doc_id % 2 = 0 or doc_id is null")):
        found = {}
        for row in read_records(asked).collect():
            found.setdefault(row.doc_id, []).append(np.frombuffer(row.ids, "<u4").tolist())
            assert row.n_tokens == len(found[row.doc_id][-1])
        assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items() if k in found}
        assert len(found) >= len(want) // 2
    placed = [r.doc_id for r in index.orderBy("part", "offset").collect()]
    assert placed == sorted(placed, key=lambda i: (i is not None, i))


def test_no_documents(spark, scratch_dir):
    index = write_records(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/records", PATH, end_id=2)
    assert read_records(index).count() == 0
