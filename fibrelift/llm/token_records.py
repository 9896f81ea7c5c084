"""Token ids of a corpus in record files, with an index beside them for reads in any order.

A file is a row of frames: the length of a record (8 bytes), its masked CRC-32C (4), the record, its masked
CRC-32C (4), all little-endian. A record holds the ids of one document, 2 bytes each if the vocabulary allows,
else 4. Readers that know this framing can read the files one after another without the index.

The index is a table with one row for each record: its file, offset and size. Only files named there count, so a
task that is repeated after the loss of an executor leaves nothing behind that a reader would see. Shuffled
reads shuffle the index and fetch by offset.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fibrelift.llm.checksums import masked_checksums
from fibrelift.llm.frames import read_table, written
from fibrelift.llm.word_hashes import SPACED, WordHasher, bytes_except, pieces, row_runs, text_bytes
from fibrelift.session import checkpoint_root

#: Different parts of texts whose ids a task remembers, at least.
REMEMBERED = 1_000_000
#: Bytes in front of a record and behind it.
HEAD, TAIL = 12, 4
#: Bytes that are read from a file together.
SPAN = 8 << 20
#: ``start`` counts the ids that stand before a record in its file.
INDEX = "part int, file string, doc_id long, offset long, bytes long, start long, n_tokens long"


class WordEncoder:
    """Ids of texts, for a vocabulary that lower-cases texts and drops whitespace.

    No token of such a vocabulary reaches over whitespace, or from a letter to a comma. So texts are split there
    and each different part is encoded once. Texts with a special token in them are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the parallelism
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "$^."
        self.known: dict[int, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        code = "H" if self.dtype.itemsize == 2 else "I"
        # Words of plain letters are split no further and stay as they are, lower-cased; only the vocabulary matters.
        simple = [text.isascii() and text.isalpha() for text in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, s in zip(texts, simple) if not s], add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        return [array(code, [token.id for token in tokenize(t.lower())] if s else next(others).ids).tobytes() for t, s in zip(texts, simple)]

    def _ids_of(self, hashes: np.ndarray, texts: pa.Array) -> list[bytes]:
        """Ids of different parts, most of them remembered from earlier texts."""
        keys = hashes.tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        self.known.update(zip([keys[i] for i in new], self._encode(texts.take(pa.array(new, pa.int64())).to_pylist())))
        return [self.known[key] for key in keys]

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as bytes; NULL has none."""
        texts = pc.fill_null(texts, "")
        for a, b in row_runs(texts):
            some = texts.slice(a, b - a)
            whole = pc.match_substring_regex(some, self.special, ignore_case=True)
            plain = pc.if_else(whole, "", some)
            words = _PARTS(plain)
            distinct, at, number = np.unique(words.hashes, return_index=True, return_inverse=True)
            parts = self._ids_of(distinct, pieces(text_bytes(plain)[0], words.starts[at], words.ends[at]))
            ids = np.frombuffer(b"".join(parts), dtype=self.dtype)
            sizes = np.array([len(part) for part in parts], dtype=np.int64) // self.dtype.itemsize
            starts = (np.cumsum(sizes) - sizes)[number]
            sizes = sizes[number]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
            limits = ends[words.first].tolist()
            for i, is_whole in enumerate(whole.to_pylist()):
                yield self._encode([some[i].as_py()])[0] if is_whole else ids[limits[i]:limits[i + 1]].tobytes()


_PARTS = WordHasher(SPACED, left=~bytes_except(ascii_letters), right=~bytes_except(".,;:!?"))


@cache
def _encoder(path: str) -> WordEncoder:
    """One for each Python worker, so what it remembers serves later tasks too."""
    return WordEncoder(path)


def framed(records: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The frames of records of an even number of bytes, not 0, and where each frame starts."""
    sizes = np.array([len(r) for r in records], dtype="<u8")
    ends = np.cumsum(sizes.astype(np.int64)) // 2
    data = masked_checksums(np.frombuffer(b"".join(records), dtype="<u2"), np.append(0, ends[:-1]), ends).astype("<u4").tobytes()
    at = np.arange(len(records)) * 4
    lengths = masked_checksums(sizes.view("<u2"), at, at + 4).astype("<u4").tobytes()
    head = sizes.tobytes()
    frames = b"".join(part for i, record in enumerate(records)
                      for part in (head[8 * i:8 * i + 8], lengths[4 * i:4 * i + 4], record, data[4 * i:4 * i + 4]))
    steps = sizes.astype(np.int64) + HEAD + TAIL
    return frames, np.cumsum(steps) - steps


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every text, with ``end_id`` behind them, and return the index, a written table.

    Records lie in ascending order of ``doc_id``, over all files in order of ``part``; rows without an id come first,
    and rows with the same id are ordered by a hash of their text. NULL texts are empty: their record is ``end_id``
    alone. ``folder`` has to be one that all executors can write to.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        end = np.array([end_id], dtype=encode.dtype).tobytes()
        part = TaskContext.get().partitionId()
        file, at, before = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.records", 0, 0
        system, path = fs.FileSystem.from_uri(file)
        system.create_dir(path.rpartition("/")[0])
        with system.open_output_stream(path) as out:
            for batch in batches:
                records = [ids + end for ids in encode(batch["text"])]
                frames, offsets = framed(records)
                out.write(frames)
                n_bytes = np.array([len(r) for r in records])
                sizes = n_bytes // len(end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(records), pa.int32()), pa.array([file] * len(records)), batch["doc_id"], pa.array(offsets + at), pa.array(n_bytes),
                     pa.array(np.cumsum(sizes) - sizes + before), pa.array(sizes)],
                    names=["part", "file", "doc_id", "offset", "bytes", "start", "n_tokens"])
                at, before = at + len(frames), before + int(sizes.sum())

    key = F.xxhash64(text)
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), key.alias("key"))
               .repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key"))
    return written(ordered.select("doc_id", "text").mapInArrow(write, INDEX), "token-index")


def unframed(frames: bytes, offsets: np.ndarray) -> list[bytes]:
    """The records whose frames start at ``offsets``; stops if a checksum is wrong."""
    data = np.frombuffer(frames, dtype="<u2")
    at = offsets // 2
    sizes = np.stack([data[at + k].astype(np.int64) << (16 * k) for k in range(4)]).sum(axis=0) if len(at) else at
    for first, last in ((at, at + 4), (at + HEAD // 2, at + (HEAD + sizes) // 2)):
        if (last > len(data) - 2).any() or (masked_checksums(data, first, last) != data[last] + (data[last + 1].astype(np.uint32) << 16)).any():
            raise ValueError("damaged record")
    return [frames[o + HEAD:o + HEAD + n] for o, n in zip(offsets.tolist(), sizes.tolist())]


def read_records(index: DataFrame) -> DataFrame:
    """The rows of ``index`` with ``ids``, read from the files: 4 bytes for each id, little-endian.

    The index may be filtered and in any order. Records that follow each other in a file are read together.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch["file"].dictionary_encode().indices.to_numpy()
            offsets = batch["offset"].to_numpy()
            ends = offsets + batch["bytes"].to_numpy() + HEAD + TAIL
            breaks = np.flatnonzero((files[1:] != files[:-1]) | (offsets[1:] != ends[:-1])) + 1
            for first, last in pairwise([0, *breaks.tolist(), len(files)]):
                system, path = fs.FileSystem.from_uri(batch["file"][first].as_py())
                with system.open_input_file(path) as source:
                    while first < last:
                        to = max(first + 1, int(np.searchsorted(ends[first:last], offsets[first] + SPAN)) + first)
                        records = unframed(source.read_at(int(ends[to - 1] - offsets[first]), int(offsets[first])), offsets[first:to] - offsets[first])
                        part = batch.slice(first, to - first)
                        widths = part["bytes"].to_numpy() // part["n_tokens"].to_numpy()
                        ids = [np.frombuffer(r, dtype=f"<u{w}").astype("<u4").tobytes() for r, w in zip(records, widths.tolist())]
                        yield part.append_column("ids", pa.array(ids, pa.binary()))
                        first = to

    return index.mapInArrow(read, f"{INDEX}, ids binary")


def document_token_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` and read them back: place and checksum of each document's ids."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    folder = f"{checkpoint_root(spark)}/token-records-{uuid.uuid4().hex}"
    index = write_records(read_table(spark, data_dir, "documents"), folder, path, end_id=2)
    # One row for each file.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = read_records(index).select("part", "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return (found.join(files.select("part", before.alias("before")), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))
