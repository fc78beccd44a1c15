"""Token ids of whole corpora in packed binary files.

An id takes as many bits as the vocabulary needs, so eight ids fill whole
bytes and any of them is found by arithmetic. A file holds blocks of packed
ids, then an index: the documents' ids and ends, and where each block begins.
``TokenFile`` reads any stretch of ids from it, also through ``numpy.memmap``.

Spark's text writer writes the files, as it works on every store and commits
whole tasks only. It puts a line end behind each block, which the index
allows for, and gives the files the ending ``.txt``.
"""

from __future__ import annotations

import os
import re
import string
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.text import stored
from gavel.session import fresh_work_path

#: Ids in a block. A multiple of eight, so that a block ends with a byte.
BLOCK_IDS = 65_536
#: Bytes of text that make up a file.
FILE_TEXT_BYTES = 64_000_000
#: Characters of text that are encoded together.
GROUP_CHARS = 2_000_000
#: The id behind each document's last one.
END_ID = 0
MAGIC = b"GTOK"
#: Numbers of documents, blocks and ids, bits of an id, magic, line end.
TRAILER = "<QQQB4sc"

#: Stands between texts that are cut together. No UTF-8 text holds it.
BETWEEN = b"\xff"
#: What a byte can be to the places where texts are cut.
LETTER, DIGIT, SIGN, QUOTE, WIDE, SPACE, BREAK, WIDE_BLANK, EDGE = range(9)
BLANKS = (SPACE, BREAK, WIDE_BLANK)
#: Whether a byte begins a letter of two bytes, or one of two signs among them.
STARTS_LETTER = np.isin(np.arange(256), list(b"\xc3\xc4\xc5\xc6\xc7\xc8\xc9\xd0\xd1"))
WIDE_BLANKS = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: A word that byte-level tokenizers don't split before they encode it.
WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc9\xd0\xd1][\x80-\xbf])+")


def _kinds() -> np.ndarray:
    kinds = np.full(256, SIGN, np.uint16)
    kinds[128:] = WIDE
    kinds[list(string.ascii_letters.encode())] = LETTER
    kinds[list(string.digits.encode())] = DIGIT
    kinds[list(b"\t\n\v\f\r")] = BREAK
    kinds[[*b"' ", *BETWEEN]] = QUOTE, SPACE, EDGE
    return kinds


def _cut(before: int, here: int, after: int) -> bool:
    """Whether byte-level tokenizers surely split a text in front of ``here``.

    They keep a word with the space before it, a run of blanks without its last
    one if more text follows, and a quote with some letters behind it.
    """
    if EDGE in (before, here):
        return True
    if here in BLANKS:
        return before not in BLANKS or (here != WIDE_BLANK and after not in (*BLANKS, EDGE))
    if before in BLANKS:
        return before == BREAK
    return before != here and WIDE not in (before, here) and (before, here) not in ((QUOTE, LETTER), (QUOTE, SIGN), (SIGN, QUOTE))


KINDS = _kinds()
CUTS = np.array([_cut(i >> 8, i >> 4 & 15, i & 15) for i in range(9 << 8)])
#: The characters by which byte-level tokenizers name the 256 bytes.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = "".join(chr(b if b in PRINTED else 256 + sum(other not in PRINTED for other in range(b))) for b in range(256))


def split_texts(texts: list[bytes]) -> pa.DictionaryArray:
    """The parts of all texts in order, with ``BETWEEN`` behind each text."""
    data = BETWEEN.join([b"", *texts, b""])
    codes = np.frombuffer(data, np.uint8)
    kinds = KINDS[codes]
    if not all(map(bytes.isascii, texts)):
        first = np.flatnonzero(STARTS_LETTER[codes])
        first = first[(codes[first] != 0xC3) | (codes[first + 1] & 0xDF != 0x97)]  # the signs \xd7 and \xf7
        kinds[first] = kinds[first + 1] = LETTER
        for match in WIDE_BLANKS.finditer(data):
            kinds[match.start() : match.end()] = WIDE_BLANK
    starts = 1 + np.flatnonzero(CUTS[kinds[:-2] << 8 | kinds[1:-1] << 4 | kinds[2:]])
    offsets = np.concatenate([starts, [len(data) - 1, len(data)]]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers).dictionary_encode()


class Encoder:
    """Texts to ids as little-endian unsigned 32-bit integers.

    A byte-level tokenizer splits a text before it encodes the parts, so each
    different part is encoded once and remembered. Others get whole texts.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self._forget()
        self.remembered = remembered
        splits = repr(self.tokenizer.pre_tokenizer) == "ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=True)"
        # Special tokens are searched for in the whole text, before it is split.
        self.special = [str(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_parts = splits and self.tokenizer.normalizer is None

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part of a text. Plain words go to the tokenizer's
        model at once, the others in one call through all its steps."""
        others = [part for part in parts if not WORD.fullmatch(part)]
        encoding = self.tokenizer.encode([part.decode() for part in others], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        cuts = (4 * np.searchsorted(np.array(encoding.word_ids), np.arange(len(others) + 1))).tolist()
        known = {part: ids[start:stop] for part, start, stop in zip(others, cuts, cuts[1:], strict=False)}
        tokenize = self.tokenizer.model.tokenize

        def word(part: bytes) -> bytes:
            found = [token.id for token in tokenize(charmap_decode(part, "strict", BYTE_NAMES)[0])]
            return struct.pack(f"<{len(found)}I", *found)

        return [known[part] if part in known else word(part) for part in parts]

    def _ids_of(self, parts: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of different parts, of which new ones are encoded and remembered."""
        if len(self.parts) > self.remembered:
            self._forget()
        new = parts.filter(pc.invert(pc.is_in(parts, value_set=self.parts)))
        if len(new):
            self.parts = pa.concat_arrays([self.parts, new])
            self.ids = pa.concat_arrays([self.ids, pa.array(self._encode_parts(new.to_pylist()), pa.binary())])
        return self.ids.take(pc.index_in(parts, value_set=self.parts))

    def _forget(self) -> None:
        self.parts, self.ids = pa.array([BETWEEN]), pa.array([b""])

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [not self.by_parts or any(token in text for token in self.special) for text in texts]
        if all(whole):
            return [self._whole(text) for text in texts]
        parts = split_texts([b"" if as_whole else text.encode() for text, as_whole in zip(texts, whole, strict=True)])
        _, offsets, ids = self._ids_of(parts.dictionary).take(parts.indices).buffers()
        edge = pc.index(parts.dictionary, BETWEEN).as_py()
        ends = np.frombuffer(offsets, np.int32)[np.flatnonzero(parts.indices.to_numpy() == edge)].tolist()
        ids = ids.to_pybytes() if ids else b""
        return [self._whole(text) if as_whole else ids[start:end] for text, as_whole, start, end in zip(texts, whole, [0, *ends], ends, strict=False)]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One per worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return Encoder(tokenizer_json)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` of each id, one after another."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    return np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - bits :]).tobytes()


def unpack(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of packed bytes."""
    if bits == 16:
        return data[: 2 * n].view(">u2").astype("<u4")
    wide = np.zeros((n, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(data, count=n * bits).reshape(n, bits)
    return np.packbits(wide).view(">u4").astype("<u4")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, str]]]:
    """Documents in groups of ``GROUP_CHARS`` characters; a longer text is one of its own."""
    group, n_chars = [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            group.append((doc_id.as_py(), text.as_py()))
            n_chars += len(group[-1][1])
            if n_chars > GROUP_CHARS:
                yield group
                group, n_chars = [], 0
    if group:
        yield group


class TokenFile:
    """A file's documents and ids. ``data`` is an array of its bytes, which may
    be a ``numpy.memmap``: only the index and the ids asked for are read."""

    def __init__(self, data: np.ndarray):
        self.data = data
        n_docs, n_blocks, self.n_ids, self.bits, magic, _ = struct.unpack(TRAILER, data[-struct.calcsize(TRAILER) :].tobytes())
        if magic != MAGIC:
            raise ValueError("not a token file")
        end = len(data) - struct.calcsize(TRAILER)
        numbers = np.frombuffer(data[end - 8 * (2 * n_docs + n_blocks) : end].tobytes(), "<i8")
        self.doc_ids, self.ends, self.offsets = np.split(numbers, [n_docs, 2 * n_docs])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop``, without the rest of their blocks."""
        found = []
        for block in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS)):
            first = max(start - block * BLOCK_IDS, 0)
            last = min(stop - block * BLOCK_IDS, BLOCK_IDS)
            group = first // 8  # eight ids take as many bytes as an id has bits
            at = self.offsets[block] + group * self.bits
            end = self.offsets[block] + -(-last * self.bits // 8)
            found.append(unpack(self.data[at:end], last - group * 8, self.bits)[first - group * 8 :])
        return np.concatenate(found) if found else np.empty(0, "<u4")

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, place and token ids, in order."""
        start = 0
        for doc_id, end in zip(self.doc_ids.tolist(), self.ends.tolist(), strict=True):
            yield doc_id, start, self.ids(start, end)
            start = end


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, file_text_bytes: int = FILE_TEXT_BYTES) -> None:
    """Encode ``text`` and write the ids under ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is a file of the tokenizers library, by default the byte-level
    one in the folder TOKENIZER_DIR. A null text is empty, and an empty text has
    the end id only. Rows without ``doc_id`` are left out. Rows that share one
    are all written, next to each other. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer or default_tokenizer()).read_text(encoding="utf-8")
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ordered = texts.repartitionByRange(1 + n_bytes // file_text_bytes, "doc_id").sortWithinPartitions("doc_id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids, ends, offsets, held, n_held, n_ids, offset = [], [], [], [], 0, 0, 0

        def packed(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal offset
            data = pack(ids, encode.bits)
            offsets.append(offset)
            offset += len(data) + 1
            return row(data)

        def row(data: bytes) -> pa.RecordBatch:
            return pa.record_batch([pa.array([data], pa.binary())], ["block"])

        for group in groups(batches):
            for (doc_id, _), data in zip(group, encode.encode([text for _, text in group]), strict=True):
                ids = np.frombuffer(data + end, "<u4")
                n_ids += len(ids)
                doc_ids.append(doc_id)
                ends.append(n_ids)
                held.append(ids)
                n_held += len(ids)
            ids = np.concatenate(held)
            whole = n_held // BLOCK_IDS * BLOCK_IDS
            yield from (packed(ids[at : at + BLOCK_IDS]) for at in range(0, whole, BLOCK_IDS))
            held, n_held = [ids[whole:]], n_held - whole
        if n_held:
            yield packed(np.concatenate(held))
        if doc_ids:
            index = np.array(doc_ids + ends + offsets, "<i8").tobytes()
            # The writer adds the line end that closes the trailer.
            yield row(index + struct.pack(TRAILER, len(doc_ids), len(offsets), n_ids, encode.bits, MAGIC, b"\n")[:-1])

    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``file``, ``doc_id``, ``place``, the ids of the file
    before it, and ``ids``, its own as little-endian unsigned 32-bit integers."""
    schema = "file string, doc_id long, place long, ids binary"
    names = [column.split()[0] for column in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in ((name, content) for batch in batches for name, content in zip(*batch.columns, strict=True)):
            if not len(content.as_buffer()):
                continue
            rows, n_held = [], 0
            for doc_id, place, ids in TokenFile(np.frombuffer(content.as_buffer(), np.uint8)).documents():
                rows.append((name.as_py(), doc_id, place, ids.tobytes()))
                n_held += len(ids)
                if n_held > 64 * BLOCK_IDS:
                    yield pa.record_batch([pa.array(column) for column in zip(*rows, strict=True)], names)
                    rows, n_held = [], 0
            if rows:
                yield pa.record_batch([pa.array(column) for column in zip(*rows, strict=True)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def with_starts(documents: DataFrame) -> DataFrame:
    """``documents`` (``file, doc_id, place, n_tokens``) with ``start``, the ids
    of all documents before it. Files are ordered by their first document."""
    files = documents.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return documents.join(before, "file").withColumn("start", F.col("before") + F.col("place")).drop("before")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids, read the files back, and say where each
    document's ids are, how many, and their checksum."""
    path = fresh_work_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    read = read_token_files(spark, path).select("file", "doc_id", "place", n_tokens, F.crc32("ids").alias("ids_crc32"))
    return with_starts(stored(read, "token-places")).select("doc_id", "start", "n_tokens", "ids_crc32")
