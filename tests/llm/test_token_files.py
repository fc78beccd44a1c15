"""Token files against the tokenizer itself, and packed ids against plain ones."""

from __future__ import annotations

import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm import token_files
from gavel.llm.token_files import BLOCK_IDS, Encoder, TokenFile

#: Made up for the test: blanks of all kinds, contractions, accents, symbols, a control string, a long text.
TEXTS = [
    None, "", " ", "it's  a\n\n test\t x y  z", "cafés naïve éa 12ab \U0001f600\U0001f600 'll don't", "x" * 5000,
    "before <|endoftext|> after", "\x1c a\x1f\x85b \x00", " ".join(f"word{i * i % 9973}," for i in range(40_000)), "same", "same",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_files.default_tokenizer())


def expected(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_parts_give_the_ids_of_the_whole(tokenizer):
    encoder = Encoder(Path(token_files.default_tokenizer()).read_text(encoding="utf-8"), remembered=50)
    assert encoder.by_parts
    odd = "".join(chr(c) for c in range(1, 0x3400) if re.search(r"\s|\W", chr(c)))
    mixed = [f"a{x} {x}b{x}{x} 'S{x}1  {x}" for x in odd]
    texts = [*(text or "" for text in TEXTS), *mixed]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == expected(tokenizer, text)[:-1], text


def test_texts_are_cut_where_the_tokenizer_cuts(tokenizer):
    encoder = Encoder(Path(token_files.default_tokenizer()).read_text(encoding="utf-8"))
    characters = [*"ab1' \n\t.-_éß×÷ж中\u0301²’\x1cª½ʰ\u0482\xa0\x85\u2003\u3000", "'s", "'re", "  "]
    texts = ["".join(picked) for picked in np.random.default_rng(7).choice(characters, (5000, 9))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected(tokenizer, text)[:-1], text


def test_a_word_is_encoded_once_whatever_follows_it():
    parts = token_files.split_texts(["ein müder, müder. müder! müder2".encode(), b"it's"]).dictionary.to_pylist()
    assert parts == [b"ein", " müder".encode(), b",", b".", b"!", b"2", b"\xff", b"it", b"'s"]


def test_other_tokenizers_get_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    ids = Tokenizer.from_file(path).encode("Some  Words here", add_special_tokens=False).ids
    assert not encoder.by_parts and np.frombuffer(encoder.encode(["Some  Words here"])[0], "<u4").tolist() == ids


@pytest.mark.parametrize("bits", [1, 5, 15, 16, 17, 32])
def test_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    assert np.array_equal(token_files.unpack(np.frombuffer(packed, np.uint8), 1003, bits), ids)


def test_files_hold_every_document(spark, tokenizer, tmp_path):
    rows = [(10 * i - 30, text, "x") for i, text in enumerate(TEXTS)] + [(20, "a repeated id", "y"), (None, "no id", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3)
    path = str(tmp_path / "ids")
    token_files.write_token_files(frame, path, file_text_bytes=100_000)
    ordered = sorted(((i, text or "") for i, text, _ in rows if i is not None))
    plain = [(i, expected(tokenizer, text)) for i, text in ordered]

    n_tokens = (F.octet_length("ids") / 4).cast("long")
    read = token_files.with_starts(token_files.read_token_files(spark, path).withColumn("n_tokens", n_tokens))
    got = [(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read.orderBy("start").collect()]
    starts = np.cumsum([0] + [len(ids) for _, ids in plain]).tolist()
    assert got == [(i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for (i, ids), start in zip(plain, starts)]

    files = [TokenFile(np.memmap(p)) for p in Path(path).glob("part-*") if p.stat().st_size]
    assert len(files) > 1
    long = max(files, key=lambda file: file.n_ids)
    everything = long.ids(0, long.n_ids)
    assert long.n_ids > BLOCK_IDS
    for start, stop in ((0, 0), (3, 4), (BLOCK_IDS - 1, BLOCK_IDS + 2), (BLOCK_IDS, BLOCK_IDS), (17, long.n_ids)):
        assert np.array_equal(long.ids(start, stop), everything[start:stop])


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read_token_files(spark, path).count() == 0
