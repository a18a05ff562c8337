"""Tests for token files, using the tokenizers and zstandard libraries as references."""

import io
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firsttry.llm import encoding
from firsttry.llm.encoding import TokenEncoder
from firsttry.llm.seekable import TokenFileReader, TokenFileWriter
from firsttry.llm.token_files import TokenLayout, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_colliding_columns,
)

BYTE_LEVEL, WORD_LEVEL = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
)
FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\u3000aé中😀1.'",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
DOCUMENTS = [np.arange(n, 2 * n) for n in range(1, 40)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(BYTE_LEVEL)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(Path(BYTE_LEVEL).read_text(), parse_special_tokens=True)


@pytest.fixture
def stored():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=2, frame_bytes=100)
    for doc_id, ids in enumerate(DOCUMENTS):
        writer.add(doc_id, ids)
    writer.finish()
    return bytearray(stream.getvalue())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoded.ids for encoded in expected]


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_BYTES", 100)
    for text in (generate_text(50, seed) for seed in range(3)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_special_tokens_can_be_encoded_as_plain_text():
    literal_encoder = TokenEncoder(
        Path(BYTE_LEVEL).read_text(), parse_special_tokens=False
    )
    assert len(literal_encoder.encode(pa.array(["<|endoftext|>"]))[0]) > 1


@pytest.mark.parametrize(("file", "end_id"), [(BYTE_LEVEL, 2), (WORD_LEVEL, 70_000)])
def test_round_trip_orders_documents_by_id(spark, tmp_path, file, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300_000, 0),
        *(generate_text(40, seed) for seed in range(60)),
    ]
    rows = [(None, "no id"), *((3 * i - 9, text) for i, text in enumerate(texts))]
    rows += [(2**40, "twice")] * 2
    layout = TokenLayout(end_id, frame_bytes=500, file_tokens=1000)
    write_token_files(
        with_colliding_columns(make_corpus(spark, rows[::-1])),
        str(tmp_path),
        file,
        layout,
    )

    reference = Tokenizer.from_file(file)
    ids_per_doc = [
        [*reference.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    starts = list(accumulate(map(len, ids_per_doc), initial=0))
    expected = [
        (row[0], start, ids) for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    actual = read_token_files(spark, str(tmp_path)).sort("start").collect()
    assert list(map(tuple, actual)) == expected

    subset = (
        read_token_files(spark, str(tmp_path), doc_ids=[0, 1, 90])
        .sort("start")
        .collect()
    )
    assert list(map(tuple, subset)) == [row for row in expected if row[0] in (0, 90)]


def test_ignores_files_from_failed_attempts(spark, tmp_path, stored):
    write_token_files(make_corpus(spark, []), str(tmp_path), BYTE_LEVEL, TokenLayout(2))
    (tmp_path / "files").mkdir(exist_ok=True)
    (tmp_path / "files" / "tokens-000000-0000-abandoned.zst").write_bytes(stored)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_standard_zstd_reader_decompresses_token_stream(stored):
    reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(stored), read_across_frames=True
    )
    assert (
        np.frombuffer(reader.read(), "<u2").tolist()
        == np.concatenate(DOCUMENTS).tolist()
    )


def test_corruption_is_detected_and_other_frames_stay_readable(stored):
    stored[20] ^= 1
    reader = TokenFileReader(io.BytesIO(stored))
    assert next(reader.documents([30])).tolist() == DOCUMENTS[30].tolist()
    with pytest.raises(ValueError, match="damaged"):
        next(reader.documents([0]))
    with pytest.raises(ValueError, match="seek table"):
        TokenFileReader(io.BytesIO(stored[:-1]))
