"""Test BPE encoding and decoding against the reference `tokenizers` library."""

from __future__ import annotations

import os
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from opsight.llm import bpe
from opsight.llm.queries import bpe_round_trip
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    read_rows,
    get_table_folder,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c'.aes1½é漢🙂",
    "  ",
    "'s",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|",
    "the",
    "aaaa",
]
texts = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_FILE}"
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer(**bpe.read_tokenizer())


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_ids(library, text: str | None) -> bytes:
    return pack_ids(library.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, database=None, max_examples=600)
@given(batch=st.lists(texts, min_size=1, max_size=5))
def test_encode_matches_reference_and_round_trips(library, tokenizer, batch):
    _, ids = tokenizer.encode(pa.array(batch))
    assert ids.to_pylist() == [expected_ids(library, text) for text in batch]
    assert tokenizer.decode(ids) == batch


def test_encodes_long_runs_vocabulary_and_unicode_planes(library, tokenizer):
    characters = [
        chr(code) for code in range(1, 0x34000, 7) if not 0xD800 <= code < 0xE000
    ]
    batch = [fragment * 20_001 for fragment in ("a", "-", " ", "0", "ab")]
    batch += [library.decode(list(range(50_000))), "'s".join(characters)]
    _, ids = tokenizer.encode(pa.array(batch))
    assert ids.to_pylist() == [expected_ids(library, text) for text in batch]


def test_long_pretokens_are_not_cached_across_batches(tokenizer):
    tokenizer.encode(pa.array(["z" * 10_000]))
    tracemalloc.start()
    try:
        for length in range(10_001, 10_021):
            tokenizer.encode(pa.array(["z" * length]))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 100_000


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference(library, tokenizer, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert tokenizer.decode(pa.array([pack_ids(ids)])) == [expected]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_handles_edge_cases_and_conflicting_columns(spark, library):
    result = bpe.decode(
        bpe.encode(
            with_conflicting_columns(create_docs_df(spark, make_edge_case_rows()))
        )
    ).collect()
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        assert row.token_ids == expected_ids(library, row.text)
        assert (row.decoded, row.n_tokens) == (row.text or "", len(row.token_ids) / 4)


def test_handles_empty_input(spark):
    assert bpe.encode_and_decode(create_docs_df(spark, [])).collect() == []


def test_sample_corpus_round_trips(spark, library):
    actual = collect_by_id(bpe_round_trip(spark, get_table_folder()))
    for row in read_rows("documents"):
        ids = expected_ids(library, row["text"])
        digests = [sha256(data).hexdigest() for data in (ids, row["text"].encode())]
        assert tuple(actual[row["doc_id"]]) == (row["doc_id"], len(ids) / 4, *digests)
