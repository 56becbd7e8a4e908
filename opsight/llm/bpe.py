"""Byte-level BPE using dynamic programming over prefixes. IDs match the tokenizers library.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that encoding their concatenated bytes yields the same two tokens. Each prefix
therefore has exactly one possible last token: of the Aho-Corasick matches ending at that position,
the one compatible with the last token of the preceding prefix. Following these back-pointers from
the end reconstructs the encoding in linear time.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Sequence
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, normalizers

from opsight.llm import arrays
from opsight.llm.columns import valid_text
from opsight.llm.frames import with_computed_columns

DEFAULT_FILE = "byte_bpe_50k.json"

_CACHED_PIECES = _CACHED_PAIRS = 2**18
# Longer pieces rarely repeat, and caching them would let memory grow with a task's input size.
_MAX_CACHED_LENGTH = 64
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that the byte-level pre-tokenizer groups with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_ENCODED_SCHEMA = "n_tokens long, token_ids binary"


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `n_tokens` and `token_ids` (packed little-endian uint32 values).

    `tokenizer_file` is a byte-level BPE model in the tokenizers library's JSON format and defaults
    to `DEFAULT_FILE` in `TOKENIZER_DIR`. No special tokens are added, but any already in the text
    map to their IDs. Null text is treated as empty. Rows are independent, so no shuffle is needed.
    """
    broadcast = _broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    return with_computed_columns(
        docs, valid_text(), _ENCODED_SCHEMA, lambda: Tokenizer(**broadcast.value).encode
    )


def decode(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode `token_ids` into `decoded`, treating null as empty and skipping unknown IDs."""
    broadcast = _broadcast_tokenizer(df.sparkSession, tokenizer_file)

    def make_decoder():
        tokenizer = Tokenizer(**broadcast.value)
        return lambda token_ids: [tokenizer.decode(token_ids)]

    return with_computed_columns(
        df, coalesce("token_ids", lit(b"")), "decoded string", make_decoder
    )


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Apply `encode` then `decode`, using one Python worker per task rather than two."""
    broadcast = _broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def make_round_trip():
        tokenizer = Tokenizer(**broadcast.value)

        def round_trip(texts: pa.Array):
            lengths, token_ids = tokenizer.encode(texts)
            return lengths, token_ids, tokenizer.decode(token_ids)

        return round_trip

    return with_computed_columns(
        docs, valid_text(), f"{_ENCODED_SCHEMA}, decoded string", make_round_trip
    )


def read_tokenizer(path: str | None = None) -> dict:
    """Load `Tokenizer` arguments from a file, raising ValueError for unsupported features."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb"
    ) as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_features = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, _MODEL_OPTIONS),
        *(added[option] for added in spec["added_tokens"] for option in _TOKEN_OPTIONS),
    ]
    if any(unsupported_features):
        raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer")
    vocab = model["vocab"]
    byte_map = _char_to_byte_map()
    special = {added["content"]: added["id"] for added in spec["added_tokens"]}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "tokens": {
            vocab[name]: bytes(map(byte_map.get, name))
            for name in vocab.keys() - special
        },
        "merges": [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ],
        "special": special,
        "classes": _character_classes(),
    }


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))


def _char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and non-printables use code points from 256."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = [byte for byte in range(0x100) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


@cache
def _character_classes() -> np.ndarray:
    """Classify each code point using the tokenizers library's Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, complement in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        class_chars = normalizers.Replace(Regex(complement), "").normalize_str(
            all_chars
        )
        classes[_code_points(class_chars)] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Tokenizer:
    """BPE tokenizer built from a vocabulary and priority-ordered `(left, right, result)` merges."""

    def __init__(
        self,
        tokens: dict[int, bytes],
        merges: Sequence[tuple[int, int, int]],
        special: dict[str, int],
        classes: np.ndarray,
    ):
        self._classes = classes
        self._special = {name.encode(): token for name, token in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self._special_names = re.compile(
            "|".join(map(re.escape, longest_first)) or r"\Z."
        )
        vocab = tokens | {token: name for name, token in self._special.items()}
        self._spelling = pa.array(
            [vocab.get(token, b"") for token in range(max(vocab) + 2)]
        )
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }

        # The merge that produces each token, as (rank, left, right). Some tokens are unreachable.
        self._formed = {
            token: (-1, token, token) for token in tokens if len(tokens[token]) == 1
        }
        for rank, (left, right, token) in enumerate(merges):
            if self._formed.keys() >= {left, right} and self._stay_apart(
                left, right, rank
            ):
                self._formed[token] = (rank, left, right)
        self._automaton = ahocorasick.Automaton()
        for token in self._formed:
            self._automaton.add_word(
                tokens[token].decode("latin-1"), (token, len(tokens[token]))
            )
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(_CACHED_PAIRS)(self._stay_apart)
        self._cached_ids = lru_cache(_CACHED_PIECES)(self._encode_piece)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the token count and packed token IDs for each text."""
        data, text_bounds = arrays.unpack(texts, np.uint8)
        is_lead_byte = data & 0xC0 != 0x80
        piece_bounds = np.append(np.flatnonzero(is_lead_byte), len(data))[
            self._cuts(texts)
        ]
        pieces = arrays.pack(data, piece_bounds).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self._piece_ids, unique_pieces)), pa.binary())
        ids, bounds = arrays.unpack(encoded.take(pieces.indices), "<u4")
        bounds = bounds[np.searchsorted(piece_bounds, text_bounds)]
        return np.diff(bounds), arrays.pack(ids, bounds)

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each row of packed token IDs, replacing invalid UTF-8 with U+FFFD."""
        ids, bounds = arrays.unpack(token_ids, "<u4")
        token_bytes = self._spelling.take(np.minimum(ids, len(self._spelling) - 1))
        data, token_bounds = arrays.unpack(token_bytes, np.uint8)
        texts = arrays.pack(data, token_bounds[bounds]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _cuts(self, texts: pa.Array) -> np.ndarray:
        """Return a pre-tokenization split mask over all characters, plus the end position.

        A piece is a special token, a contraction, or a run of one character class. Whitespace is
        split before its last character if other text follows; a plain space joins the next piece.
        """
        strings = texts.to_pylist()
        codes = _code_points("".join(strings))
        starts = arrays.lengths_to_offsets(list(map(len, strings)))
        special_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(starts, strings)
            for match in self._special_names.finditer(text)
        ]
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[starts] = is_boundary[np.array(special_spans, np.int64)] = True
        classes = self._classes[codes]
        is_split = is_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_split[:-2] |= is_last_space
        is_split[1:-1] &= ~(is_last_space & (codes[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_split[:-1] & (codes == ord("'")))
        for contraction in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(contraction, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[codes[positions + offset] == ord(letter)]
            is_split[positions + 1], is_split[positions + 1 + len(contraction)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return is_split

    def _piece_ids(self, piece: bytes) -> bytes:
        return (
            self._cached_ids if len(piece) <= _MAX_CACHED_LENGTH else self._encode_piece
        )(piece)

    def _encode_piece(self, piece: bytes) -> bytes:
        if piece in self._special:
            return self._special[piece].to_bytes(4, "little")
        back_pointers = [None] * len(piece)
        are_compatible = self._are_compatible
        for end, match in self._automaton.iter(piece.decode("latin-1")):
            if back_pointers[end] is None:
                token, size = match
                if size > end or are_compatible(back_pointers[end - size][0], token):
                    back_pointers[end] = match
        ids, end = [], len(piece) - 1
        while end >= 0:
            token, size = back_pointers[end]
            ids.append(token.to_bytes(4, "little"))
            end -= size
        return b"".join(reversed(ids))

    def _stay_apart(self, left: int, right: int, rank_limit: int = sys.maxsize) -> bool:
        """Check that no merge crosses the boundary between two tokens before both are formed.

        Their merges are undone in reverse order; on a rank tie, the right merge is the later one.
        """
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._formed[left]
            right_rank, right_prefix, _ = self._formed[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
