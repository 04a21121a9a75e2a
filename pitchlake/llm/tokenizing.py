"""Batch encoding of text to token ids, using a ``tokenizers`` JSON definition."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from pitchlake.llm.arrays import to_binary_column, flatten_bytes, lengths_to_offsets

TOKEN_TYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_ORDINARY_LENGTH = 256

# Lookup by UTF-8 leading byte: True if the character is guaranteed not to be whitespace.
_IS_NON_SPACE_BYTE = np.arange(256) > 0x20
_IS_NON_SPACE_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class Encoder:
    """Batch encoder that matches the tokenizer's ids for each full text, adding no special tokens.

    Byte-level BPE never merges a word with the text before its leading space. For these
    tokenizers, texts are split into phrases at those spaces and each distinct phrase is encoded
    once. Ordinary phrases take a fast path through ``tiktoken`` with the same vocabulary, which is
    several times faster. Long phrases and those with an added token fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_level_bpe(config):
            ranks = _ranks(config["model"]["vocab"], self._added)
            self._merger = tiktoken.Encoding(
                "bytes",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        if self._merger is None:
            ids, id_offsets = flatten_bytes(self._tokenize(texts.fill_null("")))
            return ids.view(TOKEN_TYPE), id_offsets // TOKEN_TYPE.itemsize
        data, offsets = flatten_bytes(texts)
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions] = _IS_NON_SPACE_BYTE[data[space_positions + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        phrases = to_binary_column(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_phrases(phrases.dictionary).take(phrases.indices)
        )
        return (
            ids.view(TOKEN_TYPE),
            id_offsets[boundaries.searchsorted(offsets)] // TOKEN_TYPE.itemsize,
        )

    def _encode_phrases(self, phrases: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(phrases)
        starts, lengths = offsets[:-1], np.diff(offsets)
        use_tiktoken = (
            (lengths > 1) & (lengths <= _MAX_ORDINARY_LENGTH) & (data[starts] == 0x20)
        )
        use_tiktoken &= _IS_NON_SPACE_BYTE[data.take(starts + 1, mode="clip")]
        for token in self._added:
            use_tiktoken &= ~pc.match_substring(phrases, token).to_numpy(
                zero_copy_only=False
            )
        parts = [
            self._merge(phrases.filter(use_tiktoken)),
            self._tokenize(phrases.filter(~use_tiktoken)),
        ]
        positions = np.where(
            use_tiktoken,
            use_tiktoken.cumsum(),
            len(parts[0]) + (~use_tiktoken).cumsum(),
        )
        return pa.concat_arrays(parts).take(positions - 1)

    def _merge(self, phrases: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(phrases)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        return to_binary_column(
            ids.astype(TOKEN_TYPE), token_offsets.searchsorted(offsets)
        )

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_TYPE)
        return to_binary_column(
            flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for byte-level BPE with only standard pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["normalizer"] or (model["type"], pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ):
        return False
    if (
        model["dropout"]
        or model["continuing_subword_prefix"]
        or model["end_of_word_suffix"]
    ):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    consumes_spaces = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    )
    has_standard_split = (
        pre_tokenizer["use_regex"] and not pre_tokenizer["add_prefix_space"]
    )
    return (
        has_standard_split
        and not consumes_spaces
        and merged_ids == sorted(set(merged_ids))
    )


def _ranks(vocabulary: dict[str, int], added_tokens: list[str]) -> dict[bytes, int]:
    """Map each token's raw bytes to its merge rank, excluding added tokens.

    The vocabulary encodes visible bytes as themselves and the rest as code points from U+0100 up.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    to_latin1 = dict(enumerate(remapped_bytes, start=256))
    return {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
