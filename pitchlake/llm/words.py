"""Tokenization with dictionary encoding, so each distinct word is processed once per batch."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pitchlake.llm.arrays import (
    to_contiguous,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word, in order of occurrence."""
        hashes = map(xxhash.xxh3_64_intdigest, text_bytes(self.vocabulary))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))[self.codes]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert each text to ``bytes``, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize on ASCII whitespace without normalizing. A null text has no tokens."""
    return _dictionary_encode(
        pc.ascii_split_whitespace(to_contiguous(texts).fill_null(""))
    )


def split_normalized_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize into lowercase runs of Unicode letters, combining marks and digits."""
    tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), _NON_WORD_PATTERN, " "
    )
    subtokens = split_words(normalized)
    counts = np.diff(subtokens.offsets)[tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[tokens.codes], counts)]
    return Words(
        subtokens.vocabulary, codes, lengths_to_offsets(counts)[tokens.offsets]
    )


def _dictionary_encode(token_lists: pa.ListArray) -> Words:
    encoded = token_lists.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets -= empty_indices.searchsorted(offsets)
    return Words(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def slice_by_bytes(texts: pa.Array, target_bytes: int = 2 * 2**20) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each to bound memory. Texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(starts // target_bytes).tolist())
    )
