"""Compressed size as a measure of similarity between a text and a compression dictionary."""

from collections.abc import Iterable, Sequence

import numpy as np
import zstandard

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 * 2**10

# Compress texts in chunks: beyond a few kilobytes, matches come mostly from the text itself rather
# than from the dictionary.
_CHUNK_BYTES = 2048


def pieces(data: bytes, size: int = _CHUNK_BYTES) -> list[bytes]:
    """Split ``data`` into the fewest roughly equal chunks of at most ``size`` bytes."""
    num_chunks = -(-len(data) // size)
    return [
        data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def build_raw_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """Build an untrained, raw-content Zstandard dictionary."""
    return zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )


def compressed_sizes(
    texts: Iterable[bytes],
    dictionaries: Sequence[zstandard.ZstdCompressionDict],
    level: int = COMPRESSION_LEVEL,
) -> np.ndarray:
    """Return the total compressed bytes of each text (rows) with each dictionary (columns)."""
    compressors = [
        zstandard.ZstdCompressor(
            level, dictionary, write_content_size=False, write_dict_id=False
        )
        for dictionary in dictionaries
    ]
    sizes = [
        [sum(map(len, map(compressor.compress, chunks))) for compressor in compressors]
        for chunks in map(pieces, texts)
    ]
    return np.array(sizes, np.int64).reshape(len(sizes), len(compressors))
