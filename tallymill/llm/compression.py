"""Conditional compression: the compressed size of a text when another text is used as the dictionary."""

from collections.abc import Callable, Mapping

import zstandard

# Appended to every block. Without it, zstandard skips matching in the last bytes and stores short blocks uncompressed.
_PADDING = bytes(32)


def make_dictionary_compressor(
    dict_content: bytes, match_params: Mapping[str, int]
) -> Callable[[bytes], int]:
    """Return a function that computes a block's zstandard-compressed size using a raw-content dictionary.

    ``dict_content`` may be empty. ``match_params`` holds zstandard's match-finder parameters. The dictionary is
    indexed once, up front.
    """
    parameters = zstandard.ZstdCompressionParameters(
        write_content_size=False, write_checksum=False, **match_params
    )
    dictionary = None
    if dict_content:
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    overhead = len(compressor.compress(_PADDING))
    return lambda block: len(compressor.compress(block + _PADDING)) - overhead
