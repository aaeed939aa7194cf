"""Re-exports of the ragged array helpers used by the corpus operators."""

from tallymill.functions.ragged import (
    byte_strings,
    offsets_of,
    ranges,
    sequences,
    sums,
    text_bytes,
)

__all__ = ["byte_strings", "offsets_of", "ranges", "sequences", "sums", "text_bytes"]
