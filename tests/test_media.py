"""All photos and pages in these tests are synthetic, and some are deliberately corrupted."""

import struct
import zlib

from tallymill import cli
from tallymill.sources.tables import read_table
from tests.support import assert_rows

GREY, COLOUR, COLOUR_WITH_OPACITY = 0, 2, 6


def make_two_pixel_png(colour_type, pixel_bytes):
    header = struct.pack(">IIBBBBB", 2, 1, 8, colour_type, 0, 0, 0)
    chunks = [b"IHDR" + header, b"IDAT" + zlib.compress(b"\0" + pixel_bytes), b"IEND"]
    framed = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def ingest(command, files, base_dir):
    (base_dir / "saved" / "nested").mkdir(parents=True)
    for name, content in files.items():
        (base_dir / "saved" / name).write_bytes(content)
    cli.main([command, f"--export={base_dir / 'saved'}", f"--output={base_dir}"])
    return str(base_dir)


def test_photos_are_decoded_to_rgb_and_keyed_by_listing(spark, tmp_path):
    files = {
        "1.png": make_two_pixel_png(COLOUR, b"abcdef"),
        "2.png": make_two_pixel_png(GREY, b"az"),
        "nested/3.png": make_two_pixel_png(COLOUR_WITH_OPACITY, b"abc\xffdef\xff"),
        "4.jpg": b"not found",
        "notes.txt": b"no photo",
    }
    photos_df = read_table(
        spark, ingest("ingest-photos", files, tmp_path), "listing_images"
    )
    expected = [
        (1, 1, 1, 2, b"abcdef"),
        (2, 1, 1, 2, b"aaazzz"),
        (3, 1, 1, 2, b"abcdef"),
        (4, 0, 0, 0, b""),
    ]
    assert_rows(photos_df, expected)
