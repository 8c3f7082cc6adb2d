"""Tests for image decoding. All images and corrupt files are synthetic."""

import time

import numpy as np
import pytest

from basketloom.cli import main
from basketloom.functions.decoding import PictureDecoder, UnsupportedImageError
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.made_up import convert_image, noise, png


@pytest.fixture(scope="module")
def decoder():
    with PictureDecoder() as image_decoder:
        yield image_decoder


def make_gradient_image(height: int, width: int, channels: int) -> np.ndarray:
    y, x, channel = np.mgrid[:height, :width, :channels]
    return (30 * channel + 100 * y // height + 90 * x // width).astype(np.uint8)


def as_rgb(pixels: np.ndarray) -> np.ndarray:
    return pixels[:, :, [0, 1, 2] if pixels.shape[2] >= 3 else [0, 0, 0]]


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 2, 3, 0, 1)])
@pytest.mark.parametrize(
    "shape", [(1, 1, 3), (9, 1, 4), (1, 9, 2), (13, 29, 1), (150, 130, 3), (1100, 3, 3)]
)
def test_png_round_trip_preserves_pixels(decoder, filters, shape):
    content = png(noise(*shape), filters=filters)
    assert (
        np.array_equal(decoder.rgb(content), as_rgb(noise(*shape)))
        and decoder.size(content) == shape[:2]
    )


@pytest.mark.parametrize("shape", [(1, 1, 3), (3, 5, 3), (17, 22, 3)])
def test_decodes_interlaced_png(decoder, shape):
    assert np.array_equal(
        decoder.rgb(png(noise(*shape), interlaced=True)), noise(*shape)
    )


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize(
    ("depth", "channels"), [(1, 1), (2, 1), (4, 1), (16, 1), (16, 4)]
)
def test_png_bit_depths_are_scaled_to_8_bits(decoder, depth, channels, interlaced):
    samples = np.random.default_rng(0).integers(
        0, 2**depth, (11, 13, channels), np.uint16 if depth > 8 else np.uint8
    )
    expected = np.rint(as_rgb(samples) / (2**depth - 1) * 255)
    assert np.array_equal(
        decoder.rgb(png(samples, depth=depth, interlaced=interlaced) + b"trailing"),
        expected,
    )


def test_png_truncated_or_corrupted_at_any_byte_returns_none(decoder):
    content = png(noise(4, 5, 1) % 3, noise(3, 3))
    assert decoder.rgb(content) is not None
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :],
        ):
            assert decoder.rgb(corrupted) is None and decoder.size(corrupted) is None


def test_large_png_decodes_faster_than_per_byte_python_loop(decoder):
    pixels = noise(768, 1024, 3)
    content = png(pixels, filters=(4,))
    decode_start = time.process_time()
    decoder.rgb(content)
    decode_end = time.process_time()
    bytes(min(abs(byte - 1), abs(byte - 2)) for byte in pixels.tobytes())
    assert decode_end - decode_start < time.process_time() - decode_end


@pytest.mark.parametrize(
    ("file_format", "channels"),
    [("jpg", 3), ("jpg", 1), ("bmp", 3), ("gif", 1), ("tif", 4)],
)
def test_non_png_formats_preserve_pixel_values(spark, decoder, file_format, channels):
    pixels = make_gradient_image(60, 90, channels)
    rgb = decoder.rgb(convert_image(spark, png(pixels), file_format) + b"trailing")
    assert np.abs(rgb.astype(int) - as_rgb(pixels)).mean() < 2


def test_truncated_jpeg_returns_none_and_unsupported_jpeg_raises(spark, decoder):
    content = convert_image(spark, png(make_gradient_image(20, 30, 3)), "jpg")
    assert all(decoder.rgb(content[:offset]) is None for offset in range(len(content)))
    assert decoder.rgb(b"BMW is no bitmap") is None
    with pytest.raises(UnsupportedImageError, match="No decoder"):
        decoder.rgb(content.replace(b"\xff\xc0", b"\xff\xc7", 1))


def test_cli_prepare_photos_processes_directory(spark, tmp_path):
    png_bytes = png(make_gradient_image(60, 90, 3))
    input_dir = tmp_path / "photos"
    jpeg_bytes = convert_image(spark, png_bytes, "jpg")
    input_dir.mkdir()
    for name, content in {
        "_DSC 1.png": jpeg_bytes,
        "cut.jpg": jpeg_bytes[:-40],
        "exact.jpg": png_bytes,
    }.items():
        (input_dir / name).write_bytes(content)
    main(["prepare-photos", str(input_dir), str(tmp_path / "out"), "--size", "40"])

    jpeg_row, truncated_row, png_row = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    )
    expected = np.reshape(
        brute_force.resize_image(png_bytes, 40, smooth=True), (3, -1)
    ).T.ravel()
    assert truncated_row == ("cut.jpg", False, None, None, None) and jpeg_row[:4] == (
        "_DSC 1.png",
        True,
        60,
        90,
    )
    assert (
        np.abs(list(jpeg_row[4]) - expected).mean() < 2
        and np.abs(list(png_row[4]) - expected).max() <= 0.501
    )
