"""Column functions over image files: decoding, resizing with a centre crop, and normalising."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from basketloom.functions.decoding import PictureDecoder

# Decoded pixels are much larger than the encoded files, so UDFs yield output batches of about this size.
_SLICE_BYTES = 16 << 20

# Number of output lines resampled per block. Each block reads only the nearby source lines.
_BLOCK_LINES = 16


def _resample_nearest(
    rgb: np.ndarray, axis: int, scaled: int, kept: np.ndarray
) -> np.ndarray:
    return rgb.take((2 * kept + 1) * rgb.shape[axis] // (2 * scaled), axis)


def _resample_bicubic(
    rgb: np.ndarray, axis: int, scaled: int, kept: np.ndarray
) -> np.ndarray:
    """Apply Catmull-Rom resampling, widening the kernel when downscaling so that every source pixel contributes."""
    lines = np.ascontiguousarray(rgb.swapaxes(0, axis))
    ratio = rgb.shape[axis] / scaled
    kernel_scale = max(ratio, 1)

    def resample_block(centers: np.ndarray) -> np.ndarray:
        first = max(0, int(centers[0] - 2 * kernel_scale))
        end = min(len(lines), int(centers[-1] + 2 * kernel_scale) + 1)
        x = np.abs(np.arange(first, end) + 0.5 - centers[:, None]) / kernel_scale
        weights = np.where(
            x < 1,
            (1.5 * x - 2.5) * x * x + 1,
            np.where(x < 2, ((2.5 - 0.5 * x) * x - 4) * x + 2, 0),
        )
        return np.tensordot(
            weights / weights.sum(axis=1, keepdims=True), lines[first:end], 1
        )

    centers = (kept + 0.5) * ratio
    blocks = [
        resample_block(centers[start : start + _BLOCK_LINES])
        for start in range(0, len(kept), _BLOCK_LINES)
    ]
    return np.concatenate(blocks).swapaxes(0, axis)


_RESAMPLERS = {"nearest": _resample_nearest, "bicubic": _resample_bicubic}


@dataclass(frozen=True)
class ImageSpec:
    """Preprocessing settings for a vision model's square input. ``mean`` and ``std`` are per RGB channel, in 0..1."""

    size: int = 16
    mean: tuple[float, float, float] = (0.48, 0.46, 0.41)
    std: tuple[float, float, float] = (0.27, 0.26, 0.28)
    resample: str = "nearest"

    def __post_init__(self) -> None:
        if (
            self.size < 1
            or len(self.mean) != 3
            or len(self.std) != 3
            or min(self.std) <= 0
        ):
            raise ValueError(
                f"need a positive size, three means and three positive deviations, got {self}"
            )
        if self.resample not in _RESAMPLERS:
            raise ValueError(
                f"resample must be one of {sorted(_RESAMPLERS)}, got {self.resample!r}"
            )


def _resize_and_center_crop(rgb: np.ndarray, size: int, resample: str) -> np.ndarray:
    """Resize the short edge to ``size`` and centre-crop to a square."""
    short_edge = min(rgb.shape[:2])
    for axis, length in enumerate(rgb.shape[:2]):
        scaled_length = size * length // short_edge
        rgb = _RESAMPLERS[resample](
            rgb, axis, scaled_length, np.arange(size) + (scaled_length - size) // 2
        )
    return rgb.round().clip(0, 255).astype(np.uint8)


def _slice_batches(batches: Iterator[pa.Array], row_bytes: int) -> Iterator[pa.Array]:
    max_rows = max(1, _SLICE_BYTES // row_bytes)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def image_size(content: Column) -> Column:
    """Return a struct of ``height`` and ``width``, or null for unreadable content."""

    @arrow_udf("struct<height:int,width:int>")
    def image_size_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        struct_type = pa.struct({"height": pa.int32(), "width": pa.int32()})
        with PictureDecoder() as decoder:
            yield from (
                pa.array(list(map(decoder.size, batch.to_pylist())), struct_type)
                for batch in batches
            )

    return image_size_udf(content)


def decode_image(content: Column, spec: ImageSpec | None = None) -> Column:
    """Decode an image to a struct of ``height``, ``width`` and row-major ``rgb`` bytes, or null if unreadable.

    If ``spec`` is given, ``rgb`` holds the resized centre crop, while height and width still describe the original.
    """

    def to_struct(rgb: np.ndarray) -> tuple[int, int, bytes]:
        return (
            *rgb.shape[:2],
            (
                _resize_and_center_crop(rgb, spec.size, spec.resample) if spec else rgb
            ).tobytes(),
        )

    @arrow_udf("struct<height:int,width:int,rgb:binary>")
    def decode_image_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        struct_type = pa.struct(
            {"height": pa.int32(), "width": pa.int32(), "rgb": pa.binary()}
        )
        with PictureDecoder() as decoder:
            for batch in batches:
                images, buffered_bytes = [], 0
                for num_processed, rgb in enumerate(
                    map(decoder.rgb, batch.to_pylist()), 1
                ):
                    images.append(None if rgb is None else to_struct(rgb))
                    buffered_bytes += 0 if rgb is None else len(images[-1][2])
                    if buffered_bytes > _SLICE_BYTES or num_processed == len(batch):
                        yield pa.array(images, struct_type)
                        images, buffered_bytes = [], 0

    return decode_image_udf(content)


def crop_image(content: Column, spec: ImageSpec) -> Column:
    """Resize the short edge to ``spec.size`` and return the square centre crop as channels-first uint8 bytes.

    Shuffle images in this format: it is a quarter of the size of the normalised floats.
    """
    size, resample = spec.size, spec.resample

    @arrow_udf("binary")
    def crop_image_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with PictureDecoder() as decoder:
            for batch in _slice_batches(batches, 3 * size * size):
                dict_encoded = batch.dictionary_encode()
                crops = [
                    (
                        None
                        if rgb is None
                        else _resize_and_center_crop(rgb, size, resample)
                        .transpose(2, 0, 1)
                        .tobytes()
                    )
                    for rgb in map(decoder.rgb, dict_encoded.dictionary.to_pylist())
                ]
                yield pa.array(crops, pa.binary()).take(dict_encoded.indices)

    return crop_image_udf(content)


def _map_samples(
    crop: Column, size: int, lookup_table: np.ndarray, element_type: str
) -> Column:
    """Map each byte of a crop through ``lookup_table``, which has one row of 256 values per channel."""

    @arrow_udf(f"array<{element_type}>")
    def map_samples_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for crops in _slice_batches(batches, 3 * size * size * lookup_table.itemsize):
            planes = np.frombuffer(
                b"".join(crops.drop_null().to_pylist()), np.uint8
            ).reshape(-1, 3, size * size)
            end_offsets = (
                np.cumsum(crops.is_valid().to_numpy(zero_copy_only=False))
                * 3
                * size
                * size
            )
            mapped = lookup_table[np.arange(3)[:, None], planes].ravel()
            yield pa.ListArray.from_arrays(
                pa.array([0, *end_offsets], pa.int32()), mapped, mask=crops.is_null()
            )

    return map_samples_udf(crop)


def crop_samples(crop: Column, spec: ImageSpec) -> Column:
    """Convert a crop to an array of integers from 0 to 255."""
    return _map_samples(
        crop, spec.size, np.tile(np.arange(256, dtype=np.int32), (3, 1)), "int"
    )


def normalize_crop(crop: Column, spec: ImageSpec) -> Column:
    """Normalise a crop to an array of floats, computed as ``(sample / 255 - mean) / std``."""
    lookup_table = (np.arange(256) / 255 - np.array(spec.mean)[:, None]) / np.array(
        spec.std
    )[:, None]
    return _map_samples(crop, spec.size, lookup_table.astype(np.float32), "float")
