"""PNG decoder built on zlib and NumPy, for executors without Pillow. Applies no colour correction."""

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE_COLOR_TYPE = 3
# Samples per pixel for each colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# (first row, first column, row step, column step) of each pass, for non-interlaced and Adam7-interlaced files.
_INTERLACE_PASSES = (
    [(0, 0, 1, 1)],
    [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
)
_BAND_ROWS = 512


def build_prediction_table() -> np.ndarray:
    """Build the Sub, Up, Average and Paeth predictor table. Its inputs and outputs are relative to the upper-left byte."""
    left, above = np.mgrid[-255:256, -255:256].astype(np.int16)
    dist_left = np.abs(above)
    dist_above = np.abs(left)
    dist_upper_left = np.abs(left + above)
    paeth = np.where(
        dist_left <= np.minimum(dist_above, dist_upper_left),
        left,
        above * (dist_above <= dist_upper_left),
    )
    return np.stack([left, above, (left + above) >> 1, paeth]).astype(np.uint8).ravel()


def _unfilter_band(
    filter_types: np.ndarray, band: np.ndarray, prediction_table: np.ndarray
) -> None:
    """Unfilter ``band`` in place, except for its first row, which is already reconstructed.

    A byte depends on its neighbours to the left and above, so each anti-diagonal can be vectorised. Each row is
    shifted one pixel further than the previous one, which makes the anti-diagonals contiguous in memory.
    """
    height, width, pixel_bytes = band.shape
    diagonals = np.zeros((height + width, height * pixel_bytes), np.int32)
    row_stride, col_stride = diagonals.strides
    shifted = np.lib.stride_tricks.as_strided(
        diagonals[1:],
        band.shape,
        (row_stride + pixel_bytes * col_stride, row_stride, col_stride),
    )
    shifted[:] = band
    table_offsets = np.repeat(
        (np.maximum(filter_types.astype(np.int32), 1) - 1) * 511 * 511 + 255 * 512,
        pixel_bytes,
    )
    upper = diagonals[:, :-pixel_bytes]
    lower = diagonals[:, pixel_bytes:]
    for upper_left, above, left, current in zip(upper, upper[1:], lower[1:], lower[2:]):
        current += (
            prediction_table.take(511 * left + above - 512 * upper_left + table_offsets)
            + upper_left
        )
        current &= 255
    band[:] = shifted


def _unfilter(
    scanlines: np.ndarray, pixel_bytes: int, prediction_table: np.ndarray
) -> np.ndarray:
    """Unfilter scanlines that each start with a filter type byte. ``pixel_bytes`` is bytes per pixel, rounded up."""
    filter_types = scanlines[:, 0]
    rows = np.zeros(
        (len(scanlines) + 1, (scanlines.shape[1] - 1) // pixel_bytes, pixel_bytes),
        np.uint8,
    )
    rows[1:] = scanlines[:, 1:].reshape(len(scanlines), -1, pixel_bytes)
    if filter_types.any():
        # Apply the Sub filter to unfiltered rows so that all rows share one code path.
        unfiltered_indices = np.flatnonzero(filter_types == 0) + 1
        rows[unfiltered_indices, 1:] -= rows[unfiltered_indices, :-1]
        for top in range(0, len(scanlines), _BAND_ROWS):
            _unfilter_band(
                filter_types[top : top + _BAND_ROWS],
                rows[top : top + _BAND_ROWS + 1],
                prediction_table,
            )
    return rows[1:].reshape(len(scanlines), -1)


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    """Return the concatenated data of each chunk type. Raise if the file is truncated or corrupt up to ``IEND``."""
    chunks: dict[bytes, bytearray] = {}
    start = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("wrong checksum")
        chunks.setdefault(chunk_type, bytearray()).extend(content[start + 8 : end])
        start = end + 4
    return chunks


@dataclass(frozen=True)
class Png:
    """A valid PNG, decompressed but not yet unfiltered. Each pass holds its rows, columns and filtered scanlines."""

    height: int
    width: int
    depth: int
    channels: int
    palette: bytes | None
    passes: list[tuple[range, range, np.ndarray]]

    @classmethod
    def parse(cls, content: bytes) -> "Png | None":
        """Parse a PNG file, or return ``None`` if it is corrupt. No further decoding is needed to validate it."""
        try:
            chunks = _read_chunks(content)
            width, height, depth, color_type, _, _, interlaced = struct.unpack(
                ">IIBBBBB", chunks[b"IHDR"]
            )
            channels = _CHANNELS[color_type]
            palette = (
                bytes(chunks[b"PLTE"]) if color_type == _PALETTE_COLOR_TYPE else None
            )
            # The header is untrusted: use its dimensions to cap decompression, never to preallocate memory.
            data = zlib.decompressobj().decompress(
                chunks[b"IDAT"], height * width * (2 * channels + 1) + 1
            )
            data, passes = np.frombuffer(data, np.uint8), []
            for top, left, row_step, col_step in _INTERLACE_PASSES[interlaced]:
                if (rows := range(top, height, row_step)) and (
                    columns := range(left, width, col_step)
                ):
                    scanline_bytes = 1 + (len(columns) * channels * depth + 7) // 8
                    scanlines, data = (
                        data[: len(rows) * scanline_bytes],
                        data[len(rows) * scanline_bytes :],
                    )
                    passes.append(
                        (rows, columns, scanlines.reshape(len(rows), scanline_bytes))
                    )
            is_valid = (
                depth in (1, 2, 4, 8, 16)
                and max(scanlines[:, 0].max() for *_, scanlines in passes) <= 4
            )
        except (LookupError, OverflowError, ValueError, struct.error, zlib.error):
            return None
        return (
            cls(height, width, depth, channels, palette, passes) if is_valid else None
        )

    def _samples(self, scanlines: np.ndarray) -> np.ndarray:
        """Unpack scanlines to one byte per sample, scaled to 0..255 unless the samples are palette indices."""
        if self.depth == 8:
            return scanlines
        if self.depth == 16:
            return np.rint(scanlines.view(">u2") / np.float32(257)).astype(np.uint8)
        max_value = (1 << self.depth) - 1
        samples = (
            scanlines[:, :, None]
            >> np.arange(8 - self.depth, -1, -self.depth).astype(np.uint8)
            & max_value
        )
        return samples.reshape(len(scanlines), -1) * (
            255 // max_value if self.palette is None else 1
        )

    def rgb(self, prediction_table: np.ndarray) -> np.ndarray:
        """Decode to a ``(height, width, 3)`` uint8 array, using the table from :func:`build_prediction_table`."""
        pixels = np.empty((self.height, self.width, self.channels), np.uint8)
        for rows, columns, scanlines in self.passes:
            pass_pixels = pixels[rows.start :: rows.step, columns.start :: columns.step]
            samples = self._samples(
                _unfilter(
                    scanlines, max(1, self.channels * self.depth // 8), prediction_table
                )
            )
            pass_pixels[:] = samples[:, : pass_pixels[0].size].reshape(
                pass_pixels.shape
            )
        if self.palette is not None:
            return np.frombuffer(self.palette.ljust(768, b"\0"), np.uint8, 768).reshape(
                -1, 3
            )[pixels[:, :, 0]]
        return pixels[:, :, :3] if self.channels >= 3 else pixels[:, :, [0, 0, 0]]
