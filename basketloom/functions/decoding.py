"""Decode image bytes to RGB pixels inside a Spark task.

Spark's image data source only reads directories and applies colour conversion, whereas images here can also come from
table columns and must keep their raw sample values. Pillow is used when installed. Otherwise, PNG is decoded with zlib,
and JPEG, GIF, BMP and TIFF fall back to the decoders of the JDK that Spark runs on.
"""

import importlib.util
import io
import os
import re
import struct
import subprocess
from functools import cached_property
from importlib import resources

import numpy as np

from basketloom.functions.png import SIGNATURE, Png, build_prediction_table

_JPEG_SIGNATURE = b"\xff\xd8\xff"
# Magic bytes of GIF, BMP, TIFF, WebP, and HEIF or AVIF files.
_OTHER_IMAGE_SIGNATURES = re.compile(
    rb"GIF8[79]a|BM.{4}\0{4}|II\*\0|MM\0\*|RIFF.{4}WEBP|.{4}ftyp(hei|mif1|avi)",
    re.DOTALL,
)
# JPEG markers: start of scan (SOS), and the APP1/APP2 segments that hold EXIF orientation and ICC colour profiles.
_SCAN, _IGNORED_SEGMENTS = 0xDA, (0xE1, 0xE2)
# JDK error messages that indicate an unsupported format rather than a corrupt file.
_UNSUPPORTED_ERROR_PATTERN = re.compile(
    r"unsupported (?!marker)|not supported|arithmetic", re.IGNORECASE
)

_IMAGE_PIPE_SOURCE = (
    resources.files(__package__).joinpath("ImagePipe.java").read_bytes()
)


class UnsupportedImageError(Exception):
    """Raised when an image looks valid but no decoder supports it. Treating it as corrupt would silently drop it."""


def _strip_jpeg_metadata(content: bytes) -> bytes | None:
    """Remove the orientation and colour profile segments. Return ``None`` if the file is truncated."""
    segments, start = [content[:2]], 2
    while content[start : start + 1] == b"\xff" and start + 4 < len(content):
        marker = content[start + 1]
        if marker == _SCAN:
            return (
                b"".join([*segments, content[start:]])
                if content.find(b"\xff\xd9", start) > 0
                else None
            )
        end = (
            start + 1
            if marker == 0xFF
            else start + 2 + int.from_bytes(content[start + 2 : start + 4])
        )
        if marker not in _IGNORED_SEGMENTS:
            segments.append(content[start:end])
        start = end
    return None


def _decode_with_pillow(content: bytes) -> np.ndarray | None:
    from PIL import Image

    try:
        return np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))
    except (OSError, SyntaxError, ValueError):
        return None


class PictureDecoder:
    """Reusable image decoder. Use it as a context manager so that the JVM subprocess, if started, is terminated."""

    def __init__(self):
        self._has_pillow = importlib.util.find_spec("PIL") is not None
        self._child: subprocess.Popen | None = None

    def __enter__(self) -> "PictureDecoder":
        return self

    def __exit__(self, *_) -> None:
        if self._child:
            self._child.kill()
            self._child.communicate()

    def size(self, content: bytes | None) -> tuple[int, int] | None:
        """Return the height and width of the :meth:`rgb` result. PNG files are validated without decoding pixels."""
        if content and content.startswith(SIGNATURE):
            return (png.height, png.width) if (png := Png.parse(content)) else None
        return None if (rgb := self.rgb(content)) is None else rgb.shape[:2]

    def rgb(self, content: bytes | None) -> np.ndarray | None:
        """Return a ``(height, width, 3)`` uint8 array, or ``None`` if the content is empty, corrupt or not an image.

        Raises :class:`UnsupportedImageError` if no decoder is available for the image format.
        """
        if content and content.startswith(SIGNATURE):
            return self._decode_png(content)
        if content and content.startswith(_JPEG_SIGNATURE):
            content = _strip_jpeg_metadata(content)
        elif content and not _OTHER_IMAGE_SIGNATURES.match(content):
            return None
        if not content:
            return None
        rgb = _decode_with_pillow(content) if self._has_pillow else None
        return self._decode_with_jdk(content) if rgb is None else rgb

    @cached_property
    def _predictions(self) -> np.ndarray:
        return build_prediction_table()

    def _decode_png(self, content: bytes) -> np.ndarray | None:
        if not (png := Png.parse(content)):
            return None
        # Pillow clips 16-bit greyscale instead of scaling it.
        rgb = (
            _decode_with_pillow(content)
            if self._has_pillow and png.depth < 16
            else None
        )
        return png.rgb(self._predictions) if rgb is None else rgb

    def _start_child(self) -> subprocess.Popen:
        java = (
            os.path.join(os.environ["JAVA_HOME"], "bin", "java")
            if "JAVA_HOME" in os.environ
            else "java"
        )
        jvm_options = [
            "-XX:+UseSerialGC",
            "-XX:TieredStopAtLevel=1",
            "-XX:-UsePerfData",
            "-Xms32m",
            "-Xlog:disable",
        ]
        source_fd = os.memfd_create("ImagePipe")
        with open(source_fd, "wb", buffering=0) as source_file:
            source_file.write(_IMAGE_PIPE_SOURCE)
            command = [
                java,
                *jvm_options,
                "-Djava.awt.headless=true",
                "--source",
                "17",
                f"/dev/fd/{source_fd}",
            ]
            return subprocess.Popen(
                command,
                stdin=subprocess.PIPE,
                stdout=subprocess.PIPE,
                pass_fds=[source_fd],
            )

    def _decode_with_jdk(self, content: bytes) -> np.ndarray | None:
        try:
            self._child = self._child or self._start_child()
            self._child.stdin.write(struct.pack(">i", len(content)) + content)
            self._child.stdin.flush()
            height, width, length = struct.unpack(">iii", self._child.stdout.read(12))
            payload = self._child.stdout.read(length)
        except (AttributeError, OSError, struct.error) as error:
            raise UnsupportedImageError(
                "Pictures other than PNG need Pillow, or else Linux and a full JDK"
            ) from error
        if height:
            return np.frombuffer(payload, np.uint8).reshape(height, width, 3)
        if _UNSUPPORTED_ERROR_PATTERN.search(reason := payload.decode()):
            raise UnsupportedImageError(
                f"No decoder for a picture that begins {content[:12]!r} ({reason}); try Pillow"
            )
        return None
