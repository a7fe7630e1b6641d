"""Decoding PNG image bytes held in a table column.

Spark's image source reads files from paths, but the face jobs start from
file records (``path, content``) and must report undecodable files rather
than drop them.  This small decoder (chunks, CRC, zlib, the five row
filters) runs inside tasks on Arrow batches and returns the header fields and
the top-left crop of a greyscale image; every later step is Spark.

All PNG forms are supported, interlaced ones included.  Anything else, or a
damaged file, is reported as undecodable with a reason.  The whole file is
checked, but rows are only reconstructed as far as the crop needs them.
"""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

# Ship this module's functions to Python workers by value, so executors need
# only NumPy and pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Colour type -> bits per sample it may have, samples per pixel in the stored
# data, and channels reported.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}

# Passes of an image: first column and row, and the steps between columns and rows.
WHOLE = [(0, 0, 1, 1)]
INTERLACED = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]

DECODED = StructType([
    StructField("decodable", BooleanType()),
    StructField("width", IntegerType()),
    StructField("height", IntegerType()),
    StructField("channels", IntegerType()),
    StructField("error", StringType()),
    StructField("window", ArrayType(DoubleType())),
])


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    if data[:8] != SIGNATURE:
        raise PngError("not a PNG file")
    pos = 8
    while True:
        if pos + 8 > len(data):
            raise PngError("truncated before IEND")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            raise PngError("truncated chunk")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError(f"bad CRC in {kind!r}")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end + 4


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the filter named by each row's first byte; ``bpp`` is the distance to the byte on the left."""
    stride = rows.shape[1] - 1
    out = np.zeros((len(rows) + 1, stride), dtype=np.uint8)
    for r, row in enumerate(rows):
        kind, line, up = row[0], row[1:], out[r]
        if kind == 0:
            out[r + 1] = line
        elif kind == 1:
            for start in range(min(bpp, stride)):
                out[r + 1, start::bpp] = np.cumsum(line[start::bpp], dtype=np.uint8)
        elif kind == 2:
            out[r + 1] = line + up
        else:
            # Each byte needs the finished one on its left.
            above, cur = [0] * bpp + up.tolist(), [0] * bpp
            for i, value in enumerate(line.tolist()):
                left = cur[i]
                guess = (left + above[i + bpp]) >> 1 if kind == 3 else _paeth(left, above[i + bpp], above[i])
                cur.append((value + guess) & 0xFF)
            out[r + 1] = cur[bpp:]
    return out[1:]


def _levels(pixels: np.ndarray, depth: int, width: int) -> np.ndarray:
    """Grey levels from 0 to 255 of rows of packed samples."""
    if depth == 16:
        return pixels[:, ::2]
    if depth == 8:
        return pixels
    bits = np.unpackbits(pixels, axis=1).reshape(len(pixels), -1, depth)
    return (bits @ (1 << np.arange(depth)[::-1]) * (255 // ((1 << depth) - 1))).astype(np.uint8)[:, :width]


def decode_png(data: bytes, crop: int | None = None) -> tuple[int, int, int, np.ndarray | None]:
    """``(width, height, channels, grey)`` with the top-left ``crop`` x ``crop`` grey levels, or all.

    ``grey`` is None for colour images and for those smaller than the crop.
    """
    header, palette, idat = None, None, []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = body
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise PngError("no IHDR chunk")
    width, height, depth, colour, _, _, interlace = header
    if depth not in DEPTHS.get(colour, ()) or interlace > 1 or not width or not height:
        raise PngError(f"no PNG form has size {width} x {height}, bit depth {depth}, colour type {colour}")
    if colour == 3 and palette is None:
        raise PngError("palette image without PLTE")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError(f"bad image data: {exc}") from exc
    bits = SAMPLES[colour] * depth
    grey, at = None, 0
    if colour == 0 and (crop is None or min(width, height) >= crop):
        grey = np.zeros((height, width) if crop is None else (crop, crop), dtype=np.uint8)
    for x, y, dx, dy in INTERLACED if interlace else WHOLE:
        columns, lines = -((x - width) // dx), -((y - height) // dy)
        if columns <= 0 or lines <= 0:
            continue
        size = lines * (1 + (columns * bits + 7) // 8)
        if at + size > len(raw):
            raise PngError("image data has the wrong length")
        rows = np.frombuffer(raw, np.uint8, size, at).reshape(lines, -1)
        at += size
        if rows[:, 0].max() > 4:
            raise PngError(f"unknown row filter {rows[:, 0].max()}")
        if grey is not None:
            part = grey[y::dy, x::dx]
            needed = rows[:part.shape[0], :1 + (part.shape[1] * bits + 7) // 8]
            part[:] = _levels(_unfilter(needed, max(bits // 8, 1)), depth, part.shape[1])
    if at != len(raw):
        raise PngError("image data has the wrong length")
    return width, height, CHANNELS[colour], grey


def decode_record(data: bytes | None, crop: int) -> dict:
    """Header fields of one file and, for a greyscale image at least
    ``crop`` x ``crop``, its top-left window row by row as doubles."""
    try:
        if data is None:
            raise PngError("no content")
        width, height, channels, grey = decode_png(bytes(data), crop)
    except (PngError, struct.error) as exc:
        return {"decodable": False, "width": None, "height": None, "channels": None,
                "error": str(exc), "window": None}
    window = None if grey is None else grey.astype(np.float64).reshape(-1)
    return {"decodable": True, "width": width, "height": height, "channels": channels,
            "error": None, "window": window}


@F.pandas_udf(DECODED)
def decode_images_udf(content: pd.Series, crop: pd.Series) -> pd.DataFrame:
    """Arrow-batched ``decode_record`` over a column of image bytes."""
    size = int(crop.iloc[0]) if len(crop) else 0
    return pd.DataFrame([decode_record(c, size) for c in content], columns=DECODED.names)


# The optimizer copies a deterministic function into every filter on its result,
# and would parse each file once per copy.
decode_images_udf = decode_images_udf.asNondeterministic()
