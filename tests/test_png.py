import itertools
import struct
import zlib

import numpy as np

from tessera.functions.png import decode_png, decode_record


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _filter_rows(pixels: np.ndarray, bpp: int, kinds) -> bytes:
    """Encode rows with the given PNG filter types (0..4)."""
    out, prev = bytearray(), np.zeros(pixels.shape[1], dtype=np.int64)
    for r, kind in zip(pixels.astype(np.int64), kinds):
        enc = np.zeros_like(r)
        for i in range(len(r)):
            left = r[i - bpp] if i >= bpp else 0
            up = prev[i]
            corner = prev[i - bpp] if i >= bpp else 0
            if kind == 0:
                pred = 0
            elif kind == 1:
                pred = left
            elif kind == 2:
                pred = up
            elif kind == 3:
                pred = (left + up) // 2
            else:
                p = left + up - corner
                pa, pb, pc = abs(p - left), abs(p - up), abs(p - corner)
                pred = left if pa <= pb and pa <= pc else (up if pb <= pc else corner)
            enc[i] = (r[i] - pred) % 256
        out.append(kind)
        out.extend(enc.astype(np.uint8).tobytes())
        prev = r
    return bytes(out)


def make_png(pixels: np.ndarray, colour: int = 0, kinds=None) -> bytes:
    """A PNG of 8-bit samples; ``pixels`` is (height, width * samples)."""
    height = pixels.shape[0]
    samples = {0: 1, 2: 3}[colour]
    width = pixels.shape[1] // samples
    kinds = kinds or [0] * height
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    data = zlib.compress(_filter_rows(pixels, samples, kinds))
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", data) + _chunk(b"IEND", b"")


def test_grey_image_every_filter_type():
    rng = np.random.default_rng(5)
    pixels = rng.integers(0, 256, size=(60, 55), dtype=np.uint8)
    png = make_png(pixels, kinds=[i % 5 for i in range(60)])
    got = decode_record(png, 50)
    assert got["decodable"] and (got["width"], got["height"], got["channels"]) == (55, 60, 1)
    assert got["window"].tolist() == pixels[:50, :50].astype(float).reshape(-1).tolist()


def test_colour_small_and_broken_files():
    rgb = make_png(np.zeros((60, 60 * 3), dtype=np.uint8), colour=2)
    got = decode_record(rgb, 50)
    assert got["decodable"] and got["channels"] == 3 and got["window"] is None
    small = decode_record(make_png(np.zeros((40, 46), dtype=np.uint8)), 50)
    assert small["decodable"] and small["window"] is None
    whole = make_png(np.zeros((60, 60), dtype=np.uint8))
    for broken in (whole[:-20], whole[:40], b"not an image", None):
        got = decode_record(broken, 50)
        assert got["decodable"] is False and got["width"] is None and got["error"]


def _packed(samples: np.ndarray, depth: int) -> np.ndarray:
    """Rows of samples as bytes, several samples to a byte."""
    bits = (samples[:, :, None] >> np.arange(depth)[::-1]) & 1
    return np.packbits(bits.reshape(len(samples), -1).astype(np.uint8), axis=1)


def test_packed_and_interlaced_images():
    rng = np.random.default_rng(3)
    passes = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
    for depth, interlace, (height, width) in itertools.product((1, 2, 4, 8), (0, 1), ((9, 13), (1, 2), (21, 8))):
        samples = rng.integers(0, 1 << depth, size=(height, width))
        data = b""
        for x, y, dx, dy in passes if interlace else [(0, 0, 1, 1)]:
            part = samples[y::dy, x::dx]
            if part.size:
                data += _filter_rows(_packed(part, depth), 1, [(i + 1) % 5 for i in range(len(part))])
        file = b"\x89PNG\r\n\x1a\n" + b"".join(_chunk(*c) for c in (
            (b"IHDR", struct.pack(">IIBBBBB", width, height, depth, 0, 0, 0, interlace)),
            (b"IDAT", zlib.compress(data)), (b"IEND", b"")))
        grey = (samples * 255 // ((1 << depth) - 1)).astype(np.uint8)
        assert np.array_equal(decode_png(file)[3], grey)
        crop = min(height, width, 7)
        assert np.array_equal(decode_png(file, crop)[3], grey[:crop, :crop])


def test_spark_image_source_gives_the_same_windows(spark, tmp_path):
    from tessera.sources.files import scan_image_windows
    rng = np.random.default_rng(8)
    images = {
        "a_0001.png": rng.integers(0, 256, size=(55, 60), dtype=np.uint8),
        "b_0001.png": rng.integers(0, 256, size=(50, 50), dtype=np.uint8),
        "c_0001.png": rng.integers(0, 256, size=(40, 46), dtype=np.uint8),
    }
    for name, pixels in images.items():
        (tmp_path / name).write_bytes(make_png(pixels, kinds=[i % 5 for i in range(pixels.shape[0])]))
    (tmp_path / "d_0001.png").write_bytes(make_png(np.zeros((60, 60), dtype=np.uint8))[:60])
    (tmp_path / "e_0001.png").write_bytes(make_png(np.zeros((60, 180), dtype=np.uint8), colour=2))
    got = {r["path"].rsplit("/", 1)[1]: r for r in scan_image_windows(spark, str(tmp_path)).collect()}
    assert got["d_0001.png"]["decodable"] is False and got["d_0001.png"]["window"] is None
    assert got["e_0001.png"]["channels"] == 3 and got["e_0001.png"]["window"] is None
    for name, pixels in images.items():
        ours = decode_record(make_png(pixels), 50)
        row = got[name]
        assert row["decodable"] and (row["width"], row["height"], row["channels"]) == \
            (ours["width"], ours["height"], ours["channels"])
        assert (row["window"] is None) == (ours["window"] is None)
        assert row["window"] is None or np.array_equal(row["window"], ours["window"])


def test_property_random_images_decode_exactly():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=30, deadline=None)
    @given(h=st.integers(1, 12), w=st.integers(1, 12), colour=st.sampled_from([0, 2]),
           seed=st.integers(0, 10_000), data=st.data())
    def check(h, w, colour, seed, data):
        samples = 1 if colour == 0 else 3
        pixels = np.random.default_rng(seed).integers(0, 256, size=(h, w * samples), dtype=np.uint8)
        kinds = data.draw(st.lists(st.integers(0, 4), min_size=h, max_size=h))
        width, height, channels, grey = decode_png(make_png(pixels, colour=colour, kinds=kinds))
        assert (width, height, channels) == (w, h, samples)
        if colour == 0:
            assert np.array_equal(grey, pixels)
        else:
            assert grey is None

    check()
