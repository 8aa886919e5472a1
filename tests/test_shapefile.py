"""Shapefile archives with deleted records and holes stored out of order."""

import io
import struct
import zipfile

from territoria.sources.shapefile import read_shapefiles


def _ring(x, y, size, hole=False):
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return ring[::-1] if hole else ring


def _shape(number, rings):
    points = [p for ring in rings for p in ring]
    starts = [sum(map(len, rings[:k])) for k in range(len(rings))]
    body = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(points)) + struct.pack(f"<{len(rings)}i", *starts)
    body += b"".join(struct.pack("<2d", *p) for p in points)
    return struct.pack(">ii", number, len(body) // 2) + body


def _archive(records):
    """records: (deleted, one-letter code, rings)."""
    field = b"code".ljust(11, b"\0") + b"C" + bytes(4) + bytes([1, 0]) + bytes(14)
    table = struct.pack("<B3xIHH20x", 3, len(records), 65, 2) + field + b"\r"
    table += b"".join((b"*" if deleted else b" ") + code.encode() for deleted, code, _ in records)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a.shp", bytes(100) + b"".join(_shape(k, r[2]) for k, r in enumerate(records, 1)))
        archive.writestr("a.dbf", table)
    return out.getvalue()


def test_deleted_records_and_holes_by_containment(spark, tmp_path):
    two_parts = [_ring(0, 0, 9), _ring(20, 0, 9), _ring(2, 2, 1, hole=True)]
    (tmp_path / "a.zip").write_bytes(_archive([
        (False, "a", [_ring(0, 0, 1)]), (True, "b", [_ring(50, 50, 1)]), (False, "c", two_parts)]))
    rows = {r["code"]: r["geometry"]["parts"] for r in read_shapefiles(spark, str(tmp_path)).collect()}
    assert set(rows) == {"a", "c"}
    assert [[(ring[0]["x"], len(ring)) for ring in part] for part in rows["c"]] == [[(0.0, 5), (2.0, 5)], [(20.0, 5)]]
