"""Zipped shapefile layers decoded into attribute columns plus a polygon struct.

Archives are read with Spark's ``binaryFile`` source and decoded inside the
tasks (``mapInPandas``): one archive is never split, so parallelism is one
archive per task, and rows leave each task in bounded batches.  Attribute
types follow the ``.dbf`` field types; ring orientation decides which rings
start a polygon (clockwise) and which are holes (counter-clockwise).
"""

from __future__ import annotations

import io
import json
import struct
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

POLYGON_TYPES = (5, 15, 25)          # polygon, polygon Z, polygon M
GEOMETRY_DDL = "struct<srid:int,parts:array<array<array<struct<x:double,y:double>>>>>"


def _members(content: bytes):
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = sorted(archive.namelist())
    shp = next(n for n in names if n.lower().endswith(".shp"))
    stem = shp[:-4]
    dbf = next(n for n in names if n.lower() == (stem + ".dbf").lower())
    cpg = next((n for n in names if n.lower() == (stem + ".cpg").lower()), None)
    encoding = archive.read(cpg).decode("ascii").strip() if cpg else "utf-8"
    return archive.read(shp), archive.read(dbf), encoding


def dbf_fields(dbf: bytes) -> list[tuple[str, str, int, int]]:
    """(name, type letter, length, decimals) of each attribute field."""
    header_len = struct.unpack("<H", dbf[8:10])[0]
    fields, pos = [], 32
    while pos < header_len - 1 and dbf[pos] != 0x0D:
        raw = dbf[pos:pos + 32]
        name = raw[:11].split(b"\x00")[0].decode("ascii")
        fields.append((name, chr(raw[11]), raw[16], raw[17]))
        pos += 32
    return fields


def spark_type(ftype: str, decimals: int) -> str:
    if ftype == "N":
        return "bigint" if decimals == 0 else "double"
    if ftype == "F":
        return "double"
    if ftype == "L":
        return "boolean"
    return "string"


def _value(text: str, ftype: str, decimals: int):
    text = text.strip()
    if ftype in ("N", "F"):
        if not text or set(text) <= {"*"}:
            return None
        return int(float(text)) if ftype == "N" and decimals == 0 else float(text)
    if ftype == "L":
        return None if text in ("", "?") else text in ("Y", "y", "T", "t")
    return text or None


def dbf_records(dbf: bytes, encoding: str):
    """Attributes of each record in file order; None for a deleted one, whose
    shape is still in the other file."""
    n = struct.unpack("<I", dbf[4:8])[0]
    header_len, record_len = struct.unpack("<HH", dbf[8:12])
    fields = dbf_fields(dbf)
    for i in range(n):
        rec = dbf[header_len + i * record_len: header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            yield None
            continue
        out, pos = {}, 1
        for name, ftype, length, decimals in fields:
            out[name] = _value(rec[pos:pos + length].decode(encoding, errors="replace"), ftype, decimals)
            pos += length
        yield out


def _signed_area(ring) -> float:
    x0, y0 = ring[0]["x"], ring[0]["y"]
    s = 0.0
    for a, b in zip(ring, ring[1:]):
        s += (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)
    return s / 2


def _inside(ring, outer) -> bool:
    """The middle of the first edge of `ring` lies inside `outer` (even-odd rule)."""
    x, y = (ring[0]["x"] + ring[1]["x"]) / 2, (ring[0]["y"] + ring[1]["y"]) / 2
    crossed = [a for a, b in zip(outer, outer[1:]) if (a["y"] > y) != (b["y"] > y)
               and x < a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])]
    return len(crossed) % 2 == 1


def _rings_to_parts(rings: list) -> list:
    """Outer rings, each followed by the holes it contains.  A hole inside several
    outer rings belongs to the smallest; one inside none is a part of its own."""
    parts = [[r] for r in rings if _signed_area(r) < 0]
    by_size = sorted(parts, key=lambda part: -_signed_area(part[0]))
    for hole in (r for r in rings if _signed_area(r) >= 0):
        host = next((part for part in by_size if _inside(hole, part[0])), None)
        if host is None:
            parts.append([hole])
        else:
            host.append(hole)
    return parts


def shp_polygons(shp: bytes):
    """Polygon parts of each record: a list of parts, each a list of rings."""
    pos = 100
    while pos + 8 <= len(shp):
        _, words = struct.unpack(">ii", shp[pos:pos + 8])
        body = shp[pos + 8: pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape_type = struct.unpack("<i", body[:4])[0]
        if shape_type not in POLYGON_TYPES:
            yield None
            continue
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
        coords = struct.unpack(f"<{2 * n_points}d", body[44 + 4 * n_parts: 44 + 4 * n_parts + 16 * n_points])
        points = [{"x": coords[2 * i], "y": coords[2 * i + 1]} for i in range(n_points)]
        yield _rings_to_parts([points[start:end] for start, end in zip(starts, starts[1:] + [n_points])])


def read_shapefiles(spark: SparkSession, path: str, srid: int = 2154, batch_rows: int = 2000) -> DataFrame:
    """Every ``*.zip`` archive under `path` as rows of attributes plus ``geometry``."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def headers(batches):
        for pdf in batches:
            yield pd.DataFrame({"fields": [json.dumps(dbf_fields(_members(c)[1])) for c in pdf["content"]]})

    layouts = {r[0] for r in archives.mapInPandas(headers, "fields string").distinct().collect()}
    if len(layouts) != 1:
        raise ValueError(f"archives under {path} do not share one attribute layout")
    fields = [tuple(f) for f in json.loads(layouts.pop())]
    ddl = ", ".join(f"`{name}` {spark_type(t, d)}" for name, t, _, d in fields)
    schema = f"{ddl}, geometry {GEOMETRY_DDL}"
    names = [f[0] for f in fields]

    def decode(batches):
        for pdf in batches:
            for content in pdf["content"]:
                shp, dbf, encoding = _members(content)
                rows = []
                for attrs, parts in zip(dbf_records(dbf, encoding), shp_polygons(shp)):
                    if attrs is None:
                        continue
                    row = {n: attrs.get(n) for n in names}
                    row["geometry"] = None if parts is None else {"srid": srid, "parts": parts}
                    rows.append(row)
                    if len(rows) >= batch_rows:
                        yield pd.DataFrame(rows, columns=names + ["geometry"])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names + ["geometry"])

    return archives.mapInPandas(decode, schema)
