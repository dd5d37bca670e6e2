"""Parse the boundary segments of a well-known binary (WKB) polygon. This module runs on the executors."""

from __future__ import annotations

import io
import struct

POLYGON, MULTIPOLYGON = 3, 6
BYTE_ORDERS = {b"\x00": ">", b"\x01": "<"}

Segment = tuple[int, float, float, float, float]


def border_segments(geometry: bytes | None) -> list[Segment]:
    """Return ``(polygon index, x1, y1, x2, y2)`` for each segment of every ring.

    Null, malformed or non-polygon geometry yields an empty list.
    """
    stream = io.BytesIO(geometry or b"")

    def unpack(byte_order: str, fmt: str) -> tuple:
        return struct.unpack(
            byte_order + fmt, stream.read(struct.calcsize(byte_order + fmt))
        )

    def read_header(*allowed_types: int) -> tuple[str, int, int]:
        byte_order = BYTE_ORDERS[stream.read(1)]
        geom_type, count = unpack(byte_order, "II")
        if geom_type not in allowed_types:
            raise KeyError(geom_type)
        return byte_order, geom_type, count

    segments = []
    try:
        byte_order, geom_type, count = read_header(POLYGON, MULTIPOLYGON)
        for polygon_idx in range(count if geom_type == MULTIPOLYGON else 1):
            byte_order, _, num_rings = (
                read_header(POLYGON)
                if geom_type == MULTIPOLYGON
                else (byte_order, geom_type, count)
            )
            for _ in range(num_rings):
                vertices = [
                    unpack(byte_order, "dd") for _ in range(*unpack(byte_order, "I"))
                ]
                segments += [
                    (polygon_idx, *start, *end)
                    for start, end in zip(vertices, vertices[1:] + vertices[:1])
                ]
    except (KeyError, struct.error):
        return []
    return segments
