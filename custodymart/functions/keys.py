"""Deterministic keys: version 5 UUIDs (RFC 4122, section 4.3) computed entirely in the JVM."""

from __future__ import annotations

from uuid import UUID

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodymart.functions import ColumnOrName, as_column

# Published ids and the manually maintained crosswalk depend on these namespaces and on the null placeholder.
OFFICE_NAMESPACE = UUID("12345678-1234-5678-1234-567812345678")
RESEARCH_NAMESPACE = UUID("12345678-1234-5678-1234-567812345678")
HOLD_ROOM_NAMESPACE = UUID("87654321-4321-6789-4321-678943216789")
NULL_PLACEHOLDER = "nan"


def uuid5_key(namespace: UUID, name: ColumnOrName) -> Column:
    """Return the same string as ``str(uuid.uuid5(namespace, name))``; null if ``name`` is null."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), as_column(name).cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        digest.substr(1, 8),
        F.lit("-"),
        digest.substr(9, 4),
        F.lit("-5"),
        digest.substr(14, 3),
        F.lit("-"),
        variant,
        digest.substr(18, 3),
        F.lit("-"),
        digest.substr(21, 12),
    )


def composite_key(namespace: UUID, *cols: ColumnOrName) -> Column:
    """Return the UUID of the column values joined by underscores, without normalizing them. Never null."""
    return uuid5_key(
        namespace,
        F.concat_ws("_", *(F.coalesce(col, F.lit(NULL_PLACEHOLDER)) for col in cols)),
    )


def uppercase_key(namespace: UUID, code: ColumnOrName) -> Column:
    """Return the UUID of the uppercased ``code``, so the key is case-insensitive."""
    return uuid5_key(namespace, F.upper(code))
