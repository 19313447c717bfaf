"""Resource ids in a short form for shuffles.

Most resources are named by a UUID, whose text takes 36 bytes and hardly compresses. Packed, it takes 17.
Any other text is kept as it is behind a mark, so every id comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWER_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
TEXT, UUID = bytearray(b"\0"), bytearray(b"\1")


def packed(column: str) -> Column:
    """The text ``column`` as bytes that are equal exactly where the texts are."""
    text = F.col(column)
    digits = F.unhex(F.translate(text, "-", ""))
    return F.when(text.rlike(LOWER_UUID), F.concat(F.lit(UUID), digits)).otherwise(F.concat(F.lit(TEXT), text.cast("binary")))


def unpacked(column: str) -> Column:
    """The text that :func:`packed` was given."""
    rest = F.expr(f"substring({column}, 2)")
    digits = F.lower(F.hex(rest))
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.substring(column, 1, 1) == F.lit(UUID), F.concat_ws("-", *parts)).otherwise(rest.cast("string"))
