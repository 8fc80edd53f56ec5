"""Text decoding of dBASE bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows-1252 characters of bytes 0x80 to 0x9F, in byte order. The five bytes
# the code page leaves undefined (0x81, 0x8D, 0x8F, 0x90, 0x9D) map to U+FFFD.
CP1252_HIGH = (
    "€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž�"
    "�‘’“”•–—˜™š›œ�žŸ"
)
_LATIN1_HIGH = "".join(chr(b) for b in range(0x80, 0xA0))


def decode_cp1252(raw: Column | str) -> Column:
    """Decode bytes as Windows-1252: one character per byte.

    Bytes 00-7F and A0-FF are the same code points in ISO-8859-1, so the bytes
    are decoded as ISO-8859-1 and the 32 characters of 80-9F are translated to
    their Windows-1252 meaning, all in JVM expressions.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.translate(F.decode(c, "ISO-8859-1"), _LATIN1_HIGH, CP1252_HIGH)
