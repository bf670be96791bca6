"""HMAC-SHA256 as a Column expression (RFC 2104), computed in the JVM.

The key pads are derived once on the driver from the secret; the hash itself
runs per row with Spark's ``sha2`` on binary input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(secret: bytes) -> tuple[str, str]:
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner.hex(), outer.hex()


def hmac_sha256_hex(secret: str | bytes, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``message`` under ``secret``."""
    raw = secret.encode("utf-8") if isinstance(secret, str) else secret
    inner_hex, outer_hex = _pads(raw)
    inner = F.unhex(F.lit(inner_hex))
    outer = F.unhex(F.lit(outer_hex))
    msg = F.encode(message, "UTF-8")
    inner_digest = F.unhex(F.sha2(F.concat(inner, msg), 256))
    return F.sha2(F.concat(outer, inner_digest), 256)
