"""Publishing a copy of the staged lake in which tokens replace names and document numbers.

A token is the HMAC-SHA256 of the value under a secret key.  Equal values get
equal tokens in every table and load, so joins on names still work, and
without the key nobody can compute the token of a known name.  Tokens are
plain column expressions; the copy is scan, project, write.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidelake.sources.staged import read_staged, replace_load_partitions, staged_path

#: The columns of each table that name a client, a supplier or a document.
IDENTIFYING = {
    "clientes": ("nombre", "identificacion"),
    "proveedores": ("nombre_proveedor",),
    "transacciones": ("nombre_entidad",),
}

#: The shortest key that can't be found by trying.
KEY_BYTES = 16


def token(value: Column, key: bytes) -> Column:
    """The hexadecimal HMAC-SHA256 of a text under ``key``; null stays null."""
    if len(key) < KEY_BYTES:
        raise ValueError(f"the key needs at least {KEY_BYTES} bytes")
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def share_pseudonymized_lake(spark: SparkSession, staged_root: str, copy_root: str, key: bytes,
                             identifying: Mapping[str, Sequence[str]] = IDENTIFYING) -> None:
    """Write every staged table to ``copy_root``, by load day, with tokens in its identifying columns.

    Other columns, rows and repeats stay as they are.  The same key gives the
    same tokens in later runs, which replace the days they hold.  The key is
    written nowhere in the copy; Spark's event log, if it is on, holds query
    plans with what is derived from the key, so keep that log inside.
    """
    for entity, columns in identifying.items():
        rows = read_staged(spark, staged_root, entity)
        days = sorted(r["load_date"] for r in rows.select("load_date").distinct().collect())
        shared = rows.withColumns({c: token(F.col(c), key) for c in columns})
        replace_load_partitions(shared, staged_path(copy_root, entity), days, count_rows=False)
