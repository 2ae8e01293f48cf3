"""Which documents a classifier may learn from.

The fold depends on the document's id alone, so every run and every classifier holds out
the same third of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose labels are kept for testing; false for null."""
    checksum = F.crc32(doc_id.cast("string").cast("binary"))
    return F.coalesce(checksum % 3 == 1, F.lit(False))
