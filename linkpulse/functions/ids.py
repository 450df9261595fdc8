"""Device ids as they should be compared."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_device(device_id: Column) -> Column:
    """Equal for ids that differ only in spaces around them or in the case of A-Z; empty for those that name no device."""
    return F.translate(F.trim(device_id), string.ascii_uppercase, string.ascii_lowercase)
