"""Stable 64-bit surrogate keys derived from natural keys.

The key is the first 15 hexadecimal digits (60 bits) of the MD5 of the natural
key's UTF-8 bytes, read as a non-negative integer. It depends only on the value,
so every writer, bridge and rerun computes the same key with no join and no
dependence on partitioning or row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(natural_key: Column | str) -> Column:
    """64-bit key of a string column (null stays null)."""
    col = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    return F.conv(F.substring(F.md5(col), 1, 15), 16, 10).cast("long")
