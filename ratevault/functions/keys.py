"""Column expressions for building Data Vault hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5

from ratevault.functions.utc import to_utc_timestamp_ntz


def hash_key(first: Column | str, *others: Column | str, delimiter: str = "") -> Column:
    """Return the lower-case hex MD5 of the exact UTF-8 inputs joined by ``delimiter``, or null if any is null."""
    parts = [first]
    for part in others:
        parts += [lit(delimiter), part] if delimiter else [part]
    return md5(concat(*parts))


def timestamp_text(timestamp: Column | str) -> Column:
    """An instant as keys spell it: ``2024-02-03 09:00:01.25+00``, without trailing zeros."""
    return concat(to_utc_timestamp_ntz(timestamp).cast("string"), lit("+00"))
