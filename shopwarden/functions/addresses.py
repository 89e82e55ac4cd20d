"""Column expressions for email addresses and comma-separated address lists."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column
from shopwarden.functions.text import or_empty, trim_whitespace

# A valid address has one '@', a non-empty local part, an interior dot in the domain and no Unicode whitespace.
EMAIL_ADDRESS_PATTERN = r"(?U)\A[^\s@]+@[^\s@]+\.[^\s@]+\z"


def is_valid_address(address: ColumnLike) -> Column:
    return column(address).rlike(EMAIL_ADDRESS_PATTERN)


def count_valid_addresses(addresses: ColumnLike) -> Column:
    """Count the list entries that are valid after trimming, including duplicates. Returns 0 for a null list."""
    entries = F.split(or_empty(addresses), ",")
    return F.size(
        F.filter(entries, lambda entry: is_valid_address(trim_whitespace(entry)))
    ).cast("bigint")


def lowercase_ascii(address: ColumnLike) -> Column:
    """Lowercase only A-Z, since addresses differing in the case of other letters may be different mailboxes."""
    return F.translate(address, string.ascii_uppercase, string.ascii_lowercase)
