"""Address text to host number."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
# Exactly four dot-separated decimal octets, no sign, space or leading zero.
DOTTED_QUAD = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ip_to_int(address: Column | str) -> Column:
    """Big-endian unsigned 32-bit number of a dotted IPv4 text, else 0.

    IPv6, empty, NULL and malformed texts all map to host 0, so statistics
    keyed by this number merge them into one host.  The arithmetic is in
    longs: an octet shifted by 24 overflows an int.
    """
    col = F.col(address) if isinstance(address, str) else address
    parts = F.split(col, r"\.")
    number = F.lit(0).cast("long")
    for i, weight in enumerate((16777216, 65536, 256, 1)):
        number = number + F.get(parts, i).try_cast("long") * F.lit(weight).cast("long")
    return F.when(F.coalesce(col.rlike(DOTTED_QUAD), F.lit(False)), number).otherwise(
        F.lit(0).cast("long"))


@F.pandas_udf(StringType())
def same_address_text(address: pd.Series) -> pd.Series:
    """One text for all spellings of an IPv6 address; any other text stays as it is."""
    def plain(text: str) -> str:
        try:
            return ipaddress.IPv6Address(text).exploded
        except ValueError:
            return text
    return address.map({a: plain(a) for a in address.dropna().unique() if ":" in a}).fillna(address)


@F.pandas_udf(StringType())
def _short_ipv6(address: pd.Series) -> pd.Series:
    def short(text: str) -> str:
        try:
            return str(ipaddress.IPv6Address(text))
        except ValueError:
            return text
    texts = {a: short(a) for a in address.dropna().unique()}
    return pd.Series([texts.get(a) for a in address], dtype=object)


def short_address(address: Column | str) -> Column:
    """An IPv6 address in its shortest lower-case form (RFC 5952); any other text stays as it is.

    Only texts with a colon are sent to Python.
    """
    col = F.col(address) if isinstance(address, str) else address
    return F.coalesce(_short_ipv6(F.when(F.contains(col, F.lit(":")), col)), col)
