"""TCP flag text parsing.

Flag texts are strings of flag letters such as ``S``, ``SA`` or ``FSPA``.
Letters are matched case-insensitively; other characters are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag letters in TCP header bit order (FIN, SYN, RST, PSH, ACK, URG); this is
# also the order in which a flag union is written out.
FLAG_LETTERS = "FSRPAU"

_FIELD = {"S": "has_syn", "A": "has_ack", "F": "has_fin", "R": "has_rst",
          "P": "has_psh", "U": "has_urg"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_flag(flags: Column | str, letter: str) -> Column:
    """True when the text holds the letter in either case; NULL text is False."""
    return F.coalesce(F.upper(_col(flags)).contains(letter.upper()), F.lit(False))


def tcp_flags(flags: Column | str) -> Column:
    """Struct of six booleans has_syn, has_ack, has_fin, has_rst, has_psh, has_urg."""
    return F.struct(*[has_flag(flags, letter).alias(_FIELD[letter]) for letter in "SAFRPU"])


def flag_mask(flags: Column | str) -> Column:
    """Bit mask of the set flags, bit i for FLAG_LETTERS[i]; 0 for NULL."""
    mask = F.lit(0)
    for i, letter in enumerate(FLAG_LETTERS):
        mask = mask + F.when(has_flag(flags, letter), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def flags_from_mask(mask: Column | str) -> Column:
    """Upper-case flag letters of a mask in FLAG_LETTERS order; NULL if none set."""
    m = _col(mask)
    text = F.concat_ws("", *[F.when((m.bitwiseAND(F.lit(1 << i))) != 0, F.lit(letter))
                             for i, letter in enumerate(FLAG_LETTERS)])
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)
