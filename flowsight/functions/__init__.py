"""Column expressions: pure, row-local and compiled by whole-stage codegen."""

from flowsight.functions.addresses import ip_to_int
from flowsight.functions.flags import (
    FLAG_LETTERS, flag_mask, flags_from_mask, has_flag, tcp_flags)
from flowsight.functions.ports import SERVICE_PORTS

__all__ = [
    "ip_to_int", "FLAG_LETTERS", "flag_mask", "flags_from_mask", "has_flag", "tcp_flags",
    "SERVICE_PORTS",
]
