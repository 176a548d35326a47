"""Column expressions shared by every job."""

from streamtally.functions.text import (
    decode_utf8,
    is_malformed_utf8,
    space_split,
    byte_length,
    char_length,
)
from streamtally.functions.headers import header_text, msg_id_from_headers
from streamtally.functions.routing import key_hash_partition, constant_partition

__all__ = [
    "decode_utf8",
    "is_malformed_utf8",
    "space_split",
    "byte_length",
    "char_length",
    "header_text",
    "msg_id_from_headers",
    "key_hash_partition",
    "constant_partition",
]
