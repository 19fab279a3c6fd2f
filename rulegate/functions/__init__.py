"""Column expressions: payload decoding, verdict rules and text normalisation."""

from rulegate.functions.payload import (
    decoded_text,
    disposition,
    first_token,
    second_token,
    record_seq,
    utc_date,
)
from rulegate.functions.verdict import (
    not_configured_message,
    missing_rules_message,
    verdict_status,
)

__all__ = [
    "decoded_text",
    "disposition",
    "first_token",
    "second_token",
    "record_seq",
    "utc_date",
    "not_configured_message",
    "missing_rules_message",
    "verdict_status",
]
