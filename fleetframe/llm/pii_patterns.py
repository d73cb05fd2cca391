"""Regex-based PII detection for e-mail addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The e-mail and IP patterns also match their leading run alone, so a failed candidate is consumed in
# one step. Retrying from each of its characters would take quadratic time.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the PII spans (kind, start, end) in ``text``, grouped by kind and then ordered by start.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped, and its substrings are not retried.
    """
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if any(digit in text for digit in "0123456789"):
        spans += [
            ("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if match[1] and _is_ip(match[0])
        ]
        spans += [
            ("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ]
        spans += [
            ("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ]
    return spans


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(digits: str) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)))
        % 10
        == 0
    )
