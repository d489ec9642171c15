"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range in code points, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    values = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip_address(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    return (
        len(found) >= 12
        and 12 <= len(digits := _extract_digits(found)) <= 19
        and passes_luhn(digits)
    )


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# Regex and validator for each kind; group 1 captures the value. A second alternative consumes
# a non-matching run, which would otherwise be retried from each of its characters.
_PATTERNS = {
    "email": (
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+", _is_ip_address),
    "card": (r"([0-9](?:[ -]?[0-9])++)", _is_card),
    "phone": (r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and drop those that fail validation."""
    if not re.search("[0-9@]", text):
        return []
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[1])
    ]
