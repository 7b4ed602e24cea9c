"""Regex-based detection of structured PII. Matches serve as fixed labels for the CRF tagger."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "person")

# Patterns for email addresses, IPv4 addresses, payment cards and international phone numbers.
# Group 1 captures the match. A trailing alternative consumes runs in which no match can start,
# which keeps the search linear on very long words.
_EMAIL_PATTERN = re.compile(
    r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
_IP_PATTERN = re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+")
_CARD_PATTERN = re.compile(r"([0-9](?:[\x20-]?[0-9])++)")
_PHONE_PATTERN = re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])")
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII mention, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def is_card_number(text: str) -> bool:
    """Return whether `text` contains 13 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(text))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(text)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by kind and then start."""
    detectors = [("email", _EMAIL_PATTERN, bool)] if "@" in text else []
    if any(digit in text for digit in "0123456789"):
        detectors += [
            ("ip", _IP_PATTERN, _is_ip_address),
            ("card", _CARD_PATTERN, is_card_number),
            ("phone", _PHONE_PATTERN, _is_phone_number),
        ]
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]


def add_residual_matches(text: str, spans: list[Span]) -> list[Span]:
    """Add the matches exposed by masking `spans`, repeating until no new matches appear.

    For example, a card number directly before an IP address fails validation until the address
    is masked, because their digits are read as one number.
    """
    new_spans = spans
    while new_spans:
        chars = list(text)
        for _, start, end in new_spans:
            chars[start:end] = "<" * (end - start)
        text = "".join(chars)
        new_spans = find_pattern_spans(text)
        spans = spans + new_spans
    return spans


def sort_spans_by_kind(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag such as <EMAIL>. Overlapping spans use the first span's tag."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
