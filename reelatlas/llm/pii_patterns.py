"""Regex patterns and validators for structured PII."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A leftmost match never starts inside a run of digits; enforcing this with a lookbehind keeps the search linear.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A code point range ``[start, end)`` containing PII of type ``PII_KINDS[kind]``. Sorts by start, then kind."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: str, check_luhn: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind. Matches that fail validation are dropped, not retried."""
    spans = [Span(start, 0, end) for start, end in _find_emails(text)]
    pattern_validators = (
        (_IP_PATTERN, _is_valid_ipv4),
        (
            _CARD_PATTERN,
            lambda match: 14 <= len(_extract_digits(match)) <= 19
            and (not check_luhn or _passes_luhn(_extract_digits(match))),
        ),
        (_PHONE_PATTERN, lambda match: 10 <= len(_extract_digits(match)) <= 15),
    )
    for kind, (pattern, is_valid) in enumerate(pattern_validators, start=1):
        spans += [
            Span(match.start(), kind, match.end())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each email address by scanning outwards from the @.

    Trying to match the local part at every position would take quadratic time on long words.
    """
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _extract_digits(match: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", match)


def _is_valid_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
