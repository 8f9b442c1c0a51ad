"""Regex detection of PII: email addresses, IPv4 addresses, card and international phone numbers.

For each kind, the leftmost non-overlapping matches are taken, and those that fail validation are
dropped without retrying. Every search is linear in the length of the text. No pattern repeats a
group without bound, because the regex engine would use memory for every repetition.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

PATTERN_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(
    r"@[A-Za-z0-9-]+\.[A-Za-z0-9-][A-Za-z0-9.-]*?(?!\.?[A-Za-z0-9-])"
)
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])"
)
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every valid IP, card or phone match lies within a single match of this pattern.
NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9-]{6,}")
# Matches the start of a UTF-8 character that no PII match contains, so text can be split before it.
SAFE_SPLIT_PATTERN = re.compile(rb"[^A-Za-z0-9._%+@() \x80-\xbf-]|(?<=[A-Za-z]) ")
STRIP_PUNCTUATION_TABLE = str.maketrans("", "", "+ ().-")
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (``PATTERN_KINDS`` order) and then by start."""
    spans = list(_find_emails(text))
    detectors = (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    )
    for numeric_run in NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *numeric_run.span())
            spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return sort_by_kind(spans)


def sort_by_kind(spans: Iterable[Span]) -> list[Span]:
    """Stable-sort spans by kind, in ``PATTERN_KINDS`` order."""
    return sorted(spans, key=lambda span: PATTERN_KINDS.index(span[0]))


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(LUHN_DOUBLED[value] for value in values[1::2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Scanning back from the @ avoids trying every start in a long word."""
    prev_end = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        at_index = domain.start()
        min_start = max(prev_end, text.rfind("@", prev_end, at_index))
        start = min_start + len(text[min_start:at_index].rstrip(LOCAL_PART_CHARS))
        if start < at_index:
            prev_end = domain.end()
            yield "email", start, prev_end


def _extract_digits(match: str) -> str:
    return match.translate(STRIP_PUNCTUATION_TABLE)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return passes_luhn(_extract_digits(match))


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15
