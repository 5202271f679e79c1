"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.spans import Spans, is_digit


class PiiSpan(NamedTuple):
    """A text span in code point offsets (end exclusive), with its replacement string."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# The regex and match validator for each kind of PII. To avoid rescanning a long word from every
# character, the email pattern also consumes words with no domain, and the IP pattern matches only
# from the start of a number.
PII_DETECTORS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def may_contain_identifiers(texts: pa.Array) -> np.ndarray:
    """Return a mask of texts with an ``@`` or at least four digits. The rest can skip the scan."""
    text_spans = Spans.of(texts)
    text_bounds = np.append(text_spans.starts, len(text_spans.data))
    at_sign_counts, digit_counts = (
        np.diff(np.searchsorted(np.flatnonzero(mask), text_bounds))
        for mask in (text_spans.data == ord("@"), is_digit(text_spans.data))
    )
    return (at_sign_counts > 0) | (digit_counts >= 4)


def find_identifiers(text: str) -> list[PiiSpan]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and kind.

    A match that fails validation is discarded entirely. Matches of different kinds may overlap.
    """
    spans = [
        PiiSpan(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span.start)


def redact(text: str, spans: list[PiiSpan]) -> str:
    """Replace ``spans``, which must be sorted. Overlaps are merged and use the first replacement.

    The text is rescanned until clean, since redacting one identifier can expose an adjacent one.
    """
    while spans:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], span.replacement]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
        spans = find_identifiers(text)
    return text
