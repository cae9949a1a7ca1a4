"""PII detection patterns. Each runs in linear time, even on long or adversarial input."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Identifier:
    """A detector for one type of personal identifier.

    `canonical` returns the canonical form of a match, or None if the match fails validation.
    `hint` is a cheap RE2 prefilter that must match every text containing the identifier.
    """

    kind: str
    hint: str
    pattern: str
    canonical: Callable[[str], str | None]

    def find(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield (start, end, canonical value) for each leftmost non-overlapping match, if valid."""
        for match in re.finditer(self.pattern, text):
            if value := self.canonical(match[0]):
                yield match.start(), match.end(), value


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _normalise_email(text: str) -> str | None:
    return text.lower() if "@" in text else None


def _normalise_ip(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card(text: str) -> str | None:
    digits = _extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return None
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        digits if (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0 else None
    )


def _normalise_phone(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 10 <= len(digits) <= 15 else None


# The email pattern also consumes local parts with no domain, to avoid rescanning them.
IDENTIFIERS = (
    Identifier(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?",
        _normalise_email,
    ),
    Identifier(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _normalise_ip
    ),
    Identifier("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])+", _normalise_card),
    Identifier("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _normalise_phone),
)


def identifier_from_names(kind: str, *names: str) -> Identifier:
    """Build a case-insensitive, whole-word `Identifier` for names, e.g. of people or diagnoses."""
    alternation = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return Identifier(
        kind, f"(?i:{alternation})", rf"(?i)(?<!\w)(?:{alternation})(?!\w)", str.lower
    )
