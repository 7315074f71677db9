"""PII detection and redaction using regex patterns, validators and context scoring.

Each recognizer finds candidate spans with a regex. Its validator, a checksum where the format has
one, drops invalid matches. Nearby context words then raise or lower the score, and a span is
reported if its score meets the threshold. The four base kinds are reported regardless of score.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, when

from settlebook.llm.columns import text_or_empty

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_DIGITS = "0123456789"
_NOT_DIGITS = regex.compile(r"[^0-9]+")
_LETTERS = regex.compile(r"\p{L}+")

# Negative context words: a nearby number is more likely a reference number than PII.
_REFERENCE_WORDS = frozenset("invoice isbn order serial sku tracking version".split())
# Context words for card and phone numbers, in English, German, French and Spanish.
_CARD_WORDS = "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
_PHONE_WORDS = "phone telephone tel mobile cell fax call telefon handy téléphone portable teléfono móvil"


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    ``score`` is the score of a valid match before context adjustment, and ``context`` lists the
    words that boost it. ``needs`` is a prefilter: a text is searched only if it contains one of
    those substrings. ``base`` kinds are reported even below the threshold.
    """

    kind: str
    pattern: regex.Pattern
    score: float
    context: str = ""
    is_valid: Callable[[str], bool] = bool
    needs: Sequence[str] = _DIGITS
    base: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        if not any(substring in text for substring in self.needs):
            return
        for match in self.pattern.finditer(text):
            if self.is_valid(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        nearby_words = set(_LETTERS.findall(context_text.lower()))
        if nearby_words.intersection(self.context.split()):
            return min(self.score + CONTEXT_WEIGHT, 1.0)
        if nearby_words & _REFERENCE_WORDS:
            return max(self.score - CONTEXT_WEIGHT, 0.0)
        return self.score


def passes_luhn(digits: str) -> bool:
    """Validate a card number with the Luhn (mod 10) checksum."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN with the ISO 7064 mod 97 checksum, mapping letters to 10-35."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_digit_validator(
    min_len: int, max_len: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    def is_valid(match: str) -> bool:
        digits = _NOT_DIGITS.sub("", match)
        return min_len <= len(digits) <= max_len and check(digits)

    return is_valid


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# The lookbehinds in the first two patterns only avoid rescanning a long run of characters from
# every position. They do not affect what matches.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        score=0.85,
        context="email mail mailto contact kontakt courriel correo",
        needs="@",
        base=True,
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        score=0.6,
        context="ip address host client server login",
        is_valid=_is_ipv4,
        base=True,
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        score=0.65,
        context=_CARD_WORDS,
        is_valid=_make_digit_validator(14, 19, passes_luhn),
        base=True,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        score=0.65,
        context=_PHONE_WORDS,
        is_valid=_make_digit_validator(10, 15),
        needs="+",
        base=True,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        regex.compile(
            rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}})\b"
        ),
        score=0.9,
        context="iban account bank konto compte cuenta",
        is_valid=passes_mod_97,
    ),
    # A card number next to other digits, such as an expiry date, which the base pattern also consumes.
    Recognizer(
        "embedded_card",
        regex.compile(
            r"(?<![\w.])[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b"
        ),
        score=0.55,
        context=_CARD_WORDS,
        is_valid=_make_digit_validator(15, 16, passes_luhn),
    ),
    Recognizer(
        "local_phone",
        regex.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}\b"),
        score=0.3,
        context=_PHONE_WORDS,
        is_valid=_make_digit_validator(9, 12),
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        score=0.5,
        context="ssn social security taxpayer",
        is_valid=_is_social_security_number,
        needs="-",
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        score=0.6,
        context="ip address host client server login",
        is_valid=_is_ipv6,
        needs=":",
    ),
    Recognizer(
        "secret",
        regex.compile(
            r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\K[\w+/~-]{8,}+=*"""
        ),
        score=0.9,
        is_valid=lambda value: any(digit in value for digit in _DIGITS),
        needs="=:",
    ),
    Recognizer(
        "access_key",
        regex.compile(r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b"),
        score=0.9,
        needs=("AKIA", "ghp_"),
    ),
)


def scan_text(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then by recognizer order.

    Base spans are always kept, even if they overlap. Others are dropped if earlier spans cover them.
    """
    candidates = [
        (span, recognizer.base)
        for recognizer in recognizers
        for span in recognizer.spans(text)
        if recognizer.base or span.score >= threshold
    ]
    spans, max_end = [], 0
    for span, is_base in sorted(candidates, key=lambda candidate: candidate[0].start):
        if is_base or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def mask_text(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder like ``[EMAIL]``. Overlapping spans merge into the first."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Texts are scanned in full, in linear time and without a shuffle. Null and empty texts have no
    spans. All rows are preserved, including duplicates. An existing ``spans`` column is replaced.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            scan_text(text.as_py(), recognizers, threshold) for text in texts
        ]
        return pa.array(spans_per_text, _SPANS_ARROW_TYPE)

    return docs.withColumn("spans", _apply_text_udf(scan, _SPANS_SCHEMA))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Mask every PII span in ``text``. Null texts stay null, and no rows are dropped."""

    def redact(texts: pa.Array) -> pa.Array:
        strings = (text.as_py() for text in texts)
        return pa.array(
            (mask_text(t, scan_text(t, recognizers, threshold)) for t in strings),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), _apply_text_udf(redact, "string"))
    )


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    return arrow_udf(func, return_type)(text_or_empty("text"))
