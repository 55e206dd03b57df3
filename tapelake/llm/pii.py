"""Detection and redaction of personally identifiable information (PII).

A regular expression finds candidate spans, a validator checks them, and context words raise or
lower their score. PII types with a distinctive format or checksum are always reported. Ambiguous
formats, such as a local phone number, require a supporting context word.
"""

import ipaddress
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapelake.llm.batches import map_texts

MIN_SCORE = 0.5
SUPPORT_BONUS, DOUBT_PENALTY = 0.3, 0.2
CHARACTERS_BEFORE, CHARACTERS_AFTER = 48, 24

# Context words that suggest a match is a false positive.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order sample serial sku version".split()
)
# Context words that indicate each PII type, in English, French, German and Spanish.
_EMAIL_CONTEXT_WORDS = "contact correo courriel email kontakt mail mailto"
_IP_CONTEXT_WORDS = "address adresse client dirección host ip ipv4 ipv6 login server"
_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call fax handy mobile móvil phone tel telefon telephone teléfono tél téléphone"
)
_BANK_CONTEXT_WORDS = (
    "account banco bank banque compte cuenta iban konto transfer virement überweisung"
)
_NATIONAL_ID_CONTEXT_WORDS = "dni identidad insee nif nir social sociale ssn taxpayer"

_WORD_PATTERN = regex.compile(r"\w+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has 15 to 34 characters, ignoring spaces, and a valid checksum."""
    iban = account.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    return lambda found: min_digits <= len(
        digits := _NON_DIGIT_PATTERN.sub("", found)
    ) <= max_digits and check(digits)


def _is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        return ipaddress.IPv6Address(found) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_us_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_french_nir(digits: str) -> bool:
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


def _is_spanish_dni(found: str) -> bool:
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(found[:8]) % 23] == found[-1]


class Recognizer(NamedTuple):
    """A detection rule for one PII type. Texts must first match the cheap `hint` prefilter."""

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting_words: str
    hint: str = "[0-9]"


# Email and IP matches are only attempted at the start of a run of valid characters or at the end of
# the previous match. This finds the same spans as trying every offset, in linear time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.8,
        _EMAIL_CONTEXT_WORDS,
        hint="@",
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.7, _IP_CONTEXT_WORDS
    ),
    Recognizer(
        "card",
        r"[0-9]++(?:[ -][0-9]++)*+",
        _make_digit_validator(14, 19, passes_luhn),
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(10, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.8,
        _BANK_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
        hint=":",
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9][ -]|[\w+])4(?:[ -]?[0-9]){12}(?![ -]?[0-9])",
        _make_digit_validator(13, 13, passes_luhn),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9)][ .-]?)\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![ .-]?[0-9])",
        _make_digit_validator(7, 11),
        0.2,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "us_ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_us_ssn,
        0.4,
        _NATIONAL_ID_CONTEXT_WORDS,
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]){14}\b",
        _make_digit_validator(15, 15, _is_french_nir),
        0.4,
        _NATIONAL_ID_CONTEXT_WORDS,
    ),
    Recognizer(
        "es_dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        _is_spanish_dni,
        0.4,
        _NATIONAL_ID_CONTEXT_WORDS,
    ),
)


class Span(NamedTuple):
    """A detected PII span. Offsets are 0-based code point indices, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class PiiScanner:
    """A set of compiled recognizers that reports spans scoring at least `min_score`."""

    def __init__(
        self,
        recognizers: Sequence[Recognizer] = RECOGNIZERS,
        min_score: float = MIN_SCORE,
    ) -> None:
        self.min_score = min_score
        self._hints = {
            recognizer.hint: regex.compile(recognizer.hint)
            for recognizer in recognizers
        }
        self._compiled = [
            (
                recognizer,
                regex.compile(recognizer.pattern),
                frozenset(recognizer.supporting_words.split()),
            )
            for recognizer in recognizers
        ]

    def spans(self, text: str) -> list[Span]:
        """Return spans ordered by start, then recognizer. Only different kinds can overlap."""
        matched_hints = {
            hint for hint, pattern in self._hints.items() if pattern.search(text)
        }
        detected_spans = []
        for recognizer, pattern, supporting_words in self._compiled:
            for match in (
                pattern.finditer(text) if recognizer.hint in matched_hints else ()
            ):
                if not recognizer.confirms(match[0]):
                    continue
                context_words = _get_context_words(text, *match.span())
                score = recognizer.score + SUPPORT_BONUS * bool(
                    context_words & supporting_words
                )
                score = round(
                    min(score, 1.0)
                    - DOUBT_PENALTY * bool(context_words & NEGATIVE_CONTEXT_WORDS),
                    6,
                )
                if score >= self.min_score:
                    detected_spans.append(Span(recognizer.kind, *match.span(), score))
        return sorted(detected_spans, key=lambda span: span.start)

    def mask(self, text: str) -> str:
        """Replace each span with `<KIND>`. Overlapping spans share the first span's placeholder."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


def find_spans(text: Column | str, scanner: PiiScanner | None = None) -> Column:
    """Return an array of PII spans (`kind`, `start`, `end`, `score`), empty for null text.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is
    discarded without retrying its substrings.
    """
    scanner = scanner or PiiScanner()
    span_type = pa.struct(
        zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
    )

    def scan_batch(texts: list[bytes]) -> pa.Array:
        spans = [scanner.spans(raw_text.decode(errors="replace")) for raw_text in texts]
        return pa.array(spans, pa.list_(span_type))

    fields = "kind: string, start: long, end: long, score: double"
    return map_texts(text, scan_batch, f"array<struct<{fields}>>")


def redact(text: Column | str, scanner: PiiScanner | None = None) -> Column:
    """Replace each PII span with a placeholder such as `<EMAIL>`. Nulls are preserved."""
    scanner = scanner or PiiScanner()

    def mask_batch(texts: list[bytes]) -> pa.Array:
        masked = [scanner.mask(raw_text.decode(errors="replace")) for raw_text in texts]
        return pa.array(masked, pa.string())

    return F.when(F.isnotnull(text), map_texts(text, mask_batch, "string"))


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    left_context = text[max(start - CHARACTERS_BEFORE, 0) : start]
    return set(
        _WORD_PATTERN.findall(
            f"{left_context} {text[end : end + CHARACTERS_AFTER]}".lower()
        )
    )
