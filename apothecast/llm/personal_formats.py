"""PII formats: how each is detected, validated, and converted to and from a mixed-radix number."""

from __future__ import annotations

import re
import string
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from apothecast.functions import let
from apothecast.llm.columns import array_sum, extract_matches
from apothecast.llm.feistel import place

DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy")

# Replacement preserves each character's case and alphabet: Latin, accented Latin, Greek or Cyrillic.
_LETTERS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = [string.digits, *_LETTERS, *(letters.upper() for letters in _LETTERS)]
_SYMBOL = f"[{''.join(_ALPHABETS)}]"

# Country codes keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}


def interleave(parts: Column, values: Column) -> Column:
    """Concatenate two string arrays as ``parts[0] + values[0] + parts[1] + ...``"""
    return F.concat_ws(
        "", F.zip_with(parts, values, lambda part, value: F.concat_ws("", part, value))
    )


class Format(ABC):
    """Base class for PII values that match ``pattern``.

    Formats of the same ``kind`` share a permutation, so different representations of a value stay linked.
    """

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Apply any validation that the regex cannot express."""
        return F.lit(True)

    @abstractmethod
    def read(self, value: Column) -> Column:
        """Parse a valid value into an array of (digit, radix) pairs."""

    @abstractmethod
    def write(self, value: Column, digits: Column) -> Column:
        """Build a valid value from mixed-radix ``digits``, preserving the formatting of ``value``."""


class Characters(Format):
    """Replaces letters and digits, preserving separators and anything matched by ``head`` or ``tail``."""

    head = ""
    tail = ""

    def read(self, value: Column) -> Column:
        def encode_char(char: Column) -> Column:
            return let(
                _alphabet(char),
                lambda alphabet: place(
                    F.position(char, alphabet) - 1, F.length(alphabet)
                ),
            )

        return F.transform(extract_matches(self._parts(value)[1], _SYMBOL), encode_char)

    def write(self, value: Column, digits: Column) -> Column:
        def decode_char(original_char: Column, digit: Column) -> Column:
            return F.substring(_alphabet(original_char), (digit + 1).cast("int"), 1)

        prefix, body, suffix = self._parts(value)
        chars = F.zip_with(extract_matches(body, _SYMBOL), digits, decode_char)
        return F.concat(prefix, interleave(F.split(body, _SYMBOL), chars), suffix)

    def _parts(self, value: Column) -> list[Column]:
        return [
            F.regexp_extract(value, f"^({self.head})(.*?)({self.tail})$", group)
            for group in (1, 2, 3)
        ]


def _alphabet(char: Column) -> Column:
    return F.filter(F.lit(_ALPHABETS), lambda alphabet: alphabet.contains(char))[0]


class Email(Characters):
    """An email address. Only the top-level domain is preserved."""

    kind = "email"
    pattern = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
    tail = r"\.\p{L}+"


class Secret(Characters):
    """A cloud access key ID, or a value assigned to a key such as ``password``."""

    kind = "secret"
    _assignment = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["']|: ?(?=\S{0,200}\d))"""
    pattern = rf"AKIA[A-Z0-9]{{16}}|{_assignment}[\w+/-][\w+/.-]{{6,2000}}[\w+/-]"
    head = f"AKIA|{_assignment}"


class Phone(Characters):
    """A North American or international phone number. The country code is preserved."""

    kind = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ .-]?\(?\d){7,14}"
    head = r"\+1|1(?=(?:\D*\d){10}$)|\+\d{1,3}(?=\D)|\+\d|"


class Card(Characters):
    """A Luhn-valid payment card number. The first digit is preserved and the check digit is recomputed."""

    kind = "card"
    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    head = tail = r"\d"

    def is_valid(self, value: Column) -> Column:
        return _luhn_sum(value) % 10 == 0

    def write(self, value: Column, digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return F.concat(
                payload,
                F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10).cast("string"),
            )

        return let(
            F.regexp_replace(super().write(value, digits), r"\d$", ""),
            append_check_digit,
        )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index_from_end: Column) -> Column:
        return (
            F.when(index_from_end % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return array_sum(
        F.transform(
            F.reverse(extract_matches(number, r"\d")).cast("array<int>"), weight_digit
        )
    )


class Iban(Characters):
    """An IBAN that passes the mod 97 check. The country code is preserved and the check digits are recomputed."""

    kind = "iban"
    pattern = "|".join(
        rf"(?:{countries})(?!00|01|99)\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    head = "...."

    def is_valid(self, value: Column) -> Column:
        return F.substring(value, 3, 2) == _iban_check_digits(value)

    def write(self, value: Column, digits: Column) -> Column:
        return let(
            super().write(value, digits),
            lambda iban: F.overlay(iban, _iban_check_digits(iban), 3),
        )


def _iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    chars = extract_matches(
        F.regexp_replace(iban, "^(..)..(.*)$", "$2 $1 00"), "[A-Z0-9]"
    )
    return F.lpad(
        (98 - F.aggregate(chars, F.lit(0), update_remainder)).cast("string"), 2, "0"
    )


class SocialSecurityNumber(Format):
    """A US Social Security number: area 001-899 (excluding 666), group 01-99, serial 0001-9999."""

    kind = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"

    def read(self, value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[index].cast("int") for index in range(3)
        )
        return F.array(
            place(area - 1 - (area > 666).cast("int"), 898),
            place(group - 1, 99),
            place(serial - 1, 9999),
        )

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IpAddress(Format):
    """An IPv4 address. The number of digits in each octet is preserved."""

    kind = "ip"
    _octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    pattern = rf"{_octet}(?:\.{_octet}){{3}}"

    def read(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            return place(
                octet.cast("int") - self._least(octet),
                F.lit([10, 90, 156])[F.length(octet) - 1],
            )

        return F.transform(extract_matches(value, r"\d+"), encode_octet)

    def write(self, value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            extract_matches(value, r"\d+"),
            digits,
            lambda octet, digit: self._least(octet) + digit,
        )
        return F.concat_ws(".", octets.cast("array<string>"))

    @staticmethod
    def _least(octet: Column) -> Column:
        return F.lit([0, 10, 100])[F.length(octet) - 1]


class Date(Format):
    """A valid calendar date from 1900 to 2099, in a ``layout`` made of ``yyyy``, ``MM``, ``dd`` and separators."""

    kind = "date"
    _first, _last = date(1900, 1, 1), date(2099, 12, 31)
    # The date range contains exactly 17 * 4297 days.
    _rows, _columns = 17, 4297

    def __init__(self, layout: str) -> None:
        if sorted(re.findall(r"\w+", layout)) != ["MM", "dd", "yyyy"]:
            raise ValueError(f"not a layout of yyyy, MM and dd: {layout}")
        self._layout = layout
        self.pattern = re.sub("[yMd]", r"\\d", re.escape(layout))

    def is_valid(self, value: Column) -> Column:
        return self._day(value).between(self._first, self._last)

    def read(self, value: Column) -> Column:
        days = F.date_diff(self._day(value), F.lit(self._first))
        return F.array(
            place(F.floor(days / self._columns), self._rows),
            place(days % self._columns, self._columns),
        )

    def write(self, value: Column, digits: Column) -> Column:
        new_date = F.date_add(
            F.lit(self._first), (digits[0] * self._columns + digits[1]).cast("int")
        )
        template = (
            self._layout.replace("dd", "%3$02d")
            .replace("MM", "%2$02d")
            .replace("yyyy", "%1$d")
        )
        return F.format_string(
            template, F.year(new_date), F.month(new_date), F.day(new_date)
        )

    def _day(self, value: Column) -> Column:
        fields = (
            F.substring(value, self._layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        return F.concat_ws("-", *fields).try_cast("date")


def standard_formats(date_layouts: Sequence[str] = DATE_LAYOUTS) -> list[Format]:
    """Return all built-in formats in order of match precedence."""
    numeric_formats = [Iban(), Card(), SocialSecurityNumber(), Phone(), IpAddress()]
    return [Email(), Secret(), *numeric_formats, *map(Date, date_layouts)]
