"""PII value formats: detection patterns, validation, and conversion to and from digits.

A valid value is encoded as a mixed-radix number. Any other number with the same radices decodes to
a valid value with the same layout, so permuting the numbers is format-preserving.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from string import digits as DECIMAL

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.columns import let

# Dates are permuted within the years 1900 to 2099, which span 17 x 4297 days.
FIRST_DAY = "1900-01-01"
DAY_RADICES = (17, 4297)

# SSN area numbers range from 1 to 899, excluding this one.
UNUSED_AREA = 666


@dataclass(frozen=True)
class ValueFormat:
    """A text format for one ``kind`` of PII value.

    ``pattern`` matches the value, subject to the ``before`` and ``after`` lookarounds. ``digits`` encodes a valid
    value as an array of (``digit``, ``radix``); ``write`` renders new digits in the original value's layout.
    """

    kind: str
    pattern: str
    digits: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull
    before: str = ""
    after: str = "(?![0-9A-Za-z])"


def _digit_struct(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("int").alias("digit"), F.lit(radix).cast("int").alias("radix")
    )


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _extract_numerals(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _to_decimal_digits(numerals: Column) -> Column:
    return F.transform(numerals, lambda numeral: _digit_struct(numeral, 10))


def _drop_first(items: Column, count: Column | int) -> Column:
    return F.filter(items, lambda _, index: index >= count)


def _replace_numerals(value: Column, numerals: Column) -> Column:
    """Replace the decimal digits of ``value`` in order, preserving all other characters."""
    separators = F.split(value, "[0-9]")
    return F.array_join(
        F.zip_with(
            separators,
            numerals.cast("array<string>"),
            lambda a, b: F.concat_ws("", a, b),
        ),
        "",
    )


def _alphabet_format(
    kind: str, pattern: str, alphabets: tuple[str, ...], varying: str, before: str = ""
) -> ValueFormat:
    """Build a format that keeps each character within the first of the ``alphabets`` that contains it.

    ``varying`` is a regex that splits a value into three capture groups. Only the second is replaced.
    """

    def extract_group(value: Column, group: int) -> Column:
        return F.regexp_extract(value, f"^{varying}$", group)

    def get_alphabet(char: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.lit(alphabet).contains(char), alphabet)
                for alphabet in alphabets
            ),
            char,
        )

    def to_digits(value: Column) -> Column:
        def encode_char(char: Column) -> Column:
            return _digit_struct(
                F.position(char, get_alphabet(char)) - 1, F.length(get_alphabet(char))
            )

        return F.transform(_split_characters(extract_group(value, 2)), encode_char)

    def from_digits(value: Column, new_digits: Column) -> Column:
        new_chars = F.zip_with(
            _split_characters(extract_group(value, 2)),
            new_digits,
            lambda char, digit: F.substr(get_alphabet(char), digit + 1, F.lit(1)),
        )
        return F.concat(
            extract_group(value, 1),
            F.array_join(new_chars, ""),
            extract_group(value, 3),
        )

    return ValueFormat(kind, pattern, to_digits, from_digits, before=before)


def _card_format() -> ValueFormat:
    """Build the card format, which keeps the leading industry identifier and recomputes the Luhn check digit."""

    def luhn_remainder(numerals: Column) -> Column:
        def apply_luhn_weight(numeral: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 0, numeral)
                .when(numeral < 5, 2 * numeral)
                .otherwise(2 * numeral - 9)
            )

        return (
            F.aggregate(
                F.transform(F.reverse(numerals), apply_luhn_weight),
                F.lit(0),
                lambda acc, x: acc + x,
            )
            % 10
        )

    def from_digits(value: Column, new_digits: Column) -> Column:
        payload = F.concat(F.slice(_extract_numerals(value), 1, 1), new_digits)
        return _replace_numerals(
            value,
            F.array_append(
                payload, (10 - luhn_remainder(F.array_append(payload, 0))) % 10
            ),
        )

    return ValueFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        digits=lambda value: _to_decimal_digits(
            F.slice(_extract_numerals(value), 2, F.size(_extract_numerals(value)) - 2)
        ),
        write=from_digits,
        is_valid=lambda value: luhn_remainder(_extract_numerals(value)) == 0,
        before=r"(?<!\d\.)",
    )


def _iban_format() -> ValueFormat:
    """Build the IBAN format, which keeps the country code and other letters and recomputes the mod-97 checksum."""

    def mod97_remainder(value: Column) -> Column:
        def append_mod97(acc: Column, number: Column) -> Column:
            return (acc * F.when(number < 10, 10).otherwise(100) + number) % 97

        rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
        numbers = F.transform(
            _split_characters(rotated), lambda char: F.conv(char, 36, 10).cast("int")
        )
        return F.aggregate(numbers, F.lit(0), append_mod97)

    def from_digits(value: Column, new_digits: Column) -> Column:
        def set_check_digits(iban: Column) -> Column:
            return F.overlay(
                iban, F.format_string("%02d", 98 - mod97_remainder(iban)), 3
            )

        return let(
            _replace_numerals(value, F.concat(F.lit([0, 0]), new_digits)),
            set_check_digits,
        )

    return ValueFormat(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){2,6}(?: \d{1,3})?)",
        digits=lambda value: _to_decimal_digits(
            _drop_first(_extract_numerals(value), 2)
        ),
        write=from_digits,
        is_valid=lambda value: mod97_remainder(value) == 1,
    )


def _phone_format() -> ValueFormat:
    """Build the phone format, which keeps up to two digits of the country calling code.

    A North American number encodes to the same digits with or without its calling code.
    """

    def prefix_length(value: Column) -> Column:
        is_national = ~value.startswith("+") & (F.size(_extract_numerals(value)) == 10)
        return F.when(is_national, 0).when(value.rlike(r"^\+?[17]"), 1).otherwise(2)

    north_american = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    international = r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d{1,8}+){1,5}"
    return ValueFormat(
        "phone",
        f"{north_american}|{international}",
        digits=lambda value: _to_decimal_digits(
            _drop_first(_extract_numerals(value), prefix_length(value))
        ),
        write=lambda value, new_digits: _replace_numerals(
            value,
            F.concat(
                F.slice(_extract_numerals(value), 1, prefix_length(value)), new_digits
            ),
        ),
        is_valid=lambda value: F.size(_extract_numerals(value)).between(8, 15),
        after=r"(?![0-9A-Za-z]|\.\d)",
    )


def _ssn_format() -> ValueFormat:
    """Build the SSN format, which requires a valid area number and nonzero group and serial numbers."""

    def split_fields(value: Column) -> list[Column]:
        return [F.split(value, "-")[index].cast("int") for index in range(3)]

    def is_valid(value: Column) -> Column:
        area, group, serial = split_fields(value)
        return area.between(1, 899) & (area != UNUSED_AREA) & (group > 0) & (serial > 0)

    def to_digits(value: Column) -> Column:
        area, group, serial = split_fields(value)
        area_index = area - 1 - (area > UNUSED_AREA).cast("int")
        return F.array(
            _digit_struct(area_index, 898),
            _digit_struct(serial - 1, 9999),
            _digit_struct(group - 1, 99),
        )

    def from_digits(_: Column, new_digits: Column) -> Column:
        area = new_digits[0] + 1 + (new_digits[0] + 1 >= UNUSED_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", area, new_digits[2] + 1, new_digits[1] + 1
        )

    return ValueFormat("ssn", r"\d{3}-\d{2}-\d{4}", to_digits, from_digits, is_valid)


def _ip_address_format() -> ValueFormat:
    """Build the IPv4 format, in which each octet stays below 256 and keeps its width and any leading zero."""

    def lower_bound(octet: Column) -> Column:
        return (
            F.when(octet.rlike("^[1-9]..$"), 100)
            .when(octet.rlike("^[1-9].$"), 10)
            .otherwise(0)
        )

    def encode_octet(octet: Column) -> Column:
        upper_bound = (
            F.when(octet.rlike("^[1-9]..$"), 256)
            .when(octet.rlike("^(0..|[1-9].)$"), 100)
            .otherwise(10)
        )
        return _digit_struct(
            octet.cast("int") - lower_bound(octet), upper_bound - lower_bound(octet)
        )

    def decode_octet(octet: Column, digit: Column) -> Column:
        return F.lpad((lower_bound(octet) + digit).cast("string"), F.length(octet), "0")

    return ValueFormat(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        digits=lambda value: F.transform(F.split(value, r"\."), encode_octet),
        write=lambda value, new_digits: F.array_join(
            F.zip_with(F.split(value, r"\."), new_digits, decode_octet), "."
        ),
        is_valid=lambda value: F.array_max(F.split(value, r"\.").cast("array<int>"))
        < 256,
        before=r"(?<!\d\.)",
        after=r"(?![0-9A-Za-z]|\.\d)",
    )


def _date_format(separator: str, field_order: str) -> ValueFormat:
    """Build a date format with year, month and day in ``field_order``, such as ``"ymd"`` or ``"dmy"``."""

    def reorder_fields(
        value: Column, source_order: str, target_order: str, delimiter: str
    ) -> Column:
        replacement = delimiter.join(
            f"${source_order.index(field) + 1}" for field in target_order
        )
        return F.regexp_replace(value, r"(\d+)\D(\d+)\D(\d+)", replacement)

    def day_offset(value: Column) -> Column:
        return F.datediff(
            reorder_fields(value, field_order, "ymd", "-").try_cast("date"),
            F.lit(FIRST_DAY),
        )

    def from_digits(_: Column, new_digits: Column) -> Column:
        return reorder_fields(
            F.date_add(
                F.lit(FIRST_DAY), new_digits[0] * low_radix + new_digits[1]
            ).cast("string"),
            "ymd",
            field_order,
            separator,
        )

    high_radix, low_radix = DAY_RADICES
    return ValueFormat(
        "date",
        f"[{separator}]".join(
            r"\d{4}" if field == "y" else r"\d{2}" for field in field_order
        ),
        digits=lambda value: F.array(
            _digit_struct(F.floor(day_offset(value) / low_radix), high_radix),
            _digit_struct(day_offset(value) % low_radix, low_radix),
        ),
        write=from_digits,
        is_valid=lambda value: day_offset(value).between(0, high_radix * low_radix - 1),
        after=r"(?:(?=T\d)|(?![0-9A-Za-z]))",
    )


_ALPHANUMERIC = (DECIMAL, ascii_lowercase, ascii_uppercase)
_EMAIL_LOCAL_CHAR = r"[\p{L}0-9._%+-]"

# If several formats match at the same position, the first one listed takes precedence.
VALUE_FORMATS = (
    _alphabet_format(
        "email",
        _EMAIL_LOCAL_CHAR + r"++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _ALPHANUMERIC,
        varying=r"()(.*)(\.[A-Za-z]+)",
        before=f"(?<!{_EMAIL_LOCAL_CHAR})",
    ),
    _alphabet_format(
        "secret", "A[KS]IA[0-9A-Z]{16}", _ALPHANUMERIC, varying="(.{4})(.*)()"
    ),
    _alphabet_format(
        "secret",
        "[0-9A-Fa-f]{32,128}",
        (DECIMAL, "abcdef", "ABCDEF"),
        varying="()(.*)()",
        before=r"(?=[0-9A-Fa-f]{32})(?<=(?i:token|key|secret|password)\W{1,8})",
    ),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _ip_address_format(),
    _phone_format(),
    _date_format("-", "ymd"),
    _date_format("/", "ymd"),
    _date_format("/", "mdy"),
    _date_format(".", "dmy"),
)
