"""Format-preserving PII pseudonymization using native Spark expressions.

A value that matches a known format and passes validation is parsed as a mixed-radix number,
permuted under a secret key, and rendered as another valid value of the same format. The mapping is
deterministic and one-to-one: equal values get the same pseudonym in every document, regardless of
separators, and distinct values never collide. No lookup table or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    explode,
    format_string,
    greatest,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    year,
    zip_with,
)

from opsight.llm.columns import let, flatten_struct, temp_column_name
from opsight.llm.feistel import permute

# A number must not be part of a longer word, number or dotted version.
_NUMBER_START = r"(?<![0-9A-Za-z])(?<!\d[.,])"
_NUMBER_END = r"(?:(?![0-9A-Za-z])|(?=T\d\d:))(?!\.\d)"

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


def pseudonymize(docs: DataFrame, key: str, *, inverse: bool = False) -> DataFrame:
    """Pseudonymize the PII in `text` and add `pii_kinds`, the type of each replaced value.

    Supported types are listed in `FORMATS`. Null text and text without PII are unchanged. With
    `inverse`, the same key restores the original values, except for non-ASCII letters in email
    addresses. IPv6 addresses are restored in expanded form, and days next to a month name lose
    any leading zero.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    text = col("text").cast("string")
    temp_col = temp_column_name()
    unchanged = struct(
        text.alias("text"), array().cast("array<string>").alias("pii_kinds")
    )
    result = when(
        text.rlike("[0-9@]"), _pseudonymize_text(text, key, inverse)
    ).otherwise(unchanged)
    return flatten_struct(
        docs.withColumn(temp_col, explode(array(result))),
        temp_col,
        ["text", "pii_kinds"],
    )


class Format:
    """Base class for PII formats. By default, every match is valid and all digits are permuted."""

    name: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Check whether a regex match is a valid value of this format."""
        return lit(True)

    def read(self, value: Column) -> tuple[Column, Column]:
        """Parse a value into the digits to permute and their radices."""
        digits = self.secret_digits(_extract_digits(value))
        return digits, array_repeat(lit(10), size(digits))

    def secret_digits(self, digits: Column) -> Column:
        """Select the decimal digits to permute."""
        return digits

    def write(self, value: Column, digits: Column) -> Column:
        """Render the value with `digits` in place of those extracted by `read`."""
        return _replace_matches(value, r"\d", digits)

    def context(self, value: Column) -> Column:
        """Return the tweak that is combined with the key to select the permutation."""
        return lit("")


class Email(Format):
    """Email address. Permutes the local part: digits stay digits, letters map to same-case A-Z."""

    name = "email"
    pattern = (
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,10}"
    )
    _SYMBOL = r"[\p{L}\d]"

    def read(self, value: Column) -> tuple[Column, Column]:
        def to_digit(char: Column) -> Column:
            letter_index = pmod(F.ascii(lower(char)) - ord("a"), lit(26))
            return when(char <= "9", F.ascii(char) - ord("0")).otherwise(letter_index)

        chars = _find_all(substring_index(value, "@", 1), self._SYMBOL)
        radices = transform(chars, lambda char: when(char <= "9", 10).otherwise(26))
        return transform(chars, to_digit), radices

    def write(self, value: Column, digits: Column) -> Column:
        def to_char(original: Column, digit: Column) -> Column:
            letter_base = when(lower(original) == original, ord("a")).otherwise(
                ord("A")
            )
            return F.char(
                digit + when(original <= "9", ord("0")).otherwise(letter_base)
            )

        local_part, domain = (substring_index(value, "@", side) for side in (1, -1))
        chars = zip_with(_find_all(local_part, self._SYMBOL), digits, to_char)
        return concat_ws("@", _replace_matches(local_part, self._SYMBOL, chars), domain)

    def context(self, value: Column) -> Column:
        local_part, domain = (
            substring_index(lower(value), "@", side) for side in (1, -1)
        )
        return concat_ws("@", regexp_replace(local_part, r"[a-z\d]", ""), domain)


class Iban(Format):
    """IBAN. Preserves the country code and any letters, and recomputes the check digits."""

    name = "iban"
    pattern = (
        r"[A-Z]{2}\d\d[A-Z\d]{11,30}"
        r"|[A-Z]{2}\d\d [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: \d{1,3})?"
    )

    def is_valid(self, value: Column) -> Column:
        return self._check_digits(value) == substring(value, 3, 2)

    def secret_digits(self, digits: Column) -> Column:
        return F.slice(digits, 3, size(digits))

    def write(self, value: Column, digits: Column) -> Column:
        replaced = _replace_matches(value, r"\d", concat(lit([0, 0]), digits))
        return let(replaced, lambda iban: overlay(iban, self._check_digits(iban), 3))

    def _check_digits(self, value: Column) -> Column:
        def update_remainder(acc: Column, char: Column) -> Column:
            return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

        rotated = concat(substr(value, lit(5)), substring(value, 1, 2), lit("00"))
        remainder = aggregate(_find_all(rotated, r"\S"), lit(0), update_remainder)
        return format_string("%02d", 98 - remainder)


class Card(Format):
    """Card number. Preserves the first (network) digit and recomputes the Luhn check digit."""

    name = "card"
    pattern = r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_digits(value)) % 10 == 0

    def secret_digits(self, digits: Column) -> Column:
        return F.slice(digits, 2, size(digits) - 2)

    def write(self, value: Column, digits: Column) -> Column:
        payload = array_prepend(digits, _extract_digits(value)[0])
        check_digit = pmod(-self._luhn_sum(array_append(payload, 0)), lit(10))
        return _replace_matches(value, r"\d", array_append(payload, check_digit))

    def _luhn_sum(self, digits: Column) -> Column:
        def apply_weight(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return aggregate(
            transform(reverse(digits), apply_weight), lit(0), lambda acc, x: acc + x
        )


class Ipv4(Format):
    """IPv4 address. Any address can map to any other, so the string length may change."""

    name = "ipv4"
    pattern = r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}"

    def is_valid(self, value: Column) -> Column:
        return array_max(_extract_numbers(value)) < 256

    def read(self, value: Column) -> tuple[Column, Column]:
        return _extract_numbers(value), lit([256] * 4)

    def write(self, value: Column, digits: Column) -> Column:
        return _replace_matches(value, r"\d+", digits)


class Ipv6(Format):
    """Global unicast IPv6 address (2000::/3). Maps to another, written with all eight groups."""

    name = "ipv6"
    pattern = (
        r"[23]\p{XDigit}{3}(?:(?::\p{XDigit}{1,4}){7}"
        r"|(?::\p{XDigit}{1,4}){1,5}:(?::\p{XDigit}{1,4}){1,5})"
    )
    _FIRST_GROUP = 0x2000

    def is_valid(self, value: Column) -> Column:
        return size(split(value, ":")) <= 8

    def read(self, value: Column) -> tuple[Column, Column]:
        zeros = concat(repeat(lit(":0"), 9 - size(split(value, ":"))), lit(":"))
        groups = split(replace(value, lit("::"), zeros), ":")
        radices = lit([self._FIRST_GROUP] + [0x10000] * 7)
        numbers = transform(groups, lambda group: conv(group, 16, 10).cast("int"))
        return zip_with(numbers, radices, lambda number, radix: number % radix), radices

    def write(self, value: Column, digits: Column) -> Column:
        def format_group(digit: Column, index: Column) -> Column:
            return lower(
                F.hex(when(index == 0, digit + self._FIRST_GROUP).otherwise(digit))
            )

        return array_join(transform(digits, format_group), ":")


class SocialSecurityNumber(Format):
    """US SSN. The area is 1 to 899 excluding 666, and the group and serial are nonzero."""

    name = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"

    def read(self, value: Column) -> tuple[Column, Column]:
        area, group, serial = (_extract_numbers(value)[index] - 1 for index in range(3))
        return array(area - (area > 665).cast("int"), group, serial), lit(
            [898, 99, 9999]
        )

    def write(self, value: Column, digits: Column) -> Column:
        area, group, serial = (digits[index] + 1 for index in range(3))
        return format_string(
            "%03d-%02d-%04d", area + (area > 665).cast("int"), group, serial
        )


class Date(Format):
    """Date from 1900 to 2099.

    Supported formats are 2001-03-27, 27.03.2001, 03/27/2001, 27 March 2001 and March 27, 2001.
    """

    name = "date"
    pattern = (
        r"(?:19|20)\d\d-\d\d-\d\d|(?:\d\d\.\d\d\.|\d\d/\d\d/"
        rf"|\d\d? (?:{_MONTHS}) |(?:{_MONTHS}) \d\d?, )(?:19|20)\d\d"
    )
    _FIRST_DAY = "1900-01-01"
    # The range 1900-2099 contains exactly 17 * 4297 days.
    _RADICES = (17, 4297)

    def is_valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def read(self, value: Column) -> tuple[Column, Column]:
        day_offset = self._day(value)
        radix = self._RADICES[1]
        return array((day_offset / radix).cast("int"), day_offset % radix), lit(
            list(self._RADICES)
        )

    def write(self, value: Column, digits: Column) -> Column:
        date = date_add(lit(self._FIRST_DAY), digits[0] * self._RADICES[1] + digits[1])
        iso = date.cast("string")
        iso_pattern = r"(\d+)-(\d+)-(\d+)"
        with_month = regexp_replace(
            value, _MONTHS, lit(_MONTHS.split("|"))[F.month(date) - 1]
        )
        return (
            when(
                value.contains(" "),
                _replace_matches(with_month, r"\d+", array(day(date), year(date))),
            )
            .when(value.contains("."), regexp_replace(iso, iso_pattern, "$3.$2.$1"))
            .when(value.contains("/"), regexp_replace(iso, iso_pattern, "$2/$3/$1"))
            .otherwise(iso)
        )

    def _day(self, value: Column) -> Column:
        month = array_position(
            lit(_MONTHS.split("|")), regexp_extract(value, _MONTHS, 0)
        )
        iso = regexp_replace(
            value, r"\D*(\d+)\D* (\d+)", format_string("$2-%d-$1", month)
        )
        iso = regexp_replace(iso, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
        iso = regexp_replace(iso, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
        return datediff(iso.try_cast("date"), lit(self._FIRST_DAY))


class Phone(Format):
    """Phone number. Permutes the last ten digits, so NANP numbers match with or without +1."""

    name = "phone"
    pattern = (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
    )

    def is_valid(self, value: Column) -> Column:
        return size(_extract_digits(value)).between(8, 15)

    def secret_digits(self, digits: Column) -> Column:
        return F.slice(digits, greatest(size(digits) - 9, lit(1)), 10)

    def write(self, value: Column, digits: Column) -> Column:
        return _replace_matches(value, r"\d(?=(?:\D*\d){0,9}\z)", digits)


_EMAIL = Email()
_NUMBERS = (Iban(), Card(), Ipv4(), Ipv6(), SocialSecurityNumber(), Date(), Phone())
FORMATS = (_EMAIL, *_NUMBERS)
_ANY_NUMBER = "|".join(fmt.pattern for fmt in _NUMBERS)
_CANDIDATE = (
    rf"{_EMAIL.pattern}|(?=[\d+(A-Z]){_NUMBER_START}(?:{_ANY_NUMBER}){_NUMBER_END}"
)


def _pseudonymize_text(text: Column, key: str, inverse: bool) -> Column:
    """Return a struct of the pseudonymized `text` and its `pii_kinds`."""

    def classify_match(value: Column) -> Column:
        kinds = [
            when(
                value.rlike(rf"\A(?:{fmt.pattern})\z"),
                when(fmt.is_valid(value), fmt.name),
            )
            for fmt in FORMATS
        ]
        return struct(value.alias("value"), coalesce(*kinds).alias("kind"))

    def apply_pseudonyms(matches: Column) -> Column:
        pseudonyms = transform(
            matches, lambda match: _pseudonymize_match(match, key, inverse)
        )
        kinds = array_compact(matches["kind"])
        new_text = _replace_matches(text, _CANDIDATE, pseudonyms)
        return struct(new_text.alias("text"), kinds.alias("pii_kinds"))

    return let(transform(_find_all(text, _CANDIDATE), classify_match), apply_pseudonyms)


def _pseudonymize_match(match: Column, key: str, inverse: bool) -> Column:
    value, kind = match["value"], match["kind"]

    def dispatch(build_expr: Callable[[Format], Column]) -> Column:
        first, *rest = ((kind == fmt.name, build_expr(fmt)) for fmt in FORMATS)
        return reduce(lambda acc, case: acc.when(*case), rest, when(*first))

    def parse_value(fmt: Format) -> Column:
        digits, radices = fmt.read(value)
        derived_key = concat_ws(":", sha2(lit(key), 256), kind, fmt.context(value))
        return struct(
            digits.alias("digits"), radices.alias("radices"), derived_key.alias("key")
        )

    permuted = let(
        dispatch(parse_value),
        lambda n: permute(n["digits"], n["radices"], n["key"], inverse),
    )
    pseudonym = let(
        permuted, lambda digits: dispatch(lambda fmt: fmt.write(value, digits))
    )
    return when(kind.isNull(), value).otherwise(pseudonym)


def _find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _find_all(value, r"\d").cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return _find_all(value, r"\d+").cast("array<int>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    segments = split(text, pattern)
    replacements = replacements.cast("array<string>")
    return array_join(
        zip_with(
            segments, replacements, lambda segment, repl: concat_ws("", segment, repl)
        ),
        "",
    )
