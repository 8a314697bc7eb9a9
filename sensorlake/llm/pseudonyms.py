"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is matched by regex, validated, and encoded as an array of mixed-radix symbols. A keyed Feistel network
permutes these arrays (Bellare, Rogaway and Spies, "The FFX Mode of Operation", 2010, with characterwise addition), and
the result is rendered in the original format. Pseudonyms therefore pass the same validation as their originals and
never collide. For a given key, a value maps to the same pseudonym in every document, regardless of punctuation. No
lookup table or shuffle is needed. As with any permutation, a value in a small domain may map to itself by chance: for
a date, the probability is 1 in 73,049.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    forall,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

_FEISTEL_ROUNDS = 10
_DIGITS = string.digits
_LETTERS = string.ascii_lowercase
# Lowercase Latin-1 letters whose uppercase forms are also in Latin-1.
_ACCENTED = "".join(chr(code) for code in range(0xE0, 0xFF) if chr(code).isalpha())
# The 73,049 days from 1900 to 2099 are encoded as two symbols (17 * 4297).
_FIRST_DAY = "1900-01-01"
_DAY_RADIXES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: its regex, validator, encoder to (digit, radix) symbols, and renderer for permuted digits."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Pseudonymize `text` and add or replace `pseudonyms`, the (kind, value) of each replacement in order.

    `kinds` selects from `FORMATS` and defaults to all. Matches that fail validation are left unchanged, and text length
    is preserved. Null text stays null and has no pseudonyms. Rows are processed independently, so duplicate rows and
    all other columns pass through, and empty input gives empty output. Anyone with access to the job's query plans can
    reverse the pseudonyms, so protect its event logs as you would the key.
    """

    def build_row(result: Column) -> Column:
        return (
            struct("*")
            .withField("text", result["text"])
            .withField("pseudonyms", result["pseudonyms"])
        )

    return docs.select(
        inline(
            transform(array(pseudonymize_column(col("text"), key, kinds)), build_row)
        )
    )


def pseudonymize_column(
    text: Column, key: str, kinds: Collection[str] | None = None
) -> Column:
    """Build the column expression used by `pseudonymize`: a struct of the new `text` and its `pseudonyms`."""
    supported_kinds = {fmt.kind for fmt in FORMATS}
    if not key or not set(kinds or ()) <= supported_kinds:
        raise ValueError(
            f"Pseudonyms need a key, and kinds among {sorted(supported_kinds)}."
        )
    formats = [fmt for fmt in FORMATS if fmt.kind in (kinds or supported_kinds)]
    secret = hashlib.sha256(key.encode()).hexdigest()
    alternatives = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    pattern = rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{alternatives})(?![0-9A-Za-z]|\.[0-9])"

    def apply_replacements(replacements: Column) -> Column:
        parts = zip_with(
            split(text, pattern),
            replacements["value"],
            lambda gap, new: concat_ws("", gap, new),
        )
        new_text = when(size(replacements) > 0, array_join(parts, "")).otherwise(text)
        pseudonyms = F.filter(
            replacements, lambda replacement: replacement["kind"].isNotNull()
        )
        return struct(new_text.alias("text"), pseudonyms.alias("pseudonyms"))

    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    return _let(
        transform(matches, lambda value: _replacement(value, formats, secret)),
        apply_replacements,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _replacement(value: Column, formats: Sequence[PiiFormat], secret: str) -> Column:
    """Return (kind, value) pseudonymized with the first valid format, or a null kind and the original value."""

    def replace(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = get(lit([fmt.kind for fmt in formats]), format_index)
        digits = _let(
            dispatch(lambda fmt: fmt.symbols(value)),
            lambda symbols: permute(symbols, secret, kind),
        )
        pseudonym = _let(
            digits,
            lambda new_digits: dispatch(lambda fmt: fmt.render(value, new_digits)),
        )
        return struct(
            kind.alias("kind"),
            when(format_index.isNull(), value).otherwise(pseudonym).alias("value"),
        )

    checks = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
        for fmt in formats
    )
    return _let(
        coalesce(*(when(is_valid, i) for i, is_valid in enumerate(checks))), replace
    )


def permute(symbols: Column, secret: str, tweak: Column) -> Column:
    """Map an array of (digit, radix) to new digits, using a keyed permutation of all arrays with those radixes.

    The Feistel halves are the even and odd positions. Each round adds a keyed hash of one half to the other.
    """
    radixes = symbols["radix"]

    def apply_round(digits: Column, round_num: Column) -> Column:
        other_half = F.filter(digits, lambda _, pos: pos % 2 != round_num % 2)
        message = concat_ws(
            "|",
            lit(secret),
            tweak,
            round_num,
            radixes.cast("string"),
            other_half.cast("string"),
        )

        def shift_digit(digit: Column, pos: Column) -> Column:
            shift = conv(
                substring(sha2(concat_ws("|", message, pos), 256), 1, 14), 16, 10
            ).cast("long")
            return when(
                pos % 2 == round_num % 2, ((digit + shift) % radixes[pos]).cast("int")
            ).otherwise(digit)

        return transform(digits, shift_digit)

    return aggregate(
        lit(list(range(_FEISTEL_ROUNDS))),
        symbols["digit"].cast("array<int>"),
        apply_round,
    )


def _symbol(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("int").alias("digit"), lit(radix).cast("int").alias("radix")
    )


def _characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("."), 0)


def _alphabet_of(char: Column) -> Column:
    return when(char <= "9", _DIGITS).when(char <= "z", _LETTERS).otherwise(_ACCENTED)


_SYMBOL_CHARACTER = f"[0-9A-Za-z{_ACCENTED}{_ACCENTED.upper()}]"


def _text_symbols(value: Column) -> Column:
    """Encode each digit and Latin letter as a symbol. All other characters are treated as formatting."""

    def encode_char(char: Column) -> Column:
        return _symbol(
            position(lower(char), _alphabet_of(char)) - 1, length(_alphabet_of(char))
        )

    return transform(regexp_extract_all(value, lit(_SYMBOL_CHARACTER), 0), encode_char)


def _replace_symbols(value: Column, digits: Column) -> Column:
    """Replace the value's `_text_symbols` with the decoded `digits`, preserving case and formatting."""

    def decode_char(original: Column, digit: Column) -> Column:
        decoded = substring(_alphabet_of(original), digit + 1, 1)
        return when(original == lower(original), decoded).otherwise(upper(decoded))

    new_chars = zip_with(
        regexp_extract_all(value, lit(_SYMBOL_CHARACTER), 0), digits, decode_char
    )
    parts = zip_with(
        split(value, _SYMBOL_CHARACTER),
        new_chars,
        lambda gap, new: concat_ws("", gap, new),
    )
    return array_join(parts, "")


def _partial_format(
    kind: str, pattern: str, groups: str, is_valid: Callable[[Column], Column]
) -> PiiFormat:
    """Build a format that replaces only the second of the three capture groups in the `groups` regex."""

    def render(value: Column, digits: Column) -> Column:
        prefix, middle, suffix = (regexp_extract(value, groups, i) for i in (1, 2, 3))
        return concat(prefix, _replace_symbols(middle, digits), suffix)

    return PiiFormat(
        kind,
        pattern,
        is_valid,
        lambda value: _text_symbols(regexp_extract(value, groups, 2)),
        render,
    )


def _digit_count(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _luhn_remainder(value: Column) -> Column:
    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>"))
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted = transform(
        digits, lambda digit, pos: when(pos % 2 == 0, digit).otherwise(doubled[digit])
    )
    return aggregate(weighted, lit(0), lambda acc, digit: acc + digit) % 10


def _long_number_format(kind: str, passes_luhn: bool) -> PiiFormat:
    """Build a format for 13 to 19 digits, plain or in card-style groups. The last digit keeps the Luhn remainder."""

    def get_payload(value: Column) -> Column:
        return left(value, length(value) - 1)

    def render(value: Column, digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            check_digit = pmod(
                _luhn_remainder(value) - _luhn_remainder(concat(payload, lit("0"))),
                lit(10),
            )
            return concat(payload, check_digit.cast("string"))

        return _let(_replace_symbols(get_payload(value), digits), append_check_digit)

    return PiiFormat(
        kind,
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        lambda value: (_luhn_remainder(value) == 0) == passes_luhn,
        lambda value: _text_symbols(get_payload(value)),
        render,
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which preserves the country code and recomputes the two check digits."""

    def get_bban(value: Column) -> Column:
        return substr(value, lit(5))

    def mod97(value: Column) -> Column:
        def accumulate(acc: Column, char: Column) -> Column:
            return (
                acc * when(char <= "9", 10).otherwise(100)
                + conv(char, 36, 10).cast("int")
            ) % 97

        rotated = F.replace(concat(get_bban(value), substring(value, 1, 4)), lit(" "))
        return aggregate(_characters(rotated), lit(0), accumulate)

    def render(value: Column, digits: Column) -> Column:
        def to_iban(check_digits: Column, bban: Column) -> Column:
            return format_string("%s%02d%s", substring(value, 1, 2), check_digits, bban)

        return _let(
            _replace_symbols(get_bban(value), digits),
            lambda bban: to_iban(98 - mod97(to_iban(lit(0), bban)), bban),
        )

    return PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}| [0-9A-Z]{4}(?: (?![A-Z]{4})[0-9A-Z]{4}){1,6}(?: [0-9]{1,3})?)",
        lambda value: mod97(value) == 1,
        lambda value: _text_symbols(get_bban(value)),
        render,
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return element_at(lit([0, 10, 100]), length(octet))

    def encode_octet(octet: Column) -> Column:
        return _symbol(
            octet.cast("int") - lower_bound(octet),
            element_at(lit([10, 90, 156]), length(octet)),
        )

    def render(value: Column, digits: Column) -> Column:
        octets = zip_with(
            split(value, r"\."),
            digits,
            lambda old, digit: (lower_bound(old) + digit).cast("string"),
        )
        return array_join(octets, ".")

    return PiiFormat(
        "ipv4",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        lambda value: forall(
            split(value, r"\."),
            lambda octet: octet.cast("int").between(lower_bound(octet), 255),
        ),
        lambda value: transform(split(value, r"\."), encode_octet),
        render,
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format: area numbers 001 to 899 excluding 666, with nonzero group and serial numbers."""

    def encode_ssn(value: Column) -> Column:
        area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
        area_index = area - 1 - (area > 666).cast("int")
        return array(
            _symbol(area_index, 898), _symbol(group - 1, 99), _symbol(serial - 1, 9999)
        )

    def render(value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    pattern = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
    return PiiFormat(
        "ssn",
        pattern,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        encode_ssn,
        render,
    )


def _date_format(pattern: str, iso_template: str, output_format: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099. `iso_template` puts the capture groups in ISO order."""
    high_radix, low_radix = _DAY_RADIXES

    def day_offset(value: Column) -> Column:
        return datediff(
            regexp_replace(value, pattern, iso_template).try_cast("date"),
            lit(_FIRST_DAY).cast("date"),
        )

    def encode_day(day: Column) -> Column:
        return array(
            _symbol(day / low_radix, high_radix), _symbol(day % low_radix, low_radix)
        )

    return PiiFormat(
        "date",
        pattern,
        lambda value: day_offset(value).between(0, high_radix * low_radix - 1),
        lambda value: _let(day_offset(value), encode_day),
        lambda _, digits: date_format(
            date_add(lit(_FIRST_DAY).cast("date"), digits[0] * low_radix + digits[1]),
            output_format,
        ),
    )


FORMATS = (
    _partial_format(
        "email",
        r"(?<![\p{L}._%+-])[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}+",
        "^()(.*)(@.*)$",
        lambda value: length(value) <= 254,
    ),
    _iban_format(),
    _long_number_format("card", passes_luhn=True),
    # A card-length number that fails the Luhn check is a mistyped card or another account number, so it is still PII.
    _long_number_format("account", passes_luhn=False),
    _ssn_format(),
    _date_format("([0-9]{4})-([0-9]{2})-([0-9]{2})", "$1-$2-$3", "yyyy-MM-dd"),
    _date_format(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$3-$2-$1", "dd.MM.yyyy"),
    _date_format("([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2", "MM/dd/yyyy"),
    _ipv4_format(),
    _partial_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\+[1-9](?:[ ()-]{0,2}[0-9]){7,14}",
        r"^(\+[17]|\+[0-9]{2,3}(?![0-9])|\+[0-9]{2}|)(.*)()$",
        lambda value: _digit_count(value).between(8, 15),
    ),
)
