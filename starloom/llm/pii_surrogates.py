"""Generate keyed PII surrogates that preserve the original's kind, script, gender and format."""

import hmac
import string
import unicodedata
from functools import cache
from random import Random

from starloom.llm.pii_entities import (
    GIVEN_NAMES,
    NAME_CLASSES,
    iban_remainder,
    passes_luhn,
)

# A format with few possible values can be exhausted, so widen it each time this many attempts fail.
ATTEMPTS_PER_SHAPE = 15

# Classes of interchangeable characters: digits, and the vowels and consonants of each alphabet.
_CHAR_CLASSES = (
    string.digits,
    *("aeiouy", "bcdfghjklmnpqrstvwxz"),
    *("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    *("αεηιουω", "βγδζθκλμνξπρστφχψ"),
)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_HEX_DIGITS = "0123456789abcdef"
_PUNCTUATED_KINDS = ("email", "ipv4", "ipv6", "given_name", "family_name")


def generate_surrogate(secret: str, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate for an entity from the secret and attempt number."""
    random = Random(
        hmac.digest(secret.encode(), f"{kind}/{attempt}/{value}".encode(), "sha256")
    )
    return _GENERATORS[kind](value, random, attempt // ATTEMPTS_PER_SHAPE)


def match_mention_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's case and, for numbers, its digit grouping to a surrogate."""
    if kind not in _PUNCTUATED_KINDS:
        chars = iter(surrogate)
        surrogate = "".join(
            [next(chars, "") if old.isalnum() else old for old in original]
        )
        surrogate += "".join(chars)
    if original.isupper():
        return surrogate.upper()
    char_pairs = zip(surrogate, original.ljust(len(surrogate)), strict=False)
    return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)


@cache
def _get_replacement_chars(char: str) -> str:
    """Return a character's substitutes: its class, else nearby letters of its script, or itself."""
    if char_class := _CLASS_BY_CHAR.get(
        unicodedata.normalize("NFD", char.casefold())[0]
    ):
        return char_class
    if not char.isalnum():
        return char

    def get_category_and_script(letter: str) -> tuple[str, str]:
        return (
            unicodedata.category(letter),
            unicodedata.name(letter, "").partition(" ")[0],
        )

    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return "".join(
        letter
        for letter in block
        if get_category_and_script(letter) == get_category_and_script(char)
    )


def _generate_same_format(value: str, random: Random, extra: int) -> str:
    return "".join(
        random.choice(_get_replacement_chars(char))
        for char in value + value[-1] * extra
    )


def _generate_hex(value: str, random: Random, extra: int) -> str:
    template = value + "0" * extra
    return "".join(
        char if char == ":" else random.choice(_HEX_DIGITS) for char in template
    )


def _generate_secret(value: str, random: Random, extra: int) -> str:
    is_hex = not value.strip(_HEX_DIGITS) and not value.isdigit()
    return (_generate_hex if is_hex else _generate_same_format)(value, random, extra)


def _generate_email(value: str, random: Random, extra: int) -> str:
    address, tld = value.replace("@", "0" * extra + "@").rsplit(".", 1)
    return f"{_generate_same_format(address, random, 0)}.{tld}"


def _generate_phone(value: str, random: Random, extra: int) -> str:
    first_digit = "0" if value[0] == "0" else random.choice("23456789")
    return first_digit + _generate_same_format(value[1:], random, extra)


def _generate_card_number(value: str, random: Random, extra: int) -> str:
    """Generate a card number with the original's leading network digit and Luhn validity."""
    payload = value[0] + _generate_same_format(value[1:-1], random, extra)
    check_digits = [
        digit
        for digit in string.digits
        if passes_luhn(payload + digit) == passes_luhn(value)
    ]
    return payload + random.choice(check_digits)


def _generate_iban(value: str, random: Random, extra: int) -> str:
    country = value[:2]
    account = _generate_same_format(value[4:], random, extra)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _generate_ipv4(value: str, random: Random, extra: int) -> str:
    bounds_by_length = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
    ranges = [
        (0, 255) if extra else bounds_by_length[len(octet)]
        for octet in value.split(".")
    ]
    return ".".join(str(random.randint(*bounds)) for bounds in ranges)


def _generate_given_name(value: str, random: Random, extra: int) -> str:
    """Pick a name of the same script and gender.

    After repeated collisions (``extra`` > 0), synthesize a new name with the picked name's suffix.
    """
    name = random.choice(GIVEN_NAMES[NAME_CLASSES[value]])
    return (
        _generate_same_format(name[:2] * (extra - 1) + name[:-2], random, 0) + name[-2:]
        if extra
        else name
    )


_GENERATORS = {
    "card": _generate_card_number,
    "email": _generate_email,
    "family_name": _generate_same_format,
    "given_name": _generate_given_name,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_hex,
    "phone": _generate_phone,
    "secret": _generate_secret,
    "ssn": _generate_same_format,
}
