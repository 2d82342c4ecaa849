"""Detect PII in text: contact details, account numbers, secrets and names."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice ana anna barbara camille carmen charlotte claudia elena elizabeth emily emma fatima"
        " hannah isabel jane jennifer jessica julia laura linda lucía maria marie mary nathalie"
        " olivia patricia priya sabine sarah sofia sophie susan ursula"
    ).split(),
    ("latin", "male"): (
        "ahmed andreas andrew antonio carlos charles daniel david françois george hans jacques"
        " james javier john josé joseph juan klaus luis matthew michael miguel nicolas paul peter"
        " pierre rahul richard robert stefan steven thomas william wolfgang"
    ).split(),
    ("cyrillic", "female"): (
        "анна екатерина елена ирина мария наталья ольга светлана татьяна"
    ).split(),
    ("cyrillic", "male"): (
        "александр алексей андрей владимир дмитрий иван михаил павел сергей"
    ).split(),
    ("greek", "female"): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος χρήστος".split(),
}
NAME_CLASSES = {
    name: name_class for name_class, names in GIVEN_NAMES.items() for name in names
}

_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Señor|Señora"
_SECRET_NAMES = "token|secret|passw(?:or)?d|(?:api|access|private|secret)[_ -]?key"
_SECRET_PREFIXES = "AKIA|gh[pousr]_|sk-|sk_live_|xox[abp]-|Bearer "
_GIVEN = "|".join(
    to_case(name) for name in NAME_CLASSES for to_case in (str.title, str.upper)
)

# Cheap prefilter in RE2 syntax that matches every text containing a mention.
PII_PREFILTER_PATTERN = rf"[0-9@]|::|(?i:{_SECRET_NAMES})|{_SECRET_PREFIXES}|(?:{_TITLES})\.? |(?:{_GIVEN}) "


class Mention(NamedTuple):
    """A character span, ``start`` to ``end``, with its entity ``kind`` and normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(number // 10 + number % 10 for number in weighted) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalize_alphanumeric(spelling: str) -> str:
    return "".join(filter(str.isalnum, spelling)).lower()


class _DetectionRule(NamedTuple):
    """A regex rule: group 1 is the mention, ``value`` normalizes it, ``accepts`` validates it."""

    kind: str
    pattern: str
    value: Callable[[str], str] = _normalize_alphanumeric
    accepts: Callable[[str], bool] = bool


def _add_number_boundaries(pattern: str) -> str:
    """Wrap a numeric pattern so it cannot match inside a word or a longer number."""
    return rf"(?<!\w|[0-9][.-])({pattern}){_NUMBER_END}"


_NUMBER_END = r"(?!\w|[.-][0-9])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_AREA_CODE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
_RULES = (
    _DetectionRule(
        "email",
        r"(?<![\w.%+-])([\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}\pL{2,24})\b",
        str.lower,
    ),
    _DetectionRule("secret", rf"\b(?:{_SECRET_PREFIXES})([A-Za-z0-9_-]{{16,}}+)"),
    _DetectionRule(
        "secret", rf"""(?i)(?:{_SECRET_NAMES})["']? ?[:=] ?["']([^\s"']{{6,}}+)"""
    ),
    _DetectionRule(
        "secret",
        rf"""(?i)(?:{_SECRET_NAMES})["']? ?[:=] ?(?=\S{{0,99}}?\d)([^\s"']{{6,}}+)""",
    ),
    _DetectionRule(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        accepts=lambda iban: iban_remainder(iban) == 1,
    ),
    _DetectionRule(
        "card", _add_number_boundaries(r"[0-9]{4}([ -]?)[0-9]{4}(?:\2[0-9]{4}){2}")
    ),
    _DetectionRule(
        "card",
        r"(?<!\+)(?=[3-6])"
        + _add_number_boundaries("[0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"),
        accepts=passes_luhn,
    ),
    _DetectionRule(
        "ipv4", _add_number_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"), str
    ),
    _DetectionRule(
        "ipv6",
        rf"(?<![\w:])(?=[0-9A-Fa-f]{{4}}:)(?=[A-Fa-f:]*[0-9])({_HEXTET}(?::{_HEXTET}){{7}}"
        rf"|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})(?![\w:])",
        str.lower,
    ),
    _DetectionRule("ssn", _add_number_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}")),
    _DetectionRule(
        "phone", rf"(?<!\w)({_AREA_CODE}[0-9]{{3}}[.-][0-9]{{4}}){_NUMBER_END}"
    ),
    _DetectionRule(
        "phone",
        r"(?<!\w)\+(?:[17]|[0-9]{3}(?=[ .-])|[0-9]{2})((?:[ .()-]{0,2}[0-9]){7,12})\b",
    ),
)
_COMPILED_RULES = [(rule, regex.compile(rule.pattern)) for rule in _RULES]

_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}[\pL\pM]{1,40}(?:-\p{Lu}[\pL\pM]{1,40})?\b"
_CAPITALIZED = regex.compile(rf"\b{_NAME_WORD}")
_PERSON = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?:{_TITLES})\.? |(?P<given>{_GIVEN}) ){{1,4}}(?:\p{{Lu}}\. )?"
    rf"(?P<family>{_NAME_WORD})"
)
# Gendered suffixes of Slavic and Greek family names, which are preserved during replacement.
_GENDERED_ENDING = regex.compile(
    r"(?i)(?<=\pL{2})(?:(?:ов|ев|ин)а?|ск(?:ий|ая)|[oe]va?|sk[ia]|[όο]πο[υύ]λο[ςυ])$"
)


def find_mentions(text: str) -> list[Mention]:
    """Return PII mentions sorted by position. On overlap, the earlier rule takes precedence."""
    mentions, covered = [], bytearray(len(text))
    for mention in (*_find_pattern_mentions(text), *_find_name_mentions(text)):
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for rule, pattern in _COMPILED_RULES:
        for match in pattern.finditer(text):
            if rule.accepts(value := rule.value(match[1])):
                yield Mention(*match.span(1), rule.kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect people by a title or known given name, then yield every mention of their names."""
    kind_by_name = {}
    for person in _PERSON.finditer(text):
        given_names = [name.lower() for name in person.captures("given")]
        last_name = person["family"].lower()
        if last_name not in given_names:
            kind_by_name[last_name] = (
                "given_name" if last_name in NAME_CLASSES else "family_name"
            )
            kind_by_name |= dict.fromkeys(given_names, "given_name")
    for word in _CAPITALIZED.finditer(text) if kind_by_name else ():
        if kind := kind_by_name.get(word[0].lower()):
            stem = (
                _GENDERED_ENDING.sub("", word[0]) if kind == "family_name" else word[0]
            )
            yield Mention(word.start(), word.start() + len(stem), kind, stem.lower())
