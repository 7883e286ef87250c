"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

from plugcast.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Valid area, group and serial numbers of a social security number.
SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# Valid IPv4 octet values, keyed by digit count.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
MONTHS = "January February March April May June July August September October November December".split()
# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the check digits.
# The length is the only way to distinguish the end of such an IBAN from a short word that follows it.
IBAN_GROUPS = {
    3: "BE",
    4: "AT BA EE KZ LT LU MN XK",
    5: "AD CZ ES MD PK RO SA SE SK TN VG",
    6: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    7: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. `pseudonym` returns the replacement for a match of `pattern`, or None if the match is invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[str, FeistelCipher], str | None]


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    total = sum(
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02}"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_layout(
    chars: Iterable[str], template: str, placeholder_pattern: str = "[0-9]"
) -> str:
    """Fill the placeholders in `template` with `chars` in order, preserving separators."""
    remaining = iter(chars)
    return re.sub(placeholder_pattern, lambda _: next(remaining), template)


def _pseudonymize_alphanumeric(value: str, cipher: FeistelCipher, domain: str) -> str:
    """Pseudonymize digits and letters, preserving character class and case. Other characters are unchanged."""
    char_classes = (digits, ascii_lowercase, ascii_uppercase)
    alphabets = [
        next((char_class for char_class in char_classes if char in char_class), char)
        for char in value
    ]
    return "".join(cipher.permute_places(value, alphabets, domain))


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    address, _, tld = value.lower().rpartition(".")
    pseudonym = f"{_pseudonymize_alphanumeric(address, cipher, f'email.{tld}')}.{tld}"
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, pseudonym)
    )


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    compact = value.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if (
        not 11 <= len(account) <= 30
        or iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _pseudonymize_alphanumeric(account, cipher, f"iban.{country}")
    return _apply_layout(
        country + iban_check_digits(country, account) + account, value, "[^ ]"
    )


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    number = _extract_digits(value)
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _pseudonymize_alphanumeric(
        number[1:-1], cipher, f"card.{number[0]}"
    )
    return _apply_layout(payload + luhn_check_digit(payload), value)


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_places(parts, SSN_PARTS, "ssn"))


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize only the last ten digits, so a number maps consistently with or without its country code."""
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    return _apply_layout(
        number[:-10] + _pseudonymize_alphanumeric(number[-10:], cipher, "phone"), value
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    ranges = [OCTET_RANGES[len(part)] for part in parts]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.permute_places(octets, ranges, "ipv4")))


def _permute_date(
    cipher: FeistelCipher, year: int, month: int, day: int
) -> date | None:
    try:
        day_index = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    num_days = (LAST_DAY - FIRST_DAY).days + 1
    return (
        FIRST_DAY + timedelta(cipher.permute(day_index, num_days, "date"))
        if 0 <= day_index < num_days
        else None
    )


def _pseudonymize_numeric_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a numeric date. Slash-separated dates put the month before the day unless it would exceed 12."""
    separator = next(char for char in value if not char.isdigit())
    parts = value.split(separator)
    if len(parts[0]) == 4:
        field_order = ("year", "month", "day")
    elif separator == "/" and int(parts[0]) <= len(MONTHS):
        field_order = ("month", "day", "year")
    else:
        field_order = ("day", "month", "year")
    if not (
        new_date := _permute_date(cipher, **dict(zip(field_order, map(int, parts))))
    ):
        return None
    # A day-first date must not map to one that parses as month-first. Cycle walking keeps the mapping one-to-one.
    while separator == "/" and field_order[0] == "day" and new_date.day <= len(MONTHS):
        new_date = _permute_date(cipher, new_date.year, new_date.month, new_date.day)
    return separator.join(f"{getattr(new_date, field):02}" for field in field_order)


def _pseudonymize_written_date(value: str, cipher: FeistelCipher) -> str | None:
    month_name, (day, year) = re.search("[A-Za-z]+", value)[0], re.findall(
        "[0-9]+", value
    )
    month = next(
        number
        for number, full_name in enumerate(MONTHS, 1)
        if full_name.startswith(month_name)
    )
    if not (new_date := _permute_date(cipher, int(year), month, int(day))):
        return None
    new_month_name = MONTHS[new_date.month - 1]
    replacements = {
        month_name: new_month_name if month_name in MONTHS else new_month_name[:3],
        day: new_date.day,
        year: new_date.year,
    }
    return re.sub("[A-Za-z0-9]+", lambda match: str(replacements[match[0]]), value)


_MONTH_PATTERN = f"(?:{'|'.join([*MONTHS, *(name[:3] for name in MONTHS)])})"
_IBAN_FULL_GROUPS_PATTERN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: [A-Z0-9]{{4}}){{{groups}}}\b"
    for groups, countries in IBAN_GROUPS.items()
)

# In priority order: if several formats have a valid match at the same position, the first is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", _IBAN_FULL_GROUPS_PATTERN, _pseudonymize_iban),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b(?!\.\d)",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}\b(?!-\d)", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}\b",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}\b",
        _pseudonymize_phone,
    ),
    PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}\b(?!\.\d)", _pseudonymize_ipv4),
    PiiFormat(
        "date",
        r"\d{4}([-/])\d\d\1\d\d(?!\d)|\d\d?([/.])\d\d?\2\d{4}\b",
        _pseudonymize_numeric_date,
    ),
    PiiFormat(
        "date",
        rf"(?:{_MONTH_PATTERN} \d\d?,?|\d\d? {_MONTH_PATTERN}) \d{{4}}\b",
        _pseudonymize_written_date,
    ),
)
