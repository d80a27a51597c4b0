"""Checksum and format validators that filter out false-positive identifier matches."""

import ipaddress
import re


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    """Validate the Luhn check digit of a payment card (ISO/IEC 7812) or a Canadian SIN."""
    digits = extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Validate the check digits of an IBAN (ISO 13616)."""
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def is_card(value: str) -> bool:
    return 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value)


def is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Check for an IPv6 address with at least three groups; "a::b" is more likely source code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall("[^:]+", value)) >= 3


def is_ssn(value: str) -> bool:
    """Check that a US Social Security number is in an issued range."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_routing_number(value: str) -> bool:
    """Validate the check digit of a US bank routing number."""
    return _weighted(extract_digits(value), [3, 7, 1] * 3) % 10 == 0


def is_nhs_number(value: str) -> bool:
    """Validate the mod-11 check digit of a UK NHS number."""
    return _weighted(extract_digits(value), range(10, 0, -1)) % 11 == 0


def is_cpf(value: str) -> bool:
    """Validate the two mod-11 check digits of a Brazilian taxpayer number (CPF)."""
    digits = extract_digits(value)
    return all(
        10 * _weighted(digits, range(n + 1, 1, -1)) % 11 % 10 == digits[n]
        for n in (9, 10)
    )


def is_dni(value: str) -> bool:
    """Validate the mod-23 check letter of a Spanish national ID (DNI)."""
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(value[:8]) % 23] == value[-1]


def _weighted(digits: list[int], weights) -> int:
    return sum(digit * weight for digit, weight in zip(digits, weights))
