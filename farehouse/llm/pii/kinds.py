"""PII entity types with their candidate patterns, validators and cue words.

Patterns match only from the start of a character run and use possessive quantifiers to avoid
backtracking, so a very long word or number takes linear time and cannot overflow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from farehouse.llm.columns import let


@dataclass(frozen=True)
class EntityType:
    """A PII type with its candidate regexes (``proposals``) and preceding context words (``cues``).

    A match of the strict ``certain`` pattern that passes ``valid`` is PII regardless of context.
    """

    name: str
    proposals: tuple[str, ...]
    cues: tuple[str, ...]
    valid: Callable[[Column], Column]
    certain: str | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_domain(value: Column) -> Column:
    return value.rlike(r"(?i)(?:\.|dot\W{1,2})[\p{L}0-9-]++$")


def _is_ip_address(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$|::|^(?:[^:]++:){{7}}")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    def passes_luhn(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_social_security_number(value: Column) -> Column:
    return _extract_digits(value).rlike(
        "^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}$"
    )


def _is_iban(value: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), mod97_step) == 1


def _has_key_prefix(value: Column) -> Column:
    return value.rlike(f"^(?:{_KEY_PREFIX}|sk[-_]|eyJ)")


_LOCAL_PART_CHAR = r"[\p{L}0-9._%+-]"
_DOMAIN_LABEL = r"[\p{L}0-9-]++"
_AT = rf"(?:@| ?[\[(]at[\])] ?| at (?={_DOMAIN_LABEL} dot ))"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_DIGIT_GROUPS = r"(?<![0-9])(?:\+|\((?=[0-9]{1,5}\)))?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"
_KEY_CHAR = "[A-Za-z0-9_+/-]"

# Access key prefixes of some widely used services.
_KEY_PREFIX = "AKIA|AIza|gh[pos]_|xox[bp]-"

ENTITY_TYPES = (
    EntityType(
        "email",
        (
            rf"(?i)(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})*+",
        ),
        ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
        _has_domain,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityType(
        "ip",
        (
            r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        ),
        ("ip", "host", "server", "client", "address"),
        _is_ip_address,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    ),
    EntityType(
        "card",
        (
            r"(?<![0-9])[0-9]{12,19}(?![0-9])",
            r"(?<![0-9])[0-9]{4}(?:(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])",
        ),
        ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
        _is_card_number,
        r"[0-9](?:[\x20-]?[0-9])++",
    ),
    EntityType(
        "phone",
        (
            r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})"
            r"[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
            # Match with and without the last digit group, which may be a separate number.
            rf"{_DIGIT_GROUPS}(?!\.?[0-9])",
            rf"{_DIGIT_GROUPS}(?= [0-9])",
        ),
        ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
        _is_phone_number,
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ),
    EntityType(
        "ssn",
        (r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",),
        ("ssn", "social security"),
        _is_social_security_number,
    ),
    EntityType(
        "iban",
        (r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",),
        ("iban", "account", "konto", "compte", "cuenta"),
        _is_iban,
    ),
    EntityType(
        "secret",
        (
            rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{16}})(?={_KEY_PREFIX}|[A-Za-z_+/-]*+[0-9])"
            rf"(?=[0-9_+/-]*+[A-Za-z]){_KEY_CHAR}++={{0,2}}",
        ),
        ("token", "key", "secret", "password", "bearer", "passwort", "contraseña"),
        _has_key_prefix,
    ),
)

# Cue words indicating that the following number or code is not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "version",
    "build",
    "commit",
    "checksum",
    "timestamp",
)

# Text that does not match this prefilter can skip all of the patterns above.
PREFILTER_PATTERN = rf"[0-9@]|[\[(][aA][tT][\])]| [dD][oO][tT] |{_KEY_PREFIX}"
