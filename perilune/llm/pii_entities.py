"""PII entity kinds, with the detection, normalization and surrogate generation rules for each."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substring,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from perilune.llm.expressions import bind_once

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Angela Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima
        Gabriela Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie
        Mary Michelle Monika Nancy Olivia Patricia Priya Rachel Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Andrew Anthony Brian Carlos Charles Christopher Daniel David Diego François
        George Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Nicolas
        Paul Pedro Peter Pierre Rahul Richard Robert Stefan Steven Thomas Tom William Wolfgang Yusuf""",
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Titles that precede a name, and gendered family name suffixes.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
GENDERED_ENDINGS = (
    "ov ova ev eva ski ska ová dóttir ов ова ев ева ин ина ский ская ος ου ης ας"
)

# Maps each character class to its replacement alphabet. The first matching class is used.
_PHONETIC_CHAR_CLASSES = {
    "[0-9]": "0123456789",
    "[aeiouyà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنهوي",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_CODE_CHAR_CLASSES = {
    "[0-9]": "0123456789",
    "[a-f]": "abcdef",
    "[g-z]": "ghijklmnopqrstuvwxyz",
} | _PHONETIC_CHAR_CLASSES

_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_TITLE_PATTERN = "|".join(TITLES.split())
_NAME_END_PATTERN = r"(?![\p{L}\p{N}])"
_NAME_PATTERN = rf"(?!(?:{_TITLE_PATTERN}){_NAME_END_PATTERN})(?:\p{{Lu}}['’])?(?:\p{{Lu}}\p{{Ll}}{{1,30}}-?){{1,3}}(?<!-){_NAME_END_PATTERN}"
_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SECRET_LABEL_PATTERN = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? ?"
WORD_START_PATTERN = r"(?<![\p{L}\p{N}])"
# Group 1 captures the one or two names that follow a title or a given name.
FULL_NAME_PATTERN = rf"(?=\p{{Lu}}){WORD_START_PATTERN}(?:(?:{_TITLE_PATTERN})\.?|{_GIVEN_NAME_PATTERN})(?: \p{{Lu}}\.)? ({_NAME_PATTERN}(?: {_NAME_PATTERN})?)"

# Maps (position in the entity, bound) to a keyed pseudorandom integer in [0, bound).
Sampler = Callable[[Column, Column], Column]


class EntityKind(NamedTuple):
    """Rules for one PII kind: `identity` normalizes a mention, `invent` generates a surrogate, `render` formats it.

    A match whose identity fails `valid`, such as an order number that resembles a card number, is left unchanged.
    """

    pattern: str
    invent: Callable[[Column, Sampler], Column] | None
    identity: Callable[[Column], Column] = lambda mention: mention
    render: Callable[[Column, Column, Column], Column] = (
        lambda mention, identity, surrogate: surrogate
    )
    valid: Callable[[Column], Column] = lambda identity: lit(True)


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _randomize_characters(
    text: Column, draw: Sampler, char_classes: dict[str, str] = _CODE_CHAR_CLASSES
) -> Column:
    """Replace each letter and digit with a random one of the same character class and case."""

    def replace_char(char: Column, index: Column) -> Column:
        lowercase = lower(char)
        alphabet = reduce(
            lambda cases, item: cases.when(lowercase.rlike(item[0]), item[1]),
            char_classes.items(),
            F,
        )
        sampled_char = bind_once(
            alphabet,
            lambda letters: substring(letters, draw(index, length(letters)) + 1, 1),
        )
        return coalesce(
            bind_once(
                sampled_char,
                lambda new: when(lowercase == char, new).otherwise(upper(new)),
            ),
            char,
        )

    return array_join(transform(_split_characters(text), replace_char), "")


def _make_infix_randomizer(
    prefix_pattern: str,
    suffix_pattern: str,
    char_classes: dict[str, str] = _CODE_CHAR_CLASSES,
) -> Callable[[Column, Sampler], Column]:
    """Build a surrogate generator that preserves the matched prefix and suffix and randomizes the rest."""

    def generate_surrogate(identity: Column, draw: Sampler) -> Column:
        prefix, infix, suffix = (
            regexp_extract(
                identity, f"(?s)^({prefix_pattern})(.+?)({suffix_pattern})$", group
            )
            for group in (1, 2, 3)
        )
        return concat(prefix, _randomize_characters(infix, draw, char_classes), suffix)

    return generate_surrogate


def _fix_luhn_check_digit(number: Column) -> Column:
    """Return the card number with its Luhn check digit recomputed."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    payload = left(number, length(number) - 1)
    total = aggregate(
        transform(_split_characters(reverse(payload)), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _fix_iban_check_digits(iban: Column) -> Column:
    """Return the IBAN with its two mod-97 check digits recomputed."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country = substring(iban, 1, 2)
    account = substring(iban, 5, length(iban))
    check_digits = 98 - aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _make_checksum_kind(
    pattern: str, prefix_pattern: str, fix_checksum: Callable[[Column], Column]
) -> EntityKind:
    def generate_surrogate(identity: Column, draw: Sampler) -> Column:
        return bind_once(
            _make_infix_randomizer(prefix_pattern, "")(identity, draw), fix_checksum
        )

    return EntityKind(
        pattern,
        generate_surrogate,
        _strip_separators,
        _apply_mention_format,
        valid=lambda identity: fix_checksum(identity) == identity,
    )


def _generate_ip_address(identity: Column, draw: Sampler) -> Column:
    """Generate a random IPv4 address, preserving the number of digits in each octet."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        min_value = lit([0, 10, 100])[length(octet) - 1]
        range_size = lit([10, 90, 156])[length(octet) - 1]
        return (min_value + draw(index, range_size)).cast("string")

    return array_join(transform(split(identity, r"\."), randomize_octet), ".")


def _strip_separators(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _national_number(mention: Column) -> Column:
    return _strip_separators(
        regexp_replace(
            mention, r"^(?:\+(?:[17]|[0-9]{2,3}(?![0-9])|[0-9]{2})|1(?![0-9]))", ""
        )
    )


def _apply_mention_format(
    mention: Column, identity: Column, surrogate: Column
) -> Column:
    """Format the surrogate like the mention, preserving any prefix before the identity, such as a country code."""
    replacement_chars = concat(
        left(
            _strip_separators(mention),
            length(_strip_separators(mention)) - length(identity),
        ),
        surrogate,
    )

    def replace_char(old_char: Column, index: Column) -> Column:
        new_char = substring(
            replacement_chars, length(_strip_separators(left(mention, index + 1))), 1
        )
        return when(_strip_separators(old_char) == "", old_char).otherwise(new_char)

    overflow = substring(surrogate, length(identity) + 1, length(surrogate))
    return concat(
        array_join(transform(_split_characters(mention), replace_char), ""), overflow
    )


def _apply_mention_case(mention: Column, identity: Column, surrogate: Column) -> Column:
    def match_case(old_char: Column, new_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    return array_join(
        zip_with(_split_characters(mention), _split_characters(surrogate), match_case),
        "",
    )


# Order matters: a mention gets the first matching kind. Given names are swapped for each other, so need no generator.
ENTITY_KINDS = {
    "email": EntityKind(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        _make_infix_randomizer("", r"\.[^.]+", _PHONETIC_CHAR_CLASSES),
        lower,
        _apply_mention_case,
    ),
    "card": _make_checksum_kind(
        r"(?<![0-9]\.)(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
        "4|..",
        _fix_luhn_check_digit,
    ),
    "iban": _make_checksum_kind(
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9][A-Z0-9]{3}){2,6}(?: ?[0-9]{1,3})?(?![A-Z0-9])",
        "..",
        _fix_iban_check_digits,
    ),
    "ip_address": EntityKind(
        rf"(?=[0-9])(?<![0-9]\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.?[0-9])",
        _generate_ip_address,
    ),
    "social_security": EntityKind(
        "[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        _make_infix_randomizer("", ""),
        _strip_separators,
        _apply_mention_format,
    ),
    "phone": EntityKind(
        r"(?=[0-9(+])(?:(?:\+[0-9]{1,3}[\s.-]?|1[ .-])?(?:\([0-9]{3}\)\s?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9](?:[ .-]?[0-9]){8,14})(?![0-9])",
        _make_infix_randomizer(".", ""),
        _national_number,
        _apply_mention_format,
    ),
    "access_key": EntityKind(
        "A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}",
        _make_infix_randomizer(".{4}", ""),
    ),
    "given_name": EntityKind(
        rf"(?=\p{{Lu}})(?:{_GIVEN_NAME_PATTERN}){_NAME_END_PATTERN}", None
    ),
    "family_name": EntityKind(
        _NAME_PATTERN,
        _make_infix_randomizer(
            "", "|".join([*GENDERED_ENDINGS.split(), ""]), _PHONETIC_CHAR_CLASSES
        ),
    ),
    # A value after a colon must contain a digit, to avoid false positives in prose.
    "secret": EntityKind(
        rf"(?<=[=:][ \"']{{0,2}})(?:(?<={_SECRET_LABEL_PATTERN}= ?[\"']?)|(?<={_SECRET_LABEL_PATTERN}: ?[\"']?)(?=[^\s0-9]*+[0-9]))"
        r"(?=[^\s\"']*?[\p{L}\p{N}])[^\s\"']{4,}(?<![.,;])",
        _make_infix_randomizer("", ""),
    ),
}


def mention_pattern(family_names: Column) -> Column:
    """Build a regex that matches all PII mentions in a text, given the family names extracted from it."""
    base_pattern = "|".join(
        kind.pattern for name, kind in ENTITY_KINDS.items() if name != "family_name"
    )
    name_patterns = transform(
        family_names, lambda name: concat(lit("|"), name, lit(_NAME_END_PATTERN))
    )
    return concat(
        lit(f"{WORD_START_PATTERN}(?:{base_pattern}"),
        array_join(name_patterns, ""),
        lit(")"),
    )


def extract_family_names(text: Column) -> Column:
    names = transform(
        regexp_extract_all(text, lit(FULL_NAME_PATTERN), 1),
        lambda match: split(match, " "),
    )
    # Sort descending so that a compound name is matched before its first part.
    return sort_array(array_distinct(flatten(names)), asc=False)


def classify_mention(mention: Column) -> Column:
    """Return the mention's kind, defaulting to `secret` because that pattern needs the preceding context to match."""
    cases = reduce(
        lambda cases, name: cases.when(
            mention.rlike(f"^(?:{ENTITY_KINDS[name].pattern})$"), name
        ),
        ENTITY_KINDS,
        F,
    )
    return cases.otherwise("secret")


def dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    """Build a CASE expression that applies `build_expr` to the entity kind named in the `kind` column."""
    return reduce(
        lambda cases, name: cases.when(
            col("kind") == name, build_expr(ENTITY_KINDS[name])
        ),
        ENTITY_KINDS,
        F,
    )
