"""PII candidate patterns and the labelling functions that vote on them, as column expressions.

The patterns use look-behinds and possessive quantifiers so that matching takes linear time and
constant stack space, even on very long runs of digits or letters.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


def _any_of(words: str) -> str:
    return rf"\b(?:{'|'.join(words.split())})\b"


# Common given names in English, German, French and Spanish.
GIVEN_NAMES = _any_of(
    "Alice Ana Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily "
    "Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John Joseph Juan Julia Karl Klaus "
    "Laura Linda Louis Lucas Luis Manuel Maria Marie Mark Mary Michael Monika Nicolas Olivia Pablo Patricia Paul "
    "Pedro Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
# Titles and salutations that precede a person's name.
TITLES = _any_of(
    "Contact Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Prof Regards Señor Señora Signed"
)
# Words indicating that a capitalised phrase names an organisation, a place or a document.
NON_PERSON_WORDS = _any_of(
    "Airport Avenue Bank Center City College Company Foundation Hospital Inc Institute Licence License Ltd Museum "
    "Park Prize Public River Road School Software Street University"
)
STREET_WORDS = _any_of(
    "Ave Avenida Avenue Blvd Boulevard Calle Court Drive Lane Place Rd Road Rue St Street Way"
)
MAIL_PROVIDERS = _any_of("aol gmail gmx hotmail icloud orange outlook proton yahoo")
# Prefixes of the major card networks and of well-known access key formats.
CARD_PREFIXES = "^(?:3[47]|4|5[1-5]|6011|65)"
KEY_PREFIXES = "^(?:AIza|AKIA|ASIA|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"
IBAN_COUNTRIES = "^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"
CARD_CUES = _any_of("account amex card carte karte konto mastercard tarjeta visa")
PHONE_CUES = _any_of(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
# Context words that precede a non-personal number or code.
NEGATIVE_CUES = _any_of(
    "build checksum commit doi hash invoice isbn order part ref release serial sha sku ticket version"
)
PLACEHOLDERS = r"(?i)^[0 .()-]++$|123[ -]?45[ -]?6[ -]?789|x{6}|^127\.0\.0\.1$"
DIGIT = "[0-9]"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. Candidates are the matches of `pattern` in texts that pass the `hint` prefilter.

    `layout` matches its typical format, `listed` its gazetteer and `cues` its preceding context words. A match
    of a base type is PII if and only if it passes `is_valid`; the classifier decides for the other types.
    """

    name: str
    pattern: str
    hint: str = DIGIT
    layout: str | None = None
    listed: str | None = None
    cues: str | None = None
    is_base: bool = False


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        layout=r"\.[A-Za-z]{2,6}$",
        listed=f"(?i)@{MAIL_PROVIDERS}",
        cues=_any_of("contact correo courriel email mail write"),
        is_base=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues=_any_of("address client host ip login server"),
        is_base=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        listed=CARD_PREFIXES,
        cues=CARD_CUES,
        is_base=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        layout=r"^\+[0-9]{1,3}[ (-]",
        cues=PHONE_CUES,
        is_base=True,
    ),
    EntityType(
        "account",
        r"(?<![\w.-])(?:[0-9]{4}[ -]?){3}[0-9]{0,6}[0-9](?![\w-])",
        layout=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=CARD_PREFIXES,
        cues=CARD_CUES,
    ),
    EntityType(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        listed=IBAN_COUNTRIES,
        cues=_any_of("account bank iban transfer"),
    ),
    EntityType(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![\w-])",
        layout=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
        cues=PHONE_CUES,
    ),
    EntityType(
        "national_id",
        r"(?<![\w.-])[0-9]{3}-?[0-9]{2}-?[0-9]{4}(?![\w-])",
        layout="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
        cues=_any_of("passport security ssn taxpayer"),
    ),
    EntityType(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w/-])",
        cues=_any_of("birth birthday born dob geboren nacimiento naissance"),
    ),
    EntityType(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        listed=STREET_WORDS,
        cues=_any_of("address adresse dirección lives living resides"),
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        layout="^[A-Za-z0-9]{32,}+$",
        listed=KEY_PREFIXES,
        cues=r"(?:bearer|key|passwd|password|secret|token)\b",
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{TITLES})(?:(?={GIVEN_NAMES})|(?!\p{{L}}++ {GIVEN_NAMES}))"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        hint=r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}",
        listed=f"^{GIVEN_NAMES}",
        cues=rf"(?:{TITLES}|\bname(?: is)?)[.,:]?\s$",
    ),
)


def is_valid(entity_type: Column, surface: Column) -> Column:
    """Return whether a match passes its entity type's range, length or checksum validation, or null if it has none."""
    digits = regexp_replace(surface, "[^0-9]", "")
    octets_valid = forall(
        split(surface, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(entity_type == "email", True)
        .when(entity_type == "ip", octets_valid)
        .when(
            entity_type == "card",
            when(length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(entity_type == "phone", length(digits).between(9, 15))
        .when(
            entity_type == "iban", _passes_mod_97(replace(surface, lit(" "), lit("")))
        )
    )


LABELLING_FUNCTIONS = (
    "check",
    "layout",
    "placeholder",
    "gazetteer",
    "stop_list",
    "cue",
    "counter_cue",
)


def votes(candidate: Column) -> Column:
    """Return the `LABELLING_FUNCTIONS` votes for a struct of kind, surface, before (left context) and is_valid."""
    entity_type = candidate["kind"]
    surface = candidate["surface"]
    left_context = candidate["before"]

    def matches_rule(text: Column, rule: str, flags: str = "") -> Column:
        specs = (spec for spec in ENTITY_TYPES if getattr(spec, rule))
        return coalesce(
            *(
                when(entity_type == spec.name, text.rlike(flags + getattr(spec, rule)))
                for spec in specs
            )
        )

    votes_by_name = {
        "check": when(candidate["is_valid"], 1).when(~candidate["is_valid"], -1),
        "layout": when(matches_rule(surface, "layout"), 1),
        "placeholder": when(surface.rlike(PLACEHOLDERS), -1),
        "gazetteer": when(matches_rule(surface, "listed"), 1),
        "stop_list": when(
            (entity_type == "name") & surface.rlike(NON_PERSON_WORDS), -1
        ),
        "cue": when(matches_rule(left_context, "cues", "(?iu)"), 1),
        "counter_cue": when(
            left_context.rlike(rf"(?i){NEGATIVE_CUES}(?: id| no| number)?\W*+$"), -1
        ),
    }
    return array(*(votes_by_name[name].otherwise(0) for name in LABELLING_FUNCTIONS))


def _passes_luhn(digits: Column) -> Column:
    values = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        aggregate(
            values, lit(0), lambda acc, value: acc + value - 9 * (value > 9).cast("int")
        )
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )
