"""PII type definitions: the patterns that generate candidates and the labelers that vote on them.

Conditions are Spark SQL predicates over a mention ``m``, with its ``text`` and ``before``/``after`` context.

The patterns use possessive quantifiers and guards on where a match may start. These do not change the
matches, but keep run time linear and stack depth constant on very long runs of letters or digits.
"""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class CandidateFinder:
    """Generates candidates from ``plausible`` matches of ``pattern``. ``certain`` matches bypass voting.

    Attributes:
        hint: a cheap prefilter regex that must match every text that ``pattern`` matches.
    """

    pattern: str
    hint: str = "[0-9]"
    plausible: str = "true"
    certain: str = "false"


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes for or against a mention if ``fires`` is true, and otherwise abstains."""

    name: str
    fires: str
    in_favour: bool = True


@dataclass(frozen=True)
class PiiType:
    """A PII type with its candidate finders and labelers."""

    name: str
    finders: Sequence[CandidateFinder]
    labelers: Sequence[Labeler]


def regex_labeler(name: str, pattern: str, in_favour: bool = True) -> Labeler:
    """Build a labeler that fires if the mention text contains a match for ``pattern``."""
    return Labeler(name, _rlike_expr(pattern), in_favour)


def gazetteer_labeler(
    name: str, pattern: str, entries: str, in_favour: bool = True
) -> Labeler:
    """Build a labeler that fires if the lowercased ``pattern`` match is in the space-separated ``entries``."""
    entries_sql = ", ".join(map(_quote_sql_string, entries.split()))
    return Labeler(
        name,
        f"lower(regexp_extract(m.text, {_quote_sql_string(pattern)}, 0)) IN ({entries_sql})",
        in_favour,
    )


def context(name: str, cues: str, in_favour: bool = True) -> Labeler:
    """Build a labeler that fires if either of the two preceding words is in the space-separated ``cues``."""
    pattern = (
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues.split())})(?:\P{{L}}+\p{{L}}+)?\P{{L}}*\z"
    )
    return Labeler(name, _rlike_expr(pattern, "before"), in_favour)


def _rlike_expr(pattern: str, field: str = "text") -> str:
    return f"m.{field} RLIKE {_quote_sql_string(pattern)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_DIGIT_COUNT = "regexp_count(m.text, '[0-9]')"
_HAS_PHONE_DIGIT_COUNT = f"{_DIGIT_COUNT} BETWEEN 8 AND 15"
_PASSES_LUHN = """aggregate(
    transform(reverse(regexp_extract_all(m.text, '[0-9]', 0)), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (so_far, term) -> so_far + if(term > 9, term - 9, term)) % 10 = 0"""
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r"[\[(](?i:at)[\])]"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
_INSIDE_A_TOKEN = Labeler(
    "inside_a_token",
    _rlike_expr(r"(?:\p{Alnum}|[0-9][.,])\z", "before")
    + " OR "
    + _rlike_expr(r"\A\p{Alnum}", "after"),
    in_favour=False,
)
_REFERENCE_NUMBER = context(
    "reference_cue", "order invoice isbn serial tracking ref part item", False
)

# Common English, German, French and Spanish given names and surnames.
_GIVEN_NAMES = """james john robert michael william david richard thomas daniel paul peter mary patricia
    jennifer linda elizabeth barbara susan sarah jane alice emma olivia hans klaus stefan andreas ursula
    sabine petra jean pierre philippe nicolas marie nathalie isabelle sophie antonio manuel francisco juan
    carlos josé maría maria carmen isabel"""
_SURNAMES = """smith johnson williams brown jones miller davis wilson taylor anderson müller schmidt schneider
    fischer weber meyer wagner becker martin bernard dubois durand moreau lefebvre garcía garcia rodríguez
    gonzález fernández lópez martínez sánchez pérez"""

EMAIL = PiiType(
    "email",
    [
        CandidateFinder(
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            hint="[@(\\[]",
            certain="true",
        ),
        CandidateFinder(
            rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?{_AT} ?[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
            hint="[@(\\[]",
        ),
    ],
    [
        regex_labeler("ends_in_a_name", r"[A-Za-z]{2}\z"),
        gazetteer_labeler(
            "known_top_level",
            r"(?<![A-Za-z])[A-Za-z]++\z",
            "com org net edu gov io de fr es uk eu",
        ),
        gazetteer_labeler(
            "file_type", r"(?<![A-Za-z])[A-Za-z]++\z", "png jpg gif svg css js", False
        ),
        context("mail_cue", "mail email contact write courriel correo"),
    ],
)
IP = PiiType(
    "ip",
    [
        CandidateFinder(
            r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=_rlike_expr(_IPV4)
        ),
        CandidateFinder(
            r"(?<![\w:])(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}(?![\w:])", hint=":"
        ),
    ],
    [
        regex_labeler("well_formed", f"{_IPV4}|:"),
        gazetteer_labeler(
            "no_one_in_particular",
            "(?s).+",
            "0.0.0.0 127.0.0.1 255.255.255.0 255.255.255.255",
            False,
        ),
        context("network_cue", "ip host address client server"),
        context("version_cue", "version release build section", False),
    ],
)
CARD = PiiType(
    "card",
    [
        CandidateFinder(
            r"[0-9](?:[\x20-]?[0-9])++",
            plausible=f"{_DIGIT_COUNT} BETWEEN 13 AND 19",
            certain=f"{_DIGIT_COUNT} >= 16 AND {_PASSES_LUHN}",
        )
    ],
    [
        regex_labeler(
            "card_layout",
            r"\A[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\z",
        ),
        Labeler("checksum", _PASSES_LUHN),
        gazetteer_labeler(
            "issuer_prefix",
            r"\A(?:4|[0-9]{2})",
            "4 34 35 36 37 51 52 53 54 55 60 62 65",
        ),
        context("payment_cue", "card visa mastercard amex karte carte tarjeta"),
        _REFERENCE_NUMBER,
        _INSIDE_A_TOKEN,
    ],
)
PHONE = PiiType(
    "phone",
    [
        CandidateFinder(r"\+[0-9][\x20().0-9-]+[0-9]", certain=_HAS_PHONE_DIGIT_COUNT),
        CandidateFinder(
            r"(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])"
        ),
    ],
    [
        Labeler("dialable_length", _HAS_PHONE_DIGIT_COUNT),
        regex_labeler("area_code", r"\A\+|\([0-9]+\)"),
        context("call_cue", "phone tel call fax mobile telefon téléphone teléfono"),
        _REFERENCE_NUMBER,
        _INSIDE_A_TOKEN,
    ],
)
NATIONAL_ID = PiiType(
    "national_id",
    [CandidateFinder(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])")],
    [
        regex_labeler("issuable", r"\A(?!000|666|9)...-(?!00)..-(?!0000)"),
        context("identity_cue", "ssn security taxpayer"),
        _REFERENCE_NUMBER,
        _INSIDE_A_TOKEN,
    ],
)
SECRET = PiiType(
    "secret",
    [
        CandidateFinder(
            r"(?<![\w-])[\w-]{20,}+",
            plausible=_rlike_expr("[0-9]") + " AND " + _rlike_expr("[A-Za-z]"),
        )
    ],
    [
        Labeler(
            "scrambled_but_no_digest", "regexp_count(m.text, '[0-9][G-Zg-z]') >= 2"
        ),
        gazetteer_labeler(
            "key_prefix",
            r"\A(?:AKIA|[a-z]{2,5}[_-])",
            "akia ghp_ gho_ glpat- sk- sk_ xoxb- xoxp- hf_",
        ),
        context("credential_cue", "token key secret password bearer"),
        context("digest_cue", "commit sha checksum digest hash uuid", False),
        regex_labeler("made_of_words", "[a-z]{4}[_-][a-z]{4}", False),
    ],
)
PERSON = PiiType(
    "person",
    [
        CandidateFinder(
            r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Mr|Mrs|Ms|Dr|Dear|Herr|Frau) \p{Lu}\p{Ll}++(?![\p{L}\p{N}])",
            hint=r" \p{Lu}(?<=\p{Ll}..)",
        )
    ],
    [
        gazetteer_labeler("given_name", r"\A\p{L}+", _GIVEN_NAMES),
        gazetteer_labeler("surname", r"(?<= )\p{L}+", _SURNAMES),
        context(
            "title_cue",
            "mr mrs ms dr prof dear name herr frau monsieur madame señor señora",
        ),
        gazetteer_labeler(
            "place_or_body",
            r"(?<= )\p{L}+",
            "street road avenue city river university company",
            False,
        ),
        regex_labeler("echo", r"\A(\p{L}++) \1\z", False),
    ],
)
KINDS = (EMAIL, IP, CARD, PHONE, NATIONAL_ID, SECRET, PERSON)
