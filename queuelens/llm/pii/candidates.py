"""Candidate PII span generation and feature extraction."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.llm.expressions import bind_once, cumulative_sum

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 32

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "client", "host", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "key",
        "bearer",
        "passwort",
    ),
}
# Keywords that typically precede non-PII numbers and codes.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "item",
        "ticket",
        "total",
    ),
    *("version", "build", "commit", "sha256", "md5", "checksum", "uuid", "timestamp"),
)
# Words that precede "at <website>" in prose and are not the local part of an email address.
WEBSITE_LEAD_WORDS = (
    "us",
    "me",
    "them",
    "it",
    "available",
    "online",
    "found",
    "hosted",
    "look",
    "more",
)


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits from `value`."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of `value` pass the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & passes_luhn(value)


def _is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping `pattern` matches that pass `valid`.

    `needs` is a prefilter: every match contains one of its strings, so other texts are skipped.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...]
    valid: Callable[[Column], Column] | None = None


DIGITS = tuple("0123456789")

# High-precision patterns that are always treated as PII. Possessive quantifiers and lookbehinds
# don't affect the matches; they prevent quadratic backtracking and stack overflows on long runs.
RULE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", DIGITS, _is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", DIGITS, _is_card_number),
    CandidateGenerator(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", ("+",), _is_phone_number
    ),
)

# High-recall patterns that overlap and yield many false positives. The model scores their matches.
MODEL_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | ?@ ?)"
        r"[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        ("@", "at]", "at)", " at ", "dot]", "dot)", " dot "),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\w\d)\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{1,4}|\d{6}\1\d{4,5})\b",
        DIGITS,
    ),
    CandidateGenerator(
        "phone", r"[+(\d](?<!\w.)(?:[ ()./-]{0,2}\d){6,15}(?!\w)", DIGITS
    ),
    CandidateGenerator("ssn", r"\d(?<!\w\d)\d{2}([ -]?)\d{2}\1\d{4}\b", DIGITS),
    CandidateGenerator(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b", DIGITS
    ),
    CandidateGenerator(
        "secret", r"(?<![\w/+-])(?=[\w/+-]{16})[A-Za-z_/+-]*+\d[\w/+-]*+", DIGITS
    ),
    CandidateGenerator(
        "secret", r"""(?<=[=:]["' ]{0,2})[^\s"'=:,;]{6,}+""", ("=", ":")
    ),
)


def generate_candidates(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return a struct per match: `kind`, `start`, `end`, `value` and `before`/`after` context."""
    return F.flatten(
        F.array(*(_find_matches(text, generator) for generator in generators))
    )


def features(candidate: Column) -> Column:
    """Extract a candidate's format and context features as an array of doubles."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def keyword_regex(keywords: tuple[str, ...]) -> Column:
        return F.lit(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")

    context_regex = F.create_map(
        *(
            part
            for k in PII_KINDS
            for part in (F.lit(k), keyword_regex(CONTEXT_KEYWORDS[k]))
        )
    )[kind]
    format_features = [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        F.length(value),
        count_matches(r"\d"),
        count_matches(r"\d+"),
        count_matches("[a-z]") / F.length(value),
        count_matches("[A-Z]") / F.length(value),
        count_matches(r"[\[(]|@| dot "),
        count_matches(":"),
        F.length(value).between(13, 23) & passes_luhn(value),
        value.rlike(r"^[+0(]"),
        value.rlike(r"^\(?\d{3}\)?[ .-]\d{2,3}[ .-]\d{4}$"),
        value.rlike(r"^(?:(?:19|20)\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)"),
        value.rlike(r"^(?:AKIA|gh[pos]_|sk[_-]|xox[bp]-)"),
        value.rlike(rf"(?i)^(?:{'|'.join(WEBSITE_LEAD_WORDS)}) at "),
    ]
    context_features = [
        F.regexp_like(before, context_regex),
        F.regexp_like(before, keyword_regex(NON_PII_KEYWORDS)),
        before.rlike(r"""[=:]["' ]*$"""),
        before.rlike(r"[\d$€£][ ./-]?$") | after.rlike(r"^[ .,/:-]?[\d%$€£]"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find matches, deriving offsets from the cumulative length of alternating gaps and matches."""

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            cumulative_sum(segment_lengths),
            lambda end, i: F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_if_matched(values: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        return F.when(
            F.size(values) > 0, bind_once(gaps, lambda gaps: build_spans(values, gaps))
        )

    if generator.needs == DIGITS:
        passes_prefilter = text.rlike("[0-9]")
    else:
        passes_prefilter = F.exists(
            F.lit(list(generator.needs)), lambda substring: text.contains(substring)
        )
    values = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    matches = F.coalesce(
        F.when(passes_prefilter, bind_once(values, build_spans_if_matched)), F.array()
    )
    if generator.valid is None:
        return matches
    return F.filter(matches, lambda match: generator.valid(match["value"]))
