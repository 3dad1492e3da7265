"""Synthetic annotated sentences for training when no annotated corpus is available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    WEBSITE_LEAD_WORDS,
    passes_luhn,
)

# Each placeholder is replaced by a random character from its alphabet, and ? by a Luhn check digit.
PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "0123456789abcdef",
    "*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}

# Templates that are PII in any context.
PII_TEMPLATES = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~## at ~~~~ dot net",
    ),
    "ip": (
        "2001:&&&:&&&&:&&&&:&&&&:&&&&:&&&:&&&&",
        "2a0#:&&&&:&&::&&&&",
        "fe80::&&&&:&&&:&&&&",
    ),
    "card": (
        "37## ###### ####?",
        "34############?",
        "4###.####.####.###?",
        "5##############?",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0# ## ## ## ##",
        "0%# #### ####",
    ),
    "ssn": ("%##-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "ES" + "#" * 22,
    ),
    "secret": ("AKIA^^%^^^%^^^^%^^^^", "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
}
# Templates that are PII unless preceded by a non-PII keyword.
SUSPECT_TEMPLATES = {"card": ("#" * 16, "#### #### #### ####", "####-####-####-####")}
# Templates that are PII only when preceded by a context keyword for their kind.
AMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~ at ~~~~~~~.org",
        "~~~~~~~ at ~~~~~.com",
        "~~~.~~~~~ at ~~~~.~~~~~~.net",
    ),
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "ssn": ("%########",),
    "secret": (
        "&" * 17 + "#",
        "&" * 31 + "#",
        "&" * 39 + "#",
        "*" * 23 + "#",
        "^~~~~~~##!",
    ),
}
# Templates that are never PII: dates, times, amounts, codes and ordinary words.
NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "0%.0%.19##",
        "1#/0%/20##",
        "19##-20##",
        "1#:3#:4#",
        "20##-0%-2# 1#:0#:5#",
    ),
    *(
        "% ### ###",
        "%.###.###",
        "%####.##",
        "%#.######",
        "1#.#.#####",
        "978-#-###-#####-#",
    ),
    *(
        "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
        "~~~~/~~~~~~/~~~~~#/~~~",
        "~~~~~-~~~-~~~~~~-20##",
    ),
    *(
        "~~~~~~~~",
        "^~~~~~~",
        "https://~~~~~~.org/~~~~",
        "~~~~~@%.#.#",
        "## ## ## ## ## ## ##",
    ),
)
# Website references that resemble email addresses but are not PII, even after an email keyword.
WEBSITE_TEMPLATES = tuple(f"{lead} at ~~~~~~~.org" for lead in WEBSITE_LEAD_WORDS)
# Context words that carry no signal, and the separators between a context word and a value.
NEUTRAL_WORDS = (
    "",
    "see",
    "and then",
    "it was",
    "note",
    "name",
    "siehe",
    "voir",
    "con",
    "value",
)
SEPARATORS = (" ", " ", ": ", "=", ' = "', " is ")
SENTENCE_ENDINGS = ("", ".", ", and more", " for now", '"', "\n")


def generate_synthetic_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate `count` sentences as `text`, with their PII `spans`. All values are synthetic."""
    row_id = F.col("id")

    def random_choice(options: Column, salt: str) -> Column:
        return options[F.pmod(F.xxhash64(row_id, F.lit(salt)), F.size(options))]

    cases = F.array(*(_case_struct(*case) for case in _build_example_cases()))
    sampled_cases = spark.range(0, count, 1, 2).select(
        "id", F.inline(F.array(random_choice(cases, "case")))
    )
    prefix = F.concat(
        random_choice(F.col("cues"), "cue"),
        random_choice(_string_array_literal(SEPARATORS), "link"),
    )
    value = _fill_template(random_choice(F.col("shapes"), "shape"), row_id)
    sentence_parts = sampled_cases.select(
        "id", "kind", prefix.alias("lead"), value.alias("value")
    )
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
    )
    return sentence_parts.select(
        F.concat(
            "lead",
            "value",
            random_choice(_string_array_literal(SENTENCE_ENDINGS), "ending"),
        ).alias("text"),
        F.filter(F.array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )


def _build_example_cases() -> list[tuple[str | None, tuple[str, ...], tuple[str, ...]]]:
    """Return (kind, templates, context keywords) tuples, with kind None for negative examples."""
    cases = [(None, NON_PII_TEMPLATES, NEUTRAL_WORDS)] * 8 + [
        (None, NON_PII_TEMPLATES, NON_PII_KEYWORDS)
    ] * 2
    for kind, templates in [*PII_TEMPLATES.items(), *SUSPECT_TEMPLATES.items()]:
        cases += [
            (kind, templates, CONTEXT_KEYWORDS[kind]),
            (kind, templates, NEUTRAL_WORDS),
        ]
    for kind, templates in AMBIGUOUS_TEMPLATES.items():
        cases += [
            (kind, templates, CONTEXT_KEYWORDS[kind]),
            (None, templates, NEUTRAL_WORDS),
        ]
    for templates in [*SUSPECT_TEMPLATES.values(), *AMBIGUOUS_TEMPLATES.values()]:
        cases.append((None, templates, NON_PII_KEYWORDS))
    return [
        *cases,
        (None, WEBSITE_TEMPLATES, CONTEXT_KEYWORDS["email"] + NEUTRAL_WORDS),
    ]


def _string_array_literal(values: tuple[str, ...]) -> Column:
    return F.split(F.lit("\t".join(values)), "\t")


def _case_struct(
    kind: str | None, templates: tuple[str, ...], keywords: tuple[str, ...]
) -> Column:
    return F.struct(
        F.lit(kind).cast("string").alias("kind"),
        _string_array_literal(templates).alias("shapes"),
        _string_array_literal(keywords).alias("cues"),
    )


def _fill_template(template: Column, seed: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for entry in PLACEHOLDERS.items() for part in entry)
    )

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, symbol), symbol)
        char_index = F.pmod(F.xxhash64(seed, position), F.length(alphabet)).cast("int")
        return F.substring(alphabet, char_index + 1, 1)

    value = F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
    luhn_candidates = F.transform(
        _string_array_literal(tuple(PLACEHOLDERS["#"])),
        lambda digit: F.replace(value, F.lit("?"), digit),
    )
    return F.when(
        template.contains("?"), F.filter(luhn_candidates, passes_luhn)[0]
    ).otherwise(value)
