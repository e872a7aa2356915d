"""Synthetic training data for bootstrapping a span model when no hand-labeled PII is available.

Each value is generated from a template and embedded in text from a real document, with or without a context cue.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    create_map,
    get,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwise.functions.lists import struct_array_literal
from tillwise.llm.documents import sanitize_text
from tillwise.llm.pii_candidates import iban_remainder, luhn_remainder
from tillwise.session import materialize

# Each template placeholder is replaced by a random character from its alphabet. In addition, ~ is a valid Luhn check
# digit, | is an invalid one, and ?? are the IBAN check digits.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "&": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}

# Each entry holds a PII kind (None for hard negatives), value templates, and the cues that may precede the value.
EXAMPLE_TEMPLATES = (
    (
        "email",
        [
            "&&&&.&&&&&@&&&&&.com",
            "&&&& at &&&&& dot org",
            "&&&&[at]&&&&[dot]de",
            "&&&## (at) &&&&.fr",
            "&&&& @ &&&&.es",
        ],
        ["", "mail: ", "Contact "],
    ),
    ("email", ["&&&&&& at &&&&&.com"], ["email ", "Kontakt: "]),
    (
        "ip",
        [
            "1##.##.1##.#",
            "##.1##.##.1##",
            "2001:%%%::%#",
            ":".join(["2%%%"] * 8),
            "fe80::%%%%:%%%%",
        ],
        ["", "host "],
    ),
    (
        "card",
        [
            "4##############~",
            "5### #### #### ###~",
            "4###-####-####-###~",
            "4###.####.####.###~",
            "37## ###### ####~",
        ],
        ["", "card ", "Visa: ", "#### "],
    ),
    (
        "phone",
        [
            "+1 (###) ###-####",
            "+## ## #######",
            "(!##) ###-####",
            "!##-###-####",
            "!##.###.####",
            "0!# ########",
            "0! ## ## ## ##",
            "0!##/#######",
            "(0!#) #### ####",
        ],
        ["", "call ", "Tel. ", "téléphone : "],
    ),
    (
        "phone",
        ["!#########", "!## ### ###", "!##-####"],
        ["phone ", "Fax: ", "teléfono "],
    ),
    (
        "iban",
        ["DE??" + "#" * 18, "ES??" + " ####" * 5, "FR??" + " ####" * 5 + " ###"],
        ["", "IBAN ", "Konto: "],
    ),
    ("national_id", ["!##-##-####"], ["", "SSN "]),
    ("national_id", ["!## ## ####"], ["SSN: ", "social security number "]),
    (
        "secret",
        ["%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 43 + "="],
        ['token = "', "API_KEY=", "Bearer ", "secret: "],
    ),
    (
        "secret",
        ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 40],
        ["", "key ", 'id = "'],
    ),
    (
        None,
        [
            "!######",
            "!########",
            "!#########",
            "!###########|",
            "#" * 15 + "|",
            "#" * 22,
            "#### #### #### ###|",
            "20##-0!-1#",
            "20##-0!-1# 1#:3#:0#",
            "0!.0!.19##",
            "1#/0!/20##",
            "19##-20##",
            "! ### ###",
            "!##.###.###",
            "#.########",
            "978-#-###-#####-#",
            "!.#.9##.####",
            "!# !# !# !# !#",
            "AB##" + "^" * 16,
        ],
        ["", "", "order ", "Total: ", "Rechnung ", "#### "],
    ),
    (None, ["+!######", "+! ### ####", "!##.9##.##.###"], ["", "Total: "]),
    (
        None,
        ["!##-###-####", "!##-##-####", "0!# ########"],
        ["order ", "SKU: ", "serial number ", "facture "],
    ),
    (
        None,
        [
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
            "&&&&-&&&&&&-&&&-&&&&&-20##",
            "com/&&&&&&/20##/&&&&&&&&",
            "&&&&_&&&&&&_&&&&&&&_v#",
        ],
        ["", "commit ", "sha256: ", 'checksum = "'],
    ),
    (
        None,
        ["&&&&&& at &&&&&.com", "&&&& at #.##", "1#:3#:0#", "!## ## ####"],
        ["", "time "],
    ),
)
TRAILING_SEPARATORS = [" ", " ", ". ", ", ", " 7 "]


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 16_000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` short texts (``doc_id``, ``text``, ``spans``) with context from at most that many ``docs``."""
    sampled_ids = (
        docs.select("doc_id").orderBy(xxhash64(lit(seed), "doc_id")).limit(num_examples)
    )
    context_text = regexp_replace(left(sanitize_text(), lit(200)), r"[^\p{L},]+", " ")
    contexts = docs.join(broadcast(sampled_ids), "doc_id", "left_semi").groupBy(
        pmod(F.hash("doc_id"), lit(num_examples // 8)).alias("context")
    )
    example_ids = docs.sparkSession.range(num_examples).withColumn(
        "context", col("id") % (num_examples // 8)
    )
    examples = example_ids.join(
        contexts.agg(F.min(context_text).alias("prose")), "context", "left"
    ).fillna("", "prose")

    def random_choice(options: Column, *salt: Column) -> Column:
        return get(options, pmod(F.hash(lit(seed), "id", *salt), size(options)))

    def render_template(template: Column) -> Column:
        alphabets = create_map(
            *(lit(text) for pair in PLACEHOLDER_ALPHABETS.items() for text in pair)
        )

        def render_char(char: Column, index: Column) -> Column:
            return random_choice(
                split(coalesce(try_element_at(alphabets, char), char), ""),
                template,
                index,
            )

        return array_join(transform(split(template, ""), render_char), "")

    template_specs = [
        {"kind": kind, "template": template, "cues": cues}
        for kind, templates, cues in EXAMPLE_TEMPLATES
        for template in templates
    ]
    template_specs = struct_array_literal(
        template_specs,
        StructType.fromDDL("kind string, template string, cues array<string>"),
    )
    examples = examples.withColumn("form", random_choice(template_specs, lit("form")))
    cue = render_template(random_choice(col("form.cues"), lit("cue")))
    separator = random_choice(lit(TRAILING_SEPARATORS), lit("closing"))
    examples = materialize(
        examples.select(
            col("id").alias("doc_id"),
            "form.kind",
            concat(left("prose", lit(60)), lit(" "), cue).alias("head"),
            render_template(col("form.template")).alias("value"),
            concat(separator, substring("prose", 61, 60)).alias("tail"),
        )
    )
    start = length("head").cast("long")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return examples.select(
        "doc_id",
        concat("head", _with_check_digits(col("value")), "tail").alias("text"),
        array_compact(array(when(col("kind").isNotNull(), span))).alias("spans"),
    )


def _with_check_digits(value: Column) -> Column:
    luhn_digit = (10 - luhn_remainder(translate(value, "~| .-", "00"))) % 10
    iban_check_digits = lpad(
        (98 - iban_remainder(translate(value, "?", "0"))).cast("string"), 2, "0"
    )
    return (
        when(value.contains("~"), replace(value, lit("~"), luhn_digit.cast("string")))
        .when(
            value.contains("|"),
            replace(value, lit("|"), ((luhn_digit + 1) % 10).cast("string")),
        )
        .when(value.contains("??"), replace(value, lit("??"), iban_check_digits))
        .otherwise(value)
    )
