"""Generate candidate PII spans and the format and context features used to score them.

The patterns use possessive quantifiers or bounded backtracking, and never restart inside a run they have rejected.
Matching is therefore linear in the text length, and a run of a million digits does not overflow the stack.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    conv,
    forall,
    get,
    lead,
    least,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillwise.functions.lists import let
from tillwise.operators.nested import with_column_no_pushdown

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost, non-overlapping matches of ``pattern`` in texts that pass the cheap ``hint`` prefilter.

    If ``certain`` is set, a match is PII if and only if it passes validation for its kind.
    """

    kind: str
    hint: str
    pattern: str
    certain: bool = False


_NAME = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)"
_CARD_PATTERN = r"(?:[0-9]{13,19}|[0-9]{4}([ ._-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4} [0-9]{6} [0-9]{5})"
_standalone_pattern = r"(?<![\p{{L}}0-9]){}(?![\p{{L}}0-9])".format
_DIGIT = "[0-9]"
_ADDRESS = r"@|\.[A-Za-z0-9-]|[ \[(](?:dot|DOT)[ \])]"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        _ADDRESS,
        rf"(?:\G|(?<!{_NAME})){_NAME}++@{_LABEL}++(?:\.{_LABEL}++)++",
        certain=True,
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=True
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?+[0-9]){11,}+", certain=True),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", certain=True),
    CandidateGenerator(
        "email",
        _ADDRESS,
        rf"(?<!{_NAME}){_NAME}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        _standalone_pattern(r"(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}"),
    ),
    CandidateGenerator("card", _DIGIT, _standalone_pattern(_CARD_PATTERN)),
    CandidateGenerator(
        "card",
        _DIGIT,
        _standalone_pattern(rf"(?<=[0-9] ){_CARD_PATTERN}(?![ ._-][0-9]{{4}})"),
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        _standalone_pattern(
            r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
        ),
    ),
    CandidateGenerator(
        "phone", _DIGIT, _standalone_pattern(r"\+?[0-9](?:[ /.-]?[0-9]){6,14}+")
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        _standalone_pattern(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
    ),
    CandidateGenerator(
        "national_id", _DIGIT, _standalone_pattern(r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}")
    ),
    CandidateGenerator(
        "secret", _DIGIT, r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+=*+"
    ),
)

# Keywords that typically precede PII or a non-sensitive number, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "cue_contact": "call|phone|tel|mobile|fax|telefon|handy|téléphone|teléfono|mail|email|contact|kontakt|correo",
    "cue_account": "card|visa|karte|carte|tarjeta|iban|account|konto|compte|cuenta|ssn|social security|ip|host",
    "cue_secret": "token|key|secret|password|passwort|passe|contraseña|bearer|credential",
    "cue_harmless": "order|invoice|isbn|sku|serial|tracking|version|commit|sha1|sha256|md5|checksum|date|time|total"
    "|bestellung|rechnung|commande|facture|pedido|factura",
}


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Find every generator's matches in the full ``text``. Matches from different generators may overlap.

    Returns ``doc_id``, ``text_hash`` (to distinguish texts that share an id), ``generator``, ``kind``, ``start`` and
    ``end`` (zero-based code point offsets, end exclusive), the ``value`` and the context ``before`` and ``after`` it.
    """
    hints = list(dict.fromkeys(generator.hint for generator in CANDIDATE_GENERATORS))
    docs_with_hints = docs.select(
        "doc_id", "text", array(*map(col("text").rlike, hints)).alias("hints")
    )

    def extract_matches(generator: CandidateGenerator) -> Column:
        values = regexp_extract_all("text", lit(generator.pattern), 0)
        gaps = split("text", generator.pattern)
        match_structs = let(
            values,
            lambda matches: when(
                size(matches) > 0, zip_with(gaps, matches, _match_struct)
            ),
        )
        return when(col("hints")[hints.index(generator.hint)], match_structs)

    def explode_with_position(df: DataFrame, column: str, *aliases: str) -> DataFrame:
        return df.select(
            *df.drop(column).columns, posexplode_outer(column).alias(*aliases)
        )

    # Spark has no function that returns all match offsets, so derive them from a running sum of gap and match lengths.
    doc_matches = docs_with_hints.select(
        "doc_id",
        text_hash(),
        array(*map(extract_matches, CANDIDATE_GENERATORS)).alias("found"),
    )
    segments = explode_with_position(
        explode_with_position(doc_matches, "found", "generator", "pieces").dropna(
            subset="pieces"
        ),
        "pieces",
        "place",
        "piece",
    )
    partition_keys = ["doc_id", "text_hash", "generator"]
    position_window = Window.partitionBy(*partition_keys).orderBy("place")
    end = F.sum(col("gap") + length("value")).over(position_window)
    spans = (
        segments.select(*partition_keys, "place", "piece.*")
        .distinct()
        .select(
            *partition_keys,
            get(
                lit([generator.kind for generator in CANDIDATE_GENERATORS]), "generator"
            ).alias("kind"),
            (end - length("value")).alias("start"),
            end.alias("end"),
            "value",
            "before",
            lead("gap_head").over(position_window).alias("after"),
        )
    )
    return spans.dropna(subset="value")


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish different texts that share a ``doc_id``."""
    return xxhash64(text).alias("text_hash")


def is_rule_based_match() -> Column:
    """Return whether a row from ``with_features`` is PII by rule, regardless of its model score."""
    return col("generator").isin(
        [
            index
            for index, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.certain
        ]
    )


def with_features(candidates: DataFrame) -> DataFrame:
    """Add a ``features`` struct of small integers to ``find_candidate_spans`` rows, dropping invalid rule-based matches."""
    value = col("value")
    before = col("before")
    after = col("after")

    def count_chars(pattern: str, max_count: int) -> Column:
        return least(
            length(value) - length(regexp_replace(value, pattern, "")), lit(max_count)
        )

    features = {
        **{f"is_{kind}": col("kind") == kind for kind in PII_KINDS},
        "pattern": col("generator"),
        "passes_check": col("passes_check"),
        "digits": count_chars("[0-9]", 20),
        "small_letters": count_chars("[a-z]", 3),
        "capitals": count_chars("[A-Z]", 3),
        "separators": count_chars("[ ./:_-]", 8),
        "has_at_sign": value.contains("@"),
        "has_brackets": value.rlike(r"[(\[]"),
        "has_dialling_prefix": value.rlike("^[+0]"),
        "has_spelt_dot": value.rlike(r"(?i)\bdot\b"),
        "has_double_colon": value.contains("::"),
        "has_vendor_prefix": value.rlike(
            "^(?:AKIA|AIza|[a-z]{2,4}[_-][A-Za-z0-9]{16})"
        ),
        "is_hexadecimal": value.rlike("^[0-9a-f-]++$"),
        "is_like_date": value.rlike(
            r"^(?:[0-9]{4}[./-][01][0-9][./-][0-3][0-9]|(?:[0-3][0-9][./-]){2}[0-9]{4})\b"
        ),
        "is_like_amount": value.rlike(
            r"^[0-9]{1,3}(?:[ .][0-9]{3})++$|^[0-9]++\.[0-9]++$"
        ),
        "is_like_address": value.rlike(r"(?:[0-9]{1,3}\.){3}[0-9]"),
        "follows_number": before.rlike("[0-9][)]?[ ./:-]?$"),
        "precedes_number": after.rlike("^[ ./:-]?[0-9]"),
        "is_assigned": before.rlike("[=:] ?[\"']?$"),
        **{
            name: before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")
            for name, keywords in CONTEXT_KEYWORDS.items()
        },
    }
    feature_columns = (
        feature.cast("int").alias(name) for name, feature in features.items()
    )
    validated = with_column_no_pushdown(
        candidates, "passes_check", _is_valid_candidate()
    )
    return validated.filter(col("passes_check") | ~is_rule_based_match()).withColumn(
        "features", struct(*feature_columns)
    )


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string modulo 10, which is 0 for a valid card number."""
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, index: when(
            index % 2 == 1, translate(digit, "123456789", "246813579")
        ).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term.try_cast("int")) % 10


def iban_remainder(iban: Column) -> Column:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if it is valid."""
    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    char_values = transform(
        split(rotated, ""), lambda char: conv(char, 36, 10).try_cast("int")
    )
    return aggregate(
        char_values,
        lit(0),
        lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _match_struct(gap: Column, value: Column) -> Column:
    return struct(
        value.alias("value"),
        length(gap).alias("gap"),
        left(gap, lit(CONTEXT_CHARS)).alias("gap_head"),
        right(gap, lit(CONTEXT_CHARS)).alias("before"),
    )


def _is_valid_candidate() -> Column:
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            length(digits).between(12, 19) & (luhn_remainder(digits) == 0),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == "iban", iban_remainder(value) == 1)
        .otherwise(kind == "email")
    )
