"""Generate candidate PII spans and extract their format and context features.

The generators favour recall: their matches overlap and include dates, versions and order numbers.
The patterns use possessive or bounded quantifiers and never start in the middle of a run, so
matching takes linear time and constant stack space on any text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotematch.llm.spans import CONTEXT_LENGTH, find_spans

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_OBFUSCATED_DOT = r"(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?|\x20(?:dot|DOT)\x20)"
_DOMAIN_LABEL = r"[A-Za-z][A-Za-z0-9-]*+"
_OBFUSCATED_AT = (
    r"(?:\x20?[\[(](?:at|AT)[\])]\x20?|\x20@\x20"
    rf"|\x20(?:at|AT)\x20(?={_DOMAIN_LABEL}\x20(?:dot|DOT)\x20))"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind. Matches that pass the SQL `validation` are accepted at any model score."""

    name: str
    kind: str
    pattern: str
    validation: str = "false"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email", "email", rf"{_MAILBOX}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"
    ),
    CandidateGenerator(
        "ip",
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "has_octets = 1",
    ),
    CandidateGenerator(
        "card",
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "digits BETWEEN 13 AND 19 AND passes_luhn = 1",
    ),
    CandidateGenerator(
        "phone", "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "digits BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "spelled_email",
        "email",
        rf"{_MAILBOX}{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ipv6",
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+:(?:\p{XDigit}{0,4}+:){1,6}\p{XDigit}{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card_number",
        "card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}+|[0-9]{3}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    ),
    CandidateGenerator(
        "national_phone",
        "phone",
        r"(?=[(0-9])(?<![0-9])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-]?)"
        r"[0-9]{2,8}+(?:[\x20.-][0-9]{2,8}+){0,3}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", "ssn", r"[0-9](?<![0-9]{2})[0-9]{2}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[0-9]{1,3})?",
    ),
)

# Every generator match contains one of these triggers, so texts without any can be skipped.
_TRIGGER_CHARS = r"[0-9@:\])]"
_OBFUSCATED_TRIGGERS = (" dot ", " DOT ")

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv[46]|address|host|client|server|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|ring|mobile|cell|fax|dial|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
NEGATIVE_CUES = (
    "order|invoice|serial|part|item|sku|isbn|ref|reference|tracking|ticket|version|build|release|"
    "section|page|pages|total|price|date|dated|time|checksum"
)

# Words allowed between a cue and its value, and the separators between values in a list.
_CONNECTOR_WORDS = "number|no|nr|id|code|address|is|are|me|us|it|at|on|to|from|under"
_LIST_SEPARATOR = r"(?i)\A(?:\s*[,;/&|]\s*|,?\s+(?:and|or|und|oder|et|ou|y|o)\s+)\z"


def _has_nearby_cue(cues: str) -> Column:
    return F.col("lead").rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})s?(?!\p{{L}})")


def _has_adjacent_cue(cues: str) -> Column:
    """Check whether a cue directly precedes the value, allowing for connector words and punctuation."""
    return F.col("lead").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})s?(?:[.\s]+(?:{_CONNECTOR_WORDS})s?)*[\s.:#=(\p{{Sc}}]*\z"
    )


def _with_context(spans: DataFrame) -> DataFrame:
    """Extend `before` and `after` across adjacent matches, and add a `lead` column.

    `lead` is the text before the span or, in a list, before the first value, so all values share its cue.
    """
    window = Window.partitionBy("doc_id", "rule").orderBy("start")
    prev_text = F.lag(F.concat("before", "value"), 1, "").over(window)
    next_text = F.lead(F.concat("value", "after"), 1, "").over(window)
    extended_spans = spans.withColumns(
        {
            "is_listed": (prev_text != "") & F.col("before").rlike(_LIST_SEPARATOR),
            "before": F.right(F.concat(prev_text, "before"), F.lit(CONTEXT_LENGTH)),
            "after": F.left(F.concat("after", next_text), F.lit(CONTEXT_LENGTH)),
        }
    )
    lead = F.last(F.when(~F.col("is_listed"), F.col("before")), ignorenulls=True).over(
        window
    )
    return extended_spans.withColumn("lead", lead).drop("is_listed")


def _passes_luhn() -> Column:
    checksum_sql = """aggregate(
        transform(
            regexp_extract_all(reverse(only_digits), '[0-9]', 0),
            (digit, place) -> int(digit) * (1 + place % 2)
        ),
        0,
        (total, product) -> total + product - if(product > 9, 9, 0)
    )"""
    return (F.length("only_digits") > 1) & (F.expr(checksum_sql) % 10 == 0)


def _passes_mod_97() -> Column:
    remainder_sql = """aggregate(
        regexp_extract_all(concat(substr(value, 5), left(value, 4)), '[A-Z0-9]', 0),
        0,
        (rest, symbol) -> int(concat(rest, conv(symbol, 36, 10))) % 97
    )"""
    return (F.col("kind") == "iban") & (F.expr(remainder_sql) == 1)


def _build_feature_columns() -> dict[str, Column]:
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    has_kind_cue, has_adjacent_kind_cue = (
        F.coalesce(
            *(
                F.when(F.col("kind") == kind, match_cue(cue))
                for kind, cue in CUES.items()
            )
        )
        for match_cue in (_has_nearby_cue, _has_adjacent_cue)
    )
    day_first = r"[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}"
    year_first = (
        r"(?:19|20)[0-9]{2}(?:[./-][01][0-9][./-][0-3][0-9]|-(?:19|20)[0-9]{2})"
    )
    features = {
        f"by_{generator.name}": F.col("rule") == generator.name
        for generator in CANDIDATE_GENERATORS
    } | {
        "characters": F.length(value),
        "digits": F.length("only_digits"),
        "groups": F.regexp_count(value, F.lit("[0-9]+")),
        "colons": F.regexp_count(value, F.lit(":")),
        "first_group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        "first_digit": F.coalesce(
            F.left("only_digits", F.lit(1)).try_cast("int"), F.lit(10)
        ),
        "passes_luhn": _passes_luhn(),
        "passes_mod_97": _passes_mod_97(),
        "has_octets": F.concat(value, F.lit(".")).rlike(
            r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})\.){4}\z"
        ),
        "is_date": value.rlike(rf"\A(?:{day_first}|{year_first})(?![0-9])"),
        "has_bracket": value.rlike(r"[\[(]"),
        "has_dot": value.contains("."),
        "has_hyphen": value.contains("-"),
        "has_space": value.contains(" "),
        "has_gap": value.contains("::"),
        "joined_before": before.rlike(
            r"(?:[\p{L}\p{N}+#]|[\p{L}\p{N}][./-]|[0-9][,:])\z"
        ),
        "joined_after": after.rlike(r"\A(?:[\p{L}\p{N}@]|[.,:/-]\p{N})"),
        "number_before": before.rlike(r"[0-9]\)?\x20\z"),
        "number_after": after.rlike(r"\A\x20\(?[0-9]"),
        "is_amount": before.rlike(r"\p{Sc}\x20?\z")
        | after.rlike(r"\A\x20?(?:[\p{Sc}%]|USD|EUR)"),
        "has_cue": has_kind_cue,
        "has_other_cue": _has_nearby_cue("|".join(CUES.values())) & ~has_kind_cue,
        "is_introduced": has_adjacent_kind_cue,
        "is_introduced_as_other": _has_adjacent_cue(NEGATIVE_CUES),
    }
    return {
        name: F.least(feature.cast("int"), F.lit(99))
        for name, feature in features.items()
    }


def generate_candidates(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return all candidate spans and the names of their feature columns (integers capped at 99).

    Each row also has `doc_id`, `rule`, `kind`, `validated` and the offsets from `spans.find_spans`.
    """
    has_trigger = F.col("text").rlike(_TRIGGER_CHARS)
    for trigger in _OBFUSCATED_TRIGGERS:
        has_trigger |= F.col("text").contains(trigger)
    kind = F.coalesce(
        *(
            F.when(F.col("rule") == generator.name, generator.kind)
            for generator in CANDIDATE_GENERATORS
        )
    )
    validations = (
        F.when(F.col("rule") == generator.name, F.expr(generator.validation))
        for generator in CANDIDATE_GENERATORS
    )
    features = _build_feature_columns()
    candidates = (
        find_spans(
            docs.where(has_trigger),
            {generator.name: generator.pattern for generator in CANDIDATE_GENERATORS},
        )
        .transform(_with_context)
        .withColumns(
            {"kind": kind, "only_digits": F.regexp_replace("value", "[^0-9]+", "")}
        )
        .withColumns(features)
        .withColumn("validated", F.coalesce(*validations))
        .drop("value", "before", "after", "lead", "only_digits")
    )
    return candidates, list(features)
