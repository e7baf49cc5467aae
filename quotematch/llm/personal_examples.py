"""Synthetic labelled sentences that bootstrap the PII detector before annotated data is available.

All names and numbers are randomly generated; none come from real people.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from quotematch.sources.tables import create_literal_df

ANNOTATED_TEXT_SCHEMA = "doc_id bigint, text string, marks array<struct<kind:string,start:bigint,end:bigint>>"

# Template placeholders: # is a digit, N a digit from 2 to 9, C the first digit of a card number,
# H up to four hexadecimal digits, W a word, Y a year and M a month or day.
_FORMATS = {
    "email": (
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W at W dot net",
        "W @ W.com",
        "W[at]W[dot]de",
    ),
    "ip": ("H:H:H:H:H:H:H:H", "H:H::H", "H::H:H:H:H", "H:H:H::H:H"),
    "card": ("C###############", "C### #### #### ####", "C###-####-####-####"),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N##/#######",
        "(0N#) #######",
    ),
    "ssn": ("N##-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##BANK##############",
        "ES## #### #### #### #### ####",
    ),
}

# Formats that count as PII only when preceded by a matching cue phrase.
_AMBIGUOUS_FORMATS = {
    "card": _FORMATS["card"],
    "phone": ("N##N######", "N##-####", "N## ### ###", "0N#########", "+N# ######"),
    "ssn": ("N########", "N## ## ####"),
}

_HARD_NEGATIVE_FORMATS = (
    "Y-M-M",
    "M.M.Y",
    "M/M/Y",
    "Y-Y",
    "Y",
    "M:M:M",
    "Y-M-M M:M:M",
    "#.#",
    "N#.##",
    "N###.##",
    "N#,###.##",
    "N ### ###",
    "N##",
    "N####",
    "N##-N##",
    "N########",
    "N#########",
    "################",
    "####-####-####-####",
    "978-#-###-#####-#",
    "N.#.N###.N##",
    "N##.N##.9##.N##",
    "AB-###-###-####",
    "PO##########",
    "## ## ##",
    "N#.######",
    "+N#.##",
    "W.##",
    "N## ### ###",
    "1######",
    "N######",
    "1#########",
    "N#######",
    "M:M:M:M:M:M",
)

_CUE_PHRASES = {
    "email": ("write to", "email:", "contact", "reach me under"),
    "ip": ("login from", "IP address", "client", "host:"),
    "card": ("card number", "Visa", "credit card:", "carte", "tarjeta"),
    "phone": (
        "call",
        "call us at",
        "Tel.",
        "phone:",
        "phone numbers",
        "my mobile is",
        "Telefon",
        "fax",
    ),
    "ssn": ("SSN", "social security no.", "taxpayer id:"),
    "iban": ("IBAN:", "bank account", "transfer it to"),
    None: (
        "order",
        "invoice no.",
        "serial",
        "part number",
        "ISBN",
        "tracking code",
        "version",
        "build",
        "section",
        "pages",
        "total $",
        "price",
        "dated",
        "ref:",
        "checksum",
    ),
}


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice("23456789"),
        "C": lambda: rng.choice("3456"),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "W": lambda: _random_word(rng),
        "Y": lambda: str(rng.randint(1950, 2040)),
        "M": lambda: f"{rng.randint(1, 12):02}",
    }
    return re.sub(
        "BANK|[#NCHWYM]",
        lambda match: generators.get(match[0], match.group)(),
        template,
    )


def _luhn_remainder(number: str) -> int:
    digits = reversed(re.findall("[0-9]", number))
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-_luhn_remainder(value[:-1] + "0") % 10)
    if kind == "iban":
        rearranged = value[4:].replace(" ", "") + value[:2] + "00"
        check_digits = 98 - int("".join(str(int(char, 36)) for char in rearranged)) % 97
        return f"{value[:2]}{check_digits:02}{value[4:]}"
    return value


def _random_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random `(kind, preceding context, value)`, where `kind` is None for a hard negative."""
    sample = rng.random()
    if sample < 0.15:
        kind = rng.choice(list(_AMBIGUOUS_FORMATS))
        template = rng.choice(_AMBIGUOUS_FORMATS[kind])
        return kind, rng.choice(_CUE_PHRASES[kind]), _fill_template(template, rng)
    if sample < 0.2:
        template = rng.choice(_FORMATS["phone"] + _FORMATS["ssn"])
        return None, rng.choice(_CUE_PHRASES[None]), _fill_template(template, rng)
    if sample < 0.55:
        kind = rng.choice(list(_FORMATS))
        value = _with_check_digits(
            kind, _fill_template(rng.choice(_FORMATS[kind]), rng)
        )
    else:
        kind = None
        value = _fill_template(rng.choice(_HARD_NEGATIVE_FORMATS), rng)
        if _luhn_remainder(value) == 0 and len(value) > 12:
            return _random_mention(rng)
    if rng.random() < 0.4:
        return kind, rng.choice(_CUE_PHRASES[kind]), value
    # A cue of any kind that does not directly precede the value is a distractor and does not affect the label.
    distractor = rng.choice(rng.choice(list(_CUE_PHRASES.values())))
    return (
        kind,
        rng.choice(
            [
                _random_word(rng),
                _random_word(rng),
                f"{distractor},",
                f"{distractor} {_random_word(rng)}",
            ]
        ),
        value,
    )


def generate_annotated_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `count` sentences in `ANNOTATED_TEXT_SCHEMA`, each with a PII value or a hard negative."""
    rng = random.Random(seed)
    rows = []
    for doc_id in range(count):
        kind, context, value = _random_mention(rng)
        prefix = (
            rng.choice(["", f"{_random_word(rng)} ", f"{_random_word(rng)}.\n"])
            + context
            + " "
        )
        suffix = rng.choice(
            [
                "",
                ".",
                f", {_random_word(rng)}",
                f" {_random_word(rng)} {_random_word(rng)}",
                "\n",
            ]
        )
        if kind == "card" and rng.random() < 0.3:
            suffix = (
                _fill_template(rng.choice([" M/N#", " M/N# ###", " MN#"]), rng) + suffix
            )
        spans = [(len(prefix), len(prefix + value))]
        if rng.random() < 0.1:
            prefix += value + rng.choice(
                [", ", " or ", *[" "] * 4 * (kind == "card" and value.isdigit())]
            )
            spans.append((len(prefix), len(prefix + value)))
        annotations = [
            {"kind": kind, "start": start, "end": end} for start, end in spans if kind
        ]
        rows.append(
            {"doc_id": doc_id, "text": prefix + value + suffix, "marks": annotations}
        )
    return create_literal_df(spark, rows, ANNOTATED_TEXT_SCHEMA)
