"""Named entity recognition for places, organizations, people and dates in cleaned mail bodies.

Both recognizers return `(message_id, label, entity, mentions)`. One runs a caller-supplied language
model; the other is rule-based and relies on business email conventions.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotematch.functions.text import strip
from quotematch.operators.bodies import count_mentions, extract_request_fields
from quotematch.session import materialize

# A tagger returns `(label, entity)` for every mention in a text.
Tagger = Callable[[str], Iterable[tuple[str, str]]]

_ENTITY_SCHEMA = pa.schema(
    {
        "message_id": pa.string(),
        "label": pa.string(),
        "entity": pa.string(),
        "mentions": pa.int32(),
    }
)

# Field names and cue words for each entity type.
_PLACE_FIELDS = (
    "deliver to",
    "ship to",
    "destination",
    "location",
    "place",
    "region",
    "country",
)
_PERSON_FIELDS = "buyer|contact|attn|attention|requested by"
_COMPANY_FIELDS = "agency|company|supplier|vendor|customer"
_PERSON_CUES = r"ask|call|contact|cc|copy|tell|notify|(?:speak|spoke|talk|talked) (?:to|with)|(?:mrs?|ms|dr)\.?"
_PLACE_CUES = "(?:ship|shipped|shipping|deliver|delivered|delivery|export) to|in|near"
_SITE_WORDS = "depot|warehouse|plant|base|facility|campus"
_COMPANY_WORDS = (
    "Inc|Ltd|LLC|GmbH|Corp|Co|Agency|Authority|Department|Institute|University|Systems|Networks|"
    "Partners"
)
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday"

# Greetings and sign-offs, and the capitalized words in them that must not be matched as names.
_GREETINGS = "dear|hi|hello|good (?:morning|afternoon|evening)"
_CLOSINGS = r"(?:\w+ )?(?:regards|wishes|sincerely|thanks)|thank you|yours \w+|cheers|best|talk soon"
_COURTESY_WORDS = (
    "Dear|Hi|Hello|Good|Morning|Afternoon|Evening|Kind|Best|Warm|Many|Regards|Wishes|Sincerely|"
    "Yours|Thanks?|You|Please|Talk|Soon|All|Team|Sirs?|Madam|Colleagues?|Vendors?|Suppliers?|Sales|Us"
)

_MONTH = (
    "(?i:" + "|".join(f"{month[:3]}(?:{month[3:]})?" for month in _MONTHS.split()) + ")"
)
_NAME = r"\p{Lu}\p{Ll}[\p{L}'-]*+"
_NON_COURTESY_NAME = rf"(?!(?:{_COURTESY_WORDS}|Mrs?|Ms|Dr)\b){_NAME}"
_COMPANY_NAME = rf"(?:{_NAME}(?:, | & | )){{1,4}}(?:{_COMPANY_WORDS})\b"
_SITE = rf"\p{{Lu}}\p{{L}}++ (?i:{_SITE_WORDS})\b"
_PERSON_NAME = (
    rf"(?!{_COMPANY_NAME}|{_SITE}){_NON_COURTESY_NAME}(?: {_NON_COURTESY_NAME}){{0,2}}+"
)
_AFFILIATION_CUE = rf" (?:at|from|of) (?!(?:{_MONTH}|{_WEEKDAYS})\b)"
# A full name with no preceding cue is recognized by the affiliation that follows it.
_FULL_NAME = (
    rf"\b(?!(?i:the|our|your|{_PERSON_CUES}) )(?={_NAME} {_NAME}){_PERSON_NAME}"
)
_PATTERNS = (
    (
        "date",
        rf"\b(\d{{4}}-\d\d-\d\d|\d\d?[- ]{_MONTH}[- ]\d{{4}}|{_MONTH} \d\d?(?:, \d{{4}})?)\b",
    ),
    ("date", rf"\b((?:(?i:next|this|last) )?(?:{_WEEKDAYS}))\b"),
    (
        "person",
        rf"(?:^(?i:{_PERSON_FIELDS})\h*:\h*|\b(?i:{_PERSON_CUES}) |^(?i:{_GREETINGS}) "
        rf"|(?={_FULL_NAME}{_AFFILIATION_CUE}(?:{_COMPANY_NAME}|{_PERSON_NAME}))"
        rf"|^(?i:{_CLOSINGS})[,.!]?\h*\R\s*+|(?<=[.!?]\n|[.!?]\r\n)(?={_NAME}(?: {_NAME}){{1,2}}\s*+\z))"
        rf"({_PERSON_NAME})",
    ),
    ("organization", rf"\b({_COMPANY_NAME})"),
    (
        "organization",
        rf"(?:^(?i:{_COMPANY_FIELDS})\h*:\h*|(?:\b(?i:{_PERSON_CUES}) {_PERSON_NAME}|{_FULL_NAME}){_AFFILIATION_CUE})"
        rf"({_PERSON_NAME}(?: of {_PERSON_NAME})?)",
    ),
    ("place", rf"\b(?!(?i:the|our|your|any|each) )({_SITE})"),
    ("place", rf"\b(?i:{_PLACE_CUES}) (?!(?:{_MONTH}|{_WEEKDAYS})\b)({_PERSON_NAME})"),
)


def tag_entities(bodies: DataFrame, load_tagger: Callable[[], Tagger]) -> DataFrame:
    """Extract entities by running a model on each full body. The model is loaded once per task."""

    def tag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = None
        for batch in batches:
            tagger = tagger or load_tagger()
            entities = [
                {
                    "message_id": body["message_id"],
                    "label": label,
                    "entity": entity,
                    "mentions": count,
                }
                for body in batch.to_pylist()
                for (label, entity), count in Counter(
                    tagger(body["cleaned_body"])
                ).items()
            ]
            yield pa.RecordBatch.from_pylist(entities, _ENTITY_SCHEMA)

    return bodies.select("message_id", "cleaned_body").mapInArrow(
        tag_partition, from_arrow_schema(_ENTITY_SCHEMA)
    )


def _learn_regions(bodies: DataFrame) -> DataFrame:
    """Return the regions found in `site, region` request fields, each in its most frequent casing."""
    place_fields = extract_request_fields(bodies).where(
        F.lower("field_name").isin(*_PLACE_FIELDS)
    )
    region = strip(F.regexp_replace("field_value", r"\A[^,]*,", "")).alias("phrase")
    return (
        place_fields.groupBy(region)
        .count()
        .groupBy(F.lower("phrase"))
        .agg(F.max(F.struct("count", "phrase"))["phrase"].alias("phrase"))
    )


def extract_entities_by_rules(bodies: DataFrame) -> DataFrame:
    """Extract entities using regex patterns and cue words. Regions are collected from the labelled
    fields of all bodies and then also matched in free text.
    """
    bodies = materialize(bodies)
    match_exprs = [
        F.struct(
            F.lit(label).alias("label"),
            F.regexp_extract_all("cleaned_body", F.lit(f"(?mU){pattern}"), 1).alias(
                "found"
            ),
        )
        for label, pattern in _PATTERNS
    ]
    regex_mentions = (
        bodies.select("message_id", F.inline(F.array(*match_exprs)))
        .select("message_id", "label", F.explode("found").alias("entity"))
        .groupBy("message_id", "label", "entity")
        .agg(F.count("*").cast("int").alias("mentions"))
    )
    region_mentions = count_mentions(
        bodies, materialize(_learn_regions(bodies).select("phrase"))
    )
    return (
        regex_mentions.union(
            region_mentions.selectExpr("message_id", "'place'", "phrase", "mentions")
        )
        .groupBy("message_id", "label", "entity")
        .agg(F.max("mentions").alias("mentions"))
    )
