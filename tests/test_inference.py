"""Tests for bid extraction with a chat model, using fake clients and synthetic responses."""

import datetime
import json
import re
import time

import pytest
from pyspark.sql import functions as F
from quotematch.operators.units import normalize_units
from quotematch.plans.inference import ModelParser, publish_bids
from quotematch.queries import bids
from quotematch.schemas import REJECTS
from tests.brute_force import text
from tests.support import assert_same_rows

VALID_RESPONSE = '{"due_date": "2026-03-01", "items": []}'


def test_validate_bid_json(run, tables):
    expected = [
        (*key, status, due_date, None if items is None else len(items))
        for key, (status, due_date, items) in tables.recordings.answers.items()
    ]
    assert len({row[2] for row in expected}) == 7
    assert_same_rows(run(bids.validate_bid_json), expected)


def test_model_reply_items(run, tables):
    expected = [
        (message_id, item_seq, *item)
        for message_id in tables.recordings.message_ids
        for item_seq, item in enumerate(tables.recordings.bid(message_id)[3], 1)
    ]
    assert_same_rows(run(bids.model_reply_items), expected)


def test_infer_bids(run, tables):
    message_ids = [m.message_id for m in tables.new_messages if m.route == "model"]
    recorded_bids = {
        message_id: tables.recordings.bid(message_id) for message_id in message_ids
    }
    expected = [
        (message_id, *bid[:3], len(bid[3]), bid[3])
        for message_id, bid in recorded_bids.items()
    ]
    assert_same_rows(run(bids.infer_bids), expected)


def test_strict_bid_failures(run, tables):
    recordings = tables.recordings
    expected = [
        (message_id, *(status for status, _, _ in recordings.attempts(message_id)))
        for message_id in recordings.message_ids
        if not recordings.bid(message_id)[1]
    ]
    assert_same_rows(run(bids.strict_bid_failures), expected)


def test_live_client_receives_full_text_of_each_message(run, tables):
    class EchoClient:
        def chat(self, prompt):
            request = prompt.split("<request>\n", 1)[1].rsplit("\n</request>", 1)[0]
            item = {"name": request, "quantity": 1, "part_number": None}
            return json.dumps({"due_date": None, "items": [item]})

    actual = run(bids.infer_bids_live, make_client=EchoClient).selectExpr(
        "message_id", "items[0].name"
    )
    model_messages = [m for m in tables.new_messages if m.route == "model"]
    assert_same_rows(
        actual, [(m.message_id, text.clean_text(m.parts)) for m in model_messages]
    )


def test_interrupted_attempt_reprocesses_at_most_one_batch(spark, store):
    udf_calls = spark.sparkContext.accumulator(0)
    batches = []

    @F.udf("string")
    def count_calls(message_id):
        udf_calls.add(1)
        return message_id

    def respond(prompts, _attempt):
        batches.append([row.message_id for row in prompts.collect()])
        if len(batches) == 3:
            raise InterruptedError
        return prompts.withColumns(
            {"response": F.lit(VALID_RESPONSE), "call_error": F.lit(None)}
        )

    messages = spark.range(40).selectExpr("string(id) AS message_id")
    messages = messages.withColumn("clean_text", count_calls("message_id"))
    parser = ModelParser(store, respond, calls_per_run=10)
    with pytest.raises(InterruptedError):
        parser.parse(messages)
    assert udf_calls.value == 40
    assert parser.parse(messages).bids.count() == 40
    assert (
        sorted(sum(batches, [])) == sorted([*map(str, range(40)), *batches[2]])
        and len(batches[2]) < 20
    )


def test_normalize_units_by_example(spark):
    cases = [
        (12, None, 12, "each"),
        (-3, "EA", -3, "each"),
        (2**63 - 1, None, 2**63 - 1, "each"),
        (2.5, "hrs", 3, "hour"),
        (2, "dozen", 24, "each"),
        (4, " Reels ", 4, "reels"),
        ("1,200", None, 1200, "each"),
        ("3 Boxes", None, 3, "box"),
        ("a dozen", None, 12, "each"),
        ("half a dozen seats", None, 6, "license"),
        ("twenty-five", None, 25, "each"),
        ("two thousand three hundred and five", None, 2305, "each"),
        ("two boxes of ten", None, 2, "box"),
        ("2 boxes of twelve", "pcs", 2, "box"),
        ("a dozen and a half", None, 18, "each"),
        ("a couple of kits", "N/A", 2, "set"),
        ("5k", None, 5000, "each"),
        ("5kg", None, 5, "kg"),
        ("1 1/4\u00a0dozen\tpacks", None, 15, "pack"),
        ("a million and a half", None, 1_500_000, "each"),
        ("2 thousand and a half reels", None, 2_500, "reels"),
        ("one thousand two and a half", None, 1_003, "each"),
        (3, "Thousand", 3_000, "each"),
        ("1 assembly", None, 1, "assembly"),
        ("3 billion", None, None, "each"),
        ("2 trillions", None, None, "each"),
        ("5 thousands", None, None, "each"),
        ("three quarters", None, None, "each"),
        ("10 maybe", None, None, "each"),
        ("10 probably", None, None, "each"),
        ("40 approx.", None, None, "each"),
        ("ten to twenty", None, None, "each"),
        ("one or two", None, None, "each"),
        ("ten twenty", None, None, "each"),
        ("a few", None, None, "each"),
        ("about 50", None, None, "each"),
        ("2,5", None, None, "each"),
        ("3/0", None, None, "each"),
        ("3 to 5", None, None, "each"),
        ("some", None, None, "each"),
        (None, "dozen", None, "each"),
        ([7], None, None, "each"),
        (1e300, None, None, "each"),
    ]
    items = [
        {"name": "n", "quantity": c[0], "part_number": None, "unit": c[1]}
        for c in cases
    ]
    response = ("<m>", 1, json.dumps({"due_date": None, "items": items}))
    responses = spark.createDataFrame(
        [response], "message_id string, attempt int, response string"
    )
    expected = [(item_seq, *case[2:]) for item_seq, case in enumerate(cases, 1)]
    assert_same_rows(
        normalize_units(responses).select("item_seq", "quantity", "unit"), expected
    )


def test_normalize_units_preserves_items_and_numeric_quantities(run):
    parsed = run(bids.model_reply_items)
    normalized = run(bids.normalize_units).select(parsed.columns)
    assert_same_rows(normalized.drop("quantity"), parsed.drop("quantity"))
    assert parsed.where("quantity IS NOT NULL").exceptAll(normalized).isEmpty()


def test_normalize_worded_items_preserves_rows_and_numeric_quantities(
    spark, larger_sample
):
    rows = bids.normalize_worded_items(spark, larger_sample.folder).collect()
    assert sorted(row.entry_id for row in rows) == sorted(
        r["entry_id"] for r in larger_sample["worded_items"]
    )
    for row in rows:
        raw_quantity = row.written_quantity or ""
        if match := re.fullmatch(
            r"([0-9]{1,9})(?: boxes(?: of ([0-9]+))?)?", raw_quantity
        ):
            assert (row.quantity, row.pack_size) == (
                int(match[1]),
                match[2] and int(match[2]),
            )
        if re.search(r"[0-9]-[0-9]| to | or |about|\+", raw_quantity):
            assert row.quantity is None
    assert sum(row.quantity is not None for row in rows) > 0.8 * len(rows)
