"""Tests for named entity extraction from request text. All people, companies and sites are fictional."""

from quotematch.operators.entities import extract_entities_by_rules
from quotematch.operators.tagging import tag_texts, train_tagger
from quotematch.queries import archive, learning
from quotematch.queries.dataset import Dataset
from tests.brute_force import text
from tests.support import assert_same_rows, to_tuples


def test_rules_extract_each_entity_type_and_propagate_regions_from_fields_to_prose(
    spark,
):
    form = "Buyer : Renée Oakwell\nShip To: Elmford depot, New Zealand\nIssued On : 19-MAR-2026"
    prose = "Oak & Pine Trading, Ltd. may ship by May 7 to NEW ZEALAND. The warehouse is shut.\nAl Birch\r"
    rows = [("<form>", form), ("<prose>", prose), ("<empty>", "")]
    assert_same_rows(
        extract_entities_by_rules(
            spark.createDataFrame(rows, "message_id string, cleaned_body string")
        ),
        [
            ("<form>", "person", "Renée Oakwell", 1),
            ("<form>", "place", "Elmford depot", 1),
            ("<form>", "place", "New Zealand", 1),
            ("<form>", "date", "19-MAR-2026", 1),
            ("<prose>", "organization", "Oak & Pine Trading, Ltd", 1),
            ("<prose>", "date", "May 7", 1),
            ("<prose>", "place", "New Zealand", 1),
            ("<prose>", "person", "Al Birch", 1),
        ],
    )


def test_rules_use_context_cues_and_ignore_greetings(spark):
    rows = [
        (
            "<cued>",
            "Good Morning\nPlease ask Maria Lopez at Norvatek to ship to Germany.\nKind Regards",
        ),
        (
            "<signed>",
            "Dear Sales Team,\nUrgent Request\nBest Wishes,\nIda Fernhill\nContract Specialist",
        ),
    ]
    assert_same_rows(
        extract_entities_by_rules(
            spark.createDataFrame(rows, "message_id string, cleaned_body string")
        ),
        [
            ("<cued>", "person", "Maria Lopez", 1),
            ("<cued>", "organization", "Norvatek", 1),
            ("<cued>", "place", "Germany", 1),
            ("<signed>", "person", "Ida Fernhill", 1),
        ],
    )


def test_rules_match_affiliations_prepositions_and_weekdays_without_cues(spark):
    rows = [
        ("<a>", "Maria Lopez of Siemens needs the switches in Germany by Friday."),
        (
            "<b>",
            "In March, Tom Reed from Oak Systems is near Lyon. Spring Sale from Monday, or next Sunday",
        ),
    ]
    expected = {
        "<a>": {
            "Maria Lopez": "person",
            "Siemens": "organization",
            "Germany": "place",
            "Friday": "date",
        },
        "<b>": {"Tom Reed": "person", "Oak Systems": "organization", "Lyon": "place"}
        | {"Monday": "date", "next Sunday": "date"},
    }
    assert_same_rows(
        extract_entities_by_rules(
            spark.createDataFrame(rows, "message_id string, cleaned_body string")
        ),
        [
            (key, label, entity, 1)
            for key, entities in expected.items()
            for entity, label in entities.items()
        ],
    )


def test_rules_extract_catalog_origins_without_catalog_lookup(spark, larger_sample):
    places = archive.extract_entities(spark, larger_sample.folder).where(
        "label = 'place'"
    )
    origins = archive.detect_delivery_regions(spark, larger_sample.folder)
    extracted = set(to_tuples(places.selectExpr("message_id", "lower(entity)")))
    expected = set(to_tuples(origins.selectExpr("message_id", "lower(origin)")))
    assert len(extracted & expected) >= 0.95 * len(expected) > 0


def test_custom_tagger_receives_each_full_message_body(run, tables):
    def load_tagger():
        return lambda body: [("whole", body)] * 2

    expected = [
        (key, "whole", text.cleaned_body(parts), 2) for key, parts in tables.archive
    ]
    assert_same_rows(run(archive.extract_entities, load_tagger=load_tagger), expected)


def test_trained_tagger_generalizes_to_holdout_notes(spark, larger_sample):
    notes = Dataset(spark, larger_sample.folder).notes.toDF(
        "id", "text", "marks", "written_at"
    )
    holdout = notes.where("id % 3 = 0 AND marks IS NOT NULL")
    predictions = to_tuples(
        tag_texts(holdout, train_tagger(notes.where("id % 3 != 0")))
    )
    annotations = set(to_tuples(holdout.selectExpr("id", "inline(marks)")))
    true_positives = annotations & {row[:4] for row in predictions}
    assert len(true_positives) >= 0.8 * max(len(annotations), len(predictions)) > 0
    texts = dict(to_tuples(holdout.select("id", "text")))
    assert all(
        texts[key][start - 1 :][:length] == entity
        for key, start, length, _, entity in predictions
    )


def test_tag_buyer_notes_matches_annotations_and_tags_unlabeled_notes(
    spark, larger_sample
):
    notes = {note["note_id"]: note for note in larger_sample["buyer_notes"]}
    tagged = learning.tag_buyer_notes(spark, larger_sample.folder)
    assert tagged.columns == ["note_id", "start_pos", "length", "label", "entity"]
    predictions = to_tuples(tagged)
    assert all(
        notes[key]["note_text"][start - 1 :][:length] == entity
        for key, start, length, _, entity in predictions
    )
    eval_predictions = {
        row[:4] for row in predictions if notes[row[0]]["marks"] is not None
    }
    annotations = {
        (key, *span.values())
        for key, note in notes.items()
        for span in note["marks"] or ()
    }
    assert (
        len(eval_predictions & annotations)
        >= 0.85 * max(len(eval_predictions), len(annotations))
        > 0
    )
    assert len(set(predictions)) == len(predictions) > 1.5 * len(eval_predictions)


def test_tagger_trained_without_annotations_returns_no_entities(spark, sample):
    notes = Dataset(spark, sample.folder).notes.toDF(
        "id", "text", "marks", "written_at"
    )
    assert tag_texts(notes, train_tagger(notes.where("marks IS NULL"))).collect() == []
