"""Expected end-to-end output rows for both batch and streaming jobs."""

import hashlib
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.brute_force import text
from tests.brute_force.catalog import COLUMNS, Catalog, loadable_records, valid_records
from tests.brute_force.mail import RawMail


def message_rows(mails):
    return [
        (
            m.message_id,
            m.mail_id,
            *m.headers,
            text.clean_text(m.parts),
            len(text.files(m.parts)),
        )
        for m in mails
    ]


def _round_score(score):
    return float(Decimal(str(score)).quantize(Decimal("1e-4"), ROUND_HALF_UP))


def result_rows(message_id, due_date, items, catalog, *extra_fields):
    for item_seq, item in list(enumerate(items, 1)) or [(0, (None,) * 4)]:
        name, _, part_number, region = item
        matches = [
            (product_id, supplier, _round_score(score))
            for score, product_id, supplier in catalog.matches(
                name, part_number, region
            )
        ]
        for rank, match in list(enumerate(matches, 1)) or [(0, (None,) * 3)]:
            yield message_id, item_seq, rank, *extra_fields, due_date, *item, *match


def structured_rows(mails, catalog, *extra_fields):
    for mail in mails:
        bid = text.due_date(mail.parts), text.items(mail.parts)
        yield from result_rows(mail.message_id, *bid, catalog, *extra_fields)


def intake_counts(mails):
    metrics_by_mailbox_day = defaultdict(list)
    for mail in mails:
        metrics = 1, len(mail.row["content"]), mail.parts is None
        metrics_by_mailbox_day[
            mail.row["mailbox"], mail.row["received_at"].date()
        ].append(metrics)
    return [
        (*key, *map(sum, zip(*group, strict=True)))
        for key, group in metrics_by_mailbox_day.items()
    ]


def service_rows(tables):
    """Yield expected results with prices, processing price lists and mail in event-time order."""
    arrivals = [
        (file["uploaded_at"], 0, file["file_id"], file)
        for file in tables["catalog_files"]
    ]
    arrivals += [
        (mail.row["received_at"], 1, mail.mail_id, mail) for mail in tables.mails
    ]
    products = {product["id"]: product for product in tables["supplier_products"]}
    seen_ids = {entry["message_id"] for entry in tables["message_log"]}
    for _, is_mail, _, arrival in sorted(arrivals):
        if not is_mail:
            for record in loadable_records([arrival], tables["suppliers"]):
                product_id = max(products, default=0) + 1
                vector = tables.vocabulary.vector(record[2])
                products[product_id] = dict(
                    zip(COLUMNS, record[2:], strict=True),
                    id=product_id,
                    embedding=vector,
                )
        elif arrival.parts is not None and arrival.message_id not in seen_ids:
            seen_ids.add(arrival.message_id)
            catalog = Catalog(products.values(), tables["suppliers"], tables.vocabulary)
            for *row, score in structured_rows([arrival], catalog, arrival.mail_id):
                yield *row, products.get(row[-2], {}).get("price"), score


def file_outcomes(content_by_path, tables):
    """Yield `(path, outcome, message_id, products_added, has_reason)` for each file, in path order."""
    outcome_by_id = dict.fromkeys(
        (entry["message_id"] for entry in tables["message_log"]), "seen"
    )
    for path, content in sorted(content_by_path.items()):
        if path.endswith(".eml"):
            mail = RawMail({"mail_id": 0, "source_type": None, "content": content})
            outcome = (
                "unreadable"
                if mail.parts is None
                else outcome_by_id.get(mail.message_id, "ingested")
            )
            if outcome == "ingested":
                outcome_by_id[mail.message_id] = "duplicate"
            yield path, outcome, mail.message_id, 0, outcome != "ingested"
        elif content.decode(errors="replace").encode() != content:
            yield path, "not_utf8", None, 0, True
        else:
            file = {"file_id": 0, "content": content}
            products_added = len(loadable_records([file], tables["suppliers"]))
            outcome = (
                "loaded"
                if products_added
                else "unknown_supplier" if valid_records(file) else "no_records"
            )
            yield path, outcome, None, products_added, not products_added


def watched_files(polls, message_log):
    """Yield `(path, poll_no, size_bytes, md5, message_id, outcome)` for each file.

    Each element of `polls` maps path to content for the files that land before that poll.
    """
    outcome_by_id = dict.fromkeys(
        (entry["message_id"] for entry in message_log), "seen"
    )
    for poll_no, content_by_path in enumerate(polls):
        for path, content in sorted(content_by_path.items()):
            mail = RawMail({"mail_id": 0, "source_type": None, "content": content})
            outcome = (
                "unreadable"
                if mail.parts is None
                else outcome_by_id.get(mail.message_id, "ingested")
            )
            if outcome == "ingested":
                outcome_by_id[mail.message_id] = "duplicate"
            yield path, poll_no, len(content), hashlib.md5(
                content
            ).hexdigest(), mail.message_id, outcome
