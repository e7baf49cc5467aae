"""Reference implementations of raw mail and model response parsing."""

import codecs
import datetime
import email
import email.header
import email.policy
import hashlib
import json
import re
from functools import cached_property


class RawMail:
    """A parsed `raw_mail` row."""

    def __init__(self, row):
        self.row = row
        self.mail_id = row["mail_id"]
        self.content = re.sub(rb"\r\n?", b"\n", row["content"])
        self.message = email.message_from_bytes(
            self.content, policy=email.policy.default
        )
        self._written = {
            name.lower(): value.replace("\n", "").lstrip()
            for name, value in reversed(list(self.message.raw_items()))
        }
        self.hashed = "message-id" not in self._written
        digest = hashlib.md5(self.content).hexdigest()
        self.message_id = self._written.get("message-id", digest).strip()
        self.route = (
            "structured" if (row["source_type"] or "").upper() == "SEWP" else "model"
        )

    @cached_property
    def headers(self):
        def decode_words(match):
            return "".join(
                word.decode(charset)
                for word, charset in email.header.decode_header(match[0])
            )

        encoded_word_pattern = r"=\?[^?]+\?[bBqQ]\?[^?]*\?="
        raw_headers = (
            self._written.get(name, "") for name in ("subject", "from", "to", "date")
        )
        return tuple(
            re.sub(
                rf"{encoded_word_pattern}(\s+{encoded_word_pattern})*",
                decode_words,
                value,
            )
            for value in raw_headers
        )

    @cached_property
    def parts(self):
        """The leaf MIME parts in `mail_parts` format, or None if the mail is unreadable."""
        try:
            return [
                self._leaf(part)
                for part in self.message.walk()
                if not part.is_multipart()
            ]
        except LookupError:
            return None

    @staticmethod
    def _leaf(part):
        content_type = part.get_content_type()
        disposition = part["Content-Disposition"]
        is_body = {
            "text/html": True,
            "text/plain": "attachment" not in (disposition or ""),
        }.get(content_type)
        codecs.lookup(part.get_param("charset", "ascii") if is_body else "ascii")
        return {
            "content_type": content_type,
            "disposition": disposition,
            "filename": part.get_filename(),
            "body_text": part.get_content() if is_body else None,
            "payload": None if is_body else part.get_payload(decode=True),
        }


def new_messages(mails, message_log):
    """Return the first readable mail for each message ID that is not in the message log."""
    latest_first = sorted(mails, key=lambda mail: -mail.mail_id)
    first_by_id = {
        mail.message_id: mail for mail in latest_first if mail.parts is not None
    }
    return [
        first_by_id[key]
        for key in first_by_id.keys() - {entry["message_id"] for entry in message_log}
    ]


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_date(raw_date):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d.*)?", str(raw_date), re.A):
        return None
    try:
        return datetime.datetime.fromisoformat(raw_date).date()
    except ValueError:
        return None


def _coerce_item(item):
    field_types = {
        "name": str,
        "quantity": int,
        "part_number": str,
        "delivery_region": str,
    }
    name, quantity, *rest = (
        item[k] if type(item.get(k)) is t else None for k, t in field_types.items()
    )
    return (
        name,
        quantity if quantity is not None and -(2**63) <= quantity < 2**63 else None,
        *rest,
    )


def parse_response(response):
    """Parse and validate a model response, returning `(verdict, due_date, items)`."""
    try:
        parsed = json.loads(response, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return "no_reply" if response is None else "not_json", None, None
    match parsed:
        case {"due_date": date, "items": _} if date not in (
            None,
            "",
        ) and not _parse_date(date):
            return "bad_date", None, None
        case {"due_date": date, "items": list(items)}:
            required_keys = {"name", "quantity", "part_number"}
            if any(
                not isinstance(item, dict) or required_keys - item.keys()
                for item in items
            ):
                return "bad_item", None, None
            return "valid", _parse_date(date), list(map(_coerce_item, items))
        case {"due_date": _, "items": _}:
            return "bad_items", None, None
    return "missing_key", None, None


class RecordedReplies:
    """Parsed `model_replies` rows, keyed by message ID and attempt."""

    def __init__(self, rows):
        self.answers = {
            (row["message_id"], row["attempt"]): parse_response(row["response"])
            for row in rows
        }
        self.message_ids = {message_id for message_id, _ in self.answers}

    def attempts(self, message_id):
        return [
            self.answers.get((message_id, attempt), parse_response(None))
            for attempt in (1, 2)
        ]

    def bid(self, message_id):
        """Return `(calls, accepted, due_date, items)`, using the first valid attempt if there is one."""
        valid_attempts = [
            (calls, True, due_date, items)
            for calls, (verdict, due_date, items) in enumerate(
                self.attempts(message_id), 1
            )
            if verdict == "valid"
        ]
        return valid_attempts[0] if valid_attempts else (2, False, None, [])
