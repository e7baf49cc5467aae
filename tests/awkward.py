"""Edge-case rows to add to the sample tables.

All emails, addresses, model responses and deliberately corrupted files are synthetic test data.
"""

import datetime
import json
import random

from tests.builders import build_eml, build_pdf, build_workbook

BASE_ID = 9_000_000
# Just before month end in UTC, but already the next month in time zones ahead of UTC.
LATE_TIMESTAMP = datetime.datetime(2026, 1, 31, 23, 59, 59, 999_999, datetime.UTC)
UNKNOWN_CHARSET = b"Content-Type: text/plain; charset=x-no-such\n"

TEXT_FRAGMENTS = (
    *(
        "<p>",
        "</p>",
        "<br/>",
        "<!-- <b> -->",
        "<STYLE>a>b{}</style >",
        "<script>'</p>'</script>",
    ),
    *(
        "<a@b.example>",
        "<?x?>",
        "< 4",
        "<5>",
        ">",
        "&amp;lt;",
        "&lt;b&gt;",
        "&apos;",
        "&check;",
    ),
    *(
        "&#x1F600;",
        "&#150;",
        "&#65279;",
        "&#X41;",
        "&nbsp;",
        "&bogus;",
        "R&D ",
        "& ",
        "&;",
        ";",
    ),
    *(
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\u2028",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "\t",
        "--",
        "-",
    ),
    *(
        "From: x",
        "sENT:",
        " From:",
        "To: y",
        "Key\xa0Name : ",
        ":",
        "$1",
        "\\",
        "{{RFQ_TEXT}}",
    ),
    *(
        "Reply by Date",
        "Reply by Date\n:\xa0",
        "03-FEB-2026",
        "31-APR-2026",
        "01-XYZ-2026",
    ),
    *(
        "Reply by Date:01-JAN-0000",
        "Reply by Date : 29-FEB-2028 17:00",
        "Reply by Date:05-OCT-1582",
    ),
    *(
        "canada",
        "CANADA ",
        "Canadas",
        "(eu) zone",
        "TÜRKIYE",
        "a a a",
        "**",
        "é",
        "𝐀",
        "7",
    ),
)
LINE_FRAGMENTS = (
    *(
        "P-1|Rack server|2",
        "x|y| P |\xa0N\x1f| -2 ",
        "P|N|2|",
        "P|N|2.0",
        "P|N|1,200",
        "N|2",
        "||0",
    ),
    *(
        "P|N|1_000",
        "P|N|1__0",
        "P|N|+007",
        "P|N|٣",
        f"P|N|{2**63}",
        f"P|N|{-(2**63)}",
        "",
        "\ufeff",
    ),
    *("Canada|Services Delivery Region|1", "|SELECTED REGION FOR SERVICES DELIVERY|0"),
    *("Japan|services delivery region|", "Japan|services  delivery region|1"),
)
LINE_SEPARATORS = (
    "\n",
    "\r\n",
    "\r",
    "\v",
    "\f",
    "\x1c",
    "\x1e",
    "\x85",
    "\u2028",
    "\u2029",
)
ITEM = {"name": "Rack server", "quantity": 2, "part_number": None}
DATES = (
    *(
        None,
        "",
        " ",
        0,
        False,
        [],
        {},
        20260203,
        "2026-02-30",
        "2026-2-3",
        "0000-01-01",
    ),
    *("2028-02-29", "2026-02-03\n", "2026-02-03T", "2026-02-03T10", "2026-02-03 25:00"),
    *("2026-02-03 23:59", "2026-02-03T23:59:59.123456Z", "2026-02-03T00:30:00+09:00"),
)
QUANTITIES = (
    "2.5",
    "2.0",
    "1e2",
    "-0",
    '"12"',
    "true",
    "null",
    "[1]",
    str(2**63),
    str(2**63 - 1),
)
RESPONSES = (
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        '"items"',
        "1,2",
        "{}",
        '{"due_date":null,"Items":[]}',
    ),
    *(
        f'{{"due_date":null,"items":[]}}{suffix}'
        for suffix in ("", "\n ", "]", "] x", ",1", "}", "{}")
    ),
    *("{'due_date':null,'items':[]}", '```\n{"due_date":null,"items":[]}\n```'),
    *('{"due_date":null,"items":[],}', '{"due_date":null,"items":[],"x":NaN}'),
    *(json.dumps({"due_date": date, "items": [ITEM, ITEM]}) for date in DATES),
    *(
        json.dumps({"due_date": "", "items": items, "extra": {"a": 1}})
        for items in (
            None,
            {},
            "[]",
            [None],
            [[]],
            ["name quantity part_number"],
            [ITEM, {"name": 1}],
        )
    ),
    *(
        f'{{"items":[{{"name":" \\u00e9\\n","quantity":{quantity},"part_number":7,'
        f'"delivery_region":{quantity}}}],"due_date":null}}'
        for quantity in QUANTITIES
    ),
)
CSV_HEADER = "name,part_number,category,supplier_id,price"
PRICES = (
    "",
    "nan",
    "inf",
    "12f",
    '"1,250.00"',
    ".5",
    "5.",
    "-0",
    "1e39",
    "1E-3",
    "1_0.0_1",
    "1_",
    ".",
)


def _random_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))


def _random_attachments(rng: random.Random) -> list[tuple[str, bytes]]:
    def build_line_items_file() -> bytes:
        lines = rng.choices(LINE_FRAGMENTS, k=rng.randrange(12))
        return "".join(line + rng.choice(LINE_SEPARATORS) for line in lines).encode()

    attachments = (
        ("line_items.txt", build_line_items_file()),
        ("line_items.txt", b"\xff|N|1"),
        ("My_LINE_ITEMS.pdf", build_line_items_file()),
        ("line_items.dat", b"\xed\xa0\x80|N|1"),
        (
            "a.pdf",
            build_pdf(
                [[" (a) \\ café “b”", "Reply by Date : 07-MAR-2026"], [], ["-- <b> "]],
                True,
            ),
        ),
        ("a.pdf", build_pdf([[]])),
        ("a.PDF", build_pdf([["unseen"]])),
        (
            "b.xlsx",
            build_workbook(
                [[None], ["𝐀", None, "<c>"], [], [1.5, None, None, None], [None, 7]]
            ),
        ),
        ("b.xlsx", build_workbook([["only"]], inline=True)),
        ("c.xlsx", build_workbook([[None]])),
        ("d.xlsx", b"PK\x03\x04"),
        ("e.docx", b"?"),
        ("f.txt", b""),
    )
    return rng.choices(attachments, k=rng.randrange(5))


def _build_raw_mail(rng: random.Random, product: dict) -> list[bytes]:
    line_item = f"{product['part_number']}|{product['name']}|3".encode()
    request_eml = build_eml(
        "<request@x.example>", files=[("line_items.txt", line_item)]
    )
    eml_without_id = build_eml(Subject="No id")
    return [
        *(
            b"",
            b"\n",
            b"\nMessage-ID: <in-body@x.example>",
            b"no header\nMessage-ID: <late@x.example>\n",
        ),
        *(
            eml_without_id,
            eml_without_id.replace(b"\n", b"\r\n"),
            eml_without_id.replace(b"\n", b"\r"),
        ),
        b"Message-ID: <request@x.example>\n" + UNKNOWN_CHARSET + b"\nunreadable first",
        *[request_eml] * 12,
        build_eml("<request@x.example>", "other content"),
        build_eml("<REQUEST@x.example>"),
        build_eml("<logged@x.example>"),
        b"Message-ID: <logged@x.example>\n" + UNKNOWN_CHARSET + b"\n",
        b"X: \xff\nmessage-id:\r\n <folded\r\n\t@x.example> \r\nMessage-ID: <second@x.example>\n\n\xe9",
        b"From mbox line\nX-Message-ID: <no>\nMessage-ID:\nDate: soon\n\nbody",
        b'SUBJECT:\n =?utf-8?q?a_b?=\n =?iso-8859-1?b?6Q==?= c\n\td \nsubject: no\nTo: "A,  B" <a@b>,c\n\n',
        b"Content-Type: message/rfc822\n\nMessage-ID: <inner@x.example>\nSubject: inner\n\ntext",
        b'Content-Type: TEXT/PLAIN; name="=?utf-8?q?=C3=A9.txt?="; charset=x-no-such\n'
        b"Content-Disposition: attachment\n\nbytes",
        b'Content-Disposition: ATTACHMENT; filename="line_items.txt"\n\nP|N|1',
        *(
            build_eml(
                f"<{n}@x.example>",
                _random_text(rng),
                rng.choice((None, _random_text(rng))),
                _random_attachments(rng),
            )
            for n in range(len(RESPONSES))
        ),
    ]


def _random_mime_parts(rng: random.Random) -> list[tuple]:
    parts = []
    for message_no in range(300):
        bodies = [
            (rng.choice(("text/plain", "text/html", "text/rtf")), None, text, None)
            for text in rng.choices(
                (None, "", *(_random_text(rng) for _ in range(6))), k=rng.randrange(4)
            )
        ]
        attachments = [
            ("application/pdf", filename, None, payload)
            for filename, payload in _random_attachments(rng)
        ]
        leaf_parts = rng.sample(bodies + attachments, len(bodies + attachments))
        for position, (content_type, filename, text, payload) in enumerate(
            leaf_parts, 1
        ):
            part_seq = position if message_no % 5 else position * 40_000
            default_disposition = "attachment; x" if filename else None
            disposition = rng.choice(
                (*[default_disposition] * 8, "inline", "ATTACHMENT", "attachment")
            )
            filename = rng.choice((*[filename] * 9, ""))
            parts.append(
                (
                    f"<parts-{message_no}>",
                    part_seq,
                    content_type,
                    disposition,
                    filename,
                    text,
                    payload,
                )
            )
    parts += rng.choices(parts, k=100) + parts[:1] * 300
    return rng.sample(parts, len(parts))


def _build_price_lists(product: dict) -> list[bytes]:
    row_template = f'"{product["name"]}",{{}},new,{product["supplier_id"]},{{}},"{product["origin"]}"\n'
    csv_texts = [
        *(
            "",
            "\n\r\n",
            CSV_HEADER,
            f"\ufeff{CSV_HEADER}\nn,p,c,1,1",
            f"{CSV_HEADER} \nn,p,c,1,1",
        ),
        f'\n\n{CSV_HEADER}\r\n\r\n"a ""b"",\r\nc",34",\\,1,1,extra\n \n""\n,,,1,2\nn,p,c,1\n,,,,\n',
        f"price,{CSV_HEADER},origin\n1,\xa0n\x1f,p,c, +0_1 ,2,\n1,n,p,c,1,2\n1,n,p,c,1",
        CSV_HEADER + "".join(f"\nn,p,c,1,{price}" for price in PRICES),
        CSV_HEADER
        + "".join(
            f"\nn,p,c,{supplier_id},1" for supplier_id in ("7.0", "", "٣", 2**63, 1)
        ),
        f"{CSV_HEADER}\nn,p,c,1,1\nn,p,c,{BASE_ID},1\nn,p,c,-5,1",
        f"{CSV_HEADER}\nn,p,c,1,1\nn,p,c,{BASE_ID},bad",
        f"{CSV_HEADER},origin\n{row_template.format('', 1)}{row_template.format('', 2)}{row_template.format('NEW', 3)}",
        f"{CSV_HEADER},origin\n{row_template.format('NEW', 4)}",
    ]
    return [
        *(text.encode() for text in csv_texts),
        f"{CSV_HEADER}\né,p,c,1,1".encode("latin-1"),
    ]


def _build_part_numbers(product: dict) -> list[str | None]:
    original = product["part_number"]
    overlapping = [
        "-".join(f"W{index}X" for index in range(start, start + 6))
        for start in range(30)
    ]
    return [
        None,
        "",
        "--",
        "N/A",
        original,
        original.lower(),
        original[:-1],
        "𝐀É-١",
        "AB " * 400,
        *overlapping,
    ]


def build_edge_case_rows(products: list[dict]) -> dict[str, list[tuple]]:
    """Build edge-case rows for each table, in schema column order, based on the given stored products."""
    rng = random.Random(7)
    product = next(
        p for p in products if p["part_number"] and any(p["embedding"] or ())
    )
    name = product["name"]
    vector = product["embedding"]
    part_numbers = _build_part_numbers(product)
    origins = (
        "",
        "Canada",
        "canada",
        "(EU) Zone",
        "**",
        "a a",
        "Türkiye",
        product["origin"],
    )
    vectors = (
        None,
        [0.0] * len(vector),
        [-v for v in vector],
        [v * 1e-20 for v in vector],
    )
    prices = (float("nan"), float("inf"), 0.0, -1.0, 0.1, 0.1, 7.25)
    names = (
        None,
        "",
        "zzz",
        "misc",
        'a "b"\nü',
        name,
        name.upper(),
        f"{name} " * 60,
        name[:25],
    )
    offers = [
        (name, part_number, vector, product["origin"])
        for part_number in part_numbers + part_numbers[4:5] * 20
    ]
    offers += [
        (
            rng.choice(names[1:]),
            *map(rng.choice, (part_numbers[:9], (*vectors, vector), origins)),
        )
        for _ in range(40)
    ]
    items = [
        (
            *(
                BASE_ID + n,
                f"<items-{n % 3 and n % 7}>",
                n + 1,
                rng.choice((*names, name, name)),
            ),
            *map(
                rng.choice,
                (
                    (None, 0, -1, 3),
                    part_numbers[:12],
                    (None, None, None, "Mars", *origins),
                ),
            ),
            LATE_TIMESTAMP,
        )
        for n in range(150)
    ]
    search_terms = (
        None,
        "",
        " ",
        "%",
        "_",
        "\xa0",
        "a",
        "𝐀",
        "w1x-",
        f" {name[:1]} ",
        name,
        name + "x",
    )
    search_terms += tuple(name[:length].upper() for length in (3, 4, 5, 11, 12, 13, 30))
    replies = [
        (f"<{n}@x.example>", 1, LATE_TIMESTAMP, response)
        for n, response in enumerate(RESPONSES)
    ]
    replies += [
        (
            f"<{n}@x.example>",
            rng.choice((0, 2, 2, 3)),
            LATE_TIMESTAMP,
            rng.choice(RESPONSES),
        )
        for n in range(len(RESPONSES) + 9)
    ]
    return {
        "raw_mail": [
            (
                BASE_ID + n,
                f"Box{n % 2}",
                LATE_TIMESTAMP,
                rng.choice(("sewp", "SEWP ", None, "x")),
                n % 9 > 0,
                content,
            )
            for n, content in enumerate(_build_raw_mail(rng, product), 1)
        ],
        "mail_parts": _random_mime_parts(rng),
        "message_log": [
            ("<logged@x.example>", None, None, None, None),
            ("<z>", "", "", LATE_TIMESTAMP, ""),
        ],
        "model_replies": replies + replies[::5],
        "request_items": items + items[:5] * 9,
        "catalog_files": [
            (BASE_ID - n, "list.csv", LATE_TIMESTAMP, content)
            for n, content in enumerate(_build_price_lists(product))
        ],
        "supplier_products": [
            (
                *(
                    BASE_ID - n,
                    product_name,
                    part_number,
                    rng.choice((None, "", "Hardware")),
                    embedding,
                ),
                *(
                    (
                        rng.choice((1, 2, 3, BASE_ID + 1))
                        if n % 4
                        else product["supplier_id"]
                    ),
                ),
                *(rng.choice(prices), origin),
            )
            for n, (product_name, part_number, embedding, origin) in enumerate(offers)
        ],
        "supplier_signups": [
            (-1, "", "", LATE_TIMESTAMP),
            (BASE_ID, None, "a", LATE_TIMESTAMP),
            (BASE_ID + 1, " a", None, LATE_TIMESTAMP),
        ],
        "match_reviews": [
            (
                BASE_ID + n,
                BASE_ID + n % 160,
                BASE_ID - n % 110,
                rng.choice((None, True, False)),
                LATE_TIMESTAMP,
            )
            for n in range(400)
        ]
        + [
            (2 * BASE_ID + n, BASE_ID + 1, BASE_ID - 4, n % 3 > 0, LATE_TIMESTAMP)
            for n in range(60)
        ],
        "typed_lookups": [
            (BASE_ID + n, text, LATE_TIMESTAMP)
            for n, text in enumerate(search_terms * 5)
        ],
    }
