"""Tests for incremental ingestion of a drop folder of synthetic emails and price lists."""

import os

from quotematch import schemas
from quotematch.plans.drop_folder import get_file_outcomes, ingest_drop_folder
from tests.builders import build_eml
from tests.support import assert_same_rows, md5

HEADER = b"name,part_number,category,supplier_id,price\n"

FIRST_DAY_FILES = {
    "a/10.eml": (
        build_eml("<one>", files=[("broken.pdf", b"no")]),
        "ingested",
        "<one>",
        0,
    ),
    "a/2.eml": (build_eml("<one>"), "duplicate", "<one>", 0),
    "a/3.eml": (
        build_eml("<two>").replace(b"utf-8", b"x-unheard-of"),
        "unreadable",
        "<two>",
        0,
    ),
    "a/empty.eml": (b"", "ingested", md5(b""), 0),
    "a/1.csv": (HEADER + b"n,p,c,1,2\nn,p,c,1,free", "loaded", None, 1),
    "a/2.csv": (HEADER + b"n,p,c,9,2", "unknown_supplier", None, 0),
    "a/3.csv": (HEADER + b"\xff", "not_utf8", None, 0),
    "a/empty.csv": (b"", "no_records", None, 0),
    "a/prices 100%+.xlsx": (b"PK", "unknown_kind", None, 0),
    "a/empty 100%+": (b"", "unknown_kind", None, 0),
    "_in/Re: quote.eml": (build_eml("<three>"), "ingested", "<three>", 0),
    "_in/.Fwd: {new} [1].csv": (HEADER + b"o,r,c,1,2", "loaded", None, 1),
    "_in/.hidden": (b"?", "unknown_kind", None, 0),
}
SECOND_DAY_FILES = {
    "b/2.eml": (build_eml("<one>"), "seen", "<one>", 0),
    "b/3.eml": (build_eml("<two>"), "ingested", "<two>", 0),
    "b/1.csv": FIRST_DAY_FILES["a/1.csv"],
    "b/AGAIN.Eml": (build_eml("<one>"), "seen", "<one>", 0),
    "b/PRICES.CSV": (HEADER + b"m,q,c,1,3", "loaded", None, 1),
    "b/1.csv.zip": (b"PK", "unknown_kind", None, 0),
}


def test_ingests_each_file_once_and_records_its_outcome(
    spark, data, tmp_path, stopping_at
):
    def write_and_ingest(files):
        for path, (content, *_) in files.items():
            (tmp_path / path).parent.mkdir(exist_ok=True)
            (tmp_path / path).write_bytes(content)
            os.utime(tmp_path / path, (len(files), len(files)))
        ingest_drop_folder(str(tmp_path), store, data.encoder)

    store = data.new_store({schemas.SUPPLIERS: spark.range(1, 2)})
    with stopping_at(schemas.MESSAGE_LOG):
        write_and_ingest(FIRST_DAY_FILES)
    write_and_ingest(FIRST_DAY_FILES)
    write_and_ingest(FIRST_DAY_FILES | SECOND_DAY_FILES)

    assert_same_rows(
        get_file_outcomes(store).selectExpr("* EXCEPT (reason)", "reason IS NULL"),
        [
            (path, *row[1:], row[1] in ("ingested", "loaded"))
            for path, row in (FIRST_DAY_FILES | SECOND_DAY_FILES).items()
        ],
    )
    assert (
        store.read(schemas.PRODUCTS).count(),
        store.read(schemas.MESSAGES).count(),
    ) == (4, 4)
    assert_same_rows(
        store.read(schemas.REJECTS).select("path", "stage"),
        [
            ("a/10.eml", "attachment"),
            ("a/3.eml", "mail"),
            ("a/1.csv", "catalog_row"),
            ("b/1.csv", "catalog_row"),
            ("a/2.csv", "catalog_file"),
            ("a/3.csv", "catalog_file"),
        ],
    )


def test_outcome_reflects_latest_file_version_and_rerun_is_noop(spark, data, tmp_path):
    def ingest_and_get_outcomes(**files):
        for name, content in files.items():
            (tmp_path / f"{name}.csv").write_bytes(HEADER + content)
            os.utime(tmp_path / f"{name}.csv", (5, 5))
        ingest_drop_folder(str(tmp_path), store, data.encoder)
        return sorted(
            get_file_outcomes(store, str(tmp_path)).select("path", "outcome").collect()
        )

    store = data.new_store({schemas.SUPPLIERS: spark.range(1, 2)})
    (tmp_path / "gone.csv").symlink_to(tmp_path / "nowhere")
    rejected = [
        ("gone.csv", "unreadable"),
        ("u.csv", "unknown_supplier"),
        ("v.csv", "unknown_supplier"),
    ]
    assert ingest_and_get_outcomes(u=b"n,p,c,9,2", v=b"m,q,c,7,2") == rejected
    writes = [
        store.writes(table)
        for table in (schemas.PRODUCTS, schemas.PRICE_LISTS, schemas.FILES)
    ]
    assert ingest_and_get_outcomes(u=b"n,p,c,9,2") == rejected
    assert [
        store.writes(table)
        for table in (schemas.PRODUCTS, schemas.PRICE_LISTS, schemas.FILES)
    ] == writes

    with store.run("register") as run:
        run.append(schemas.SUPPLIERS, spark.range(7, 8))
    assert ingest_and_get_outcomes(u=b"n,p,c,1,2") == [
        rejected[0],
        ("u.csv", "loaded"),
        ("v.csv", "loaded"),
    ]
    assert ingest_and_get_outcomes(u=b"")[1] == ("u.csv", "no_records")
    assert ingest_and_get_outcomes(u=b"n,p,c,1,2")[1] == ("u.csv", "loaded")
    assert_same_rows(
        store.read(schemas.PRODUCTS).select("id", "name"), [(1, "n"), (2, "m")]
    )
    read_errors = (
        store.read(schemas.REJECTS).where("path = 'gone.csv'").select("stage", "reason")
    )
    assert_same_rows(
        read_errors, [("catalog_file", "cannot be read: No such file or directory")]
    )
