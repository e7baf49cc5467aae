"""Parse bids from archived mail in the structured format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.operators.archive import consolidate_text
from quotematch.operators.bids import STRUCTURED, assemble_bids, get_item_line_rejects
from quotematch.plans.quarantine import filter_new_rejects
from quotematch.schemas import BIDS, REJECTS
from quotematch.session import materialize, temporary_scratch
from quotematch.sources.store import Store


def parse_archive(parts: DataFrame, store: Store) -> None:
    """Append a bid for each message in `parts` that has none yet, and quarantine its rejected item lines."""
    unparsed = consolidate_text(parts).join(store.read(BIDS), "message_id", "left_anti")
    with temporary_scratch(store.spark), store.run("bids") as run:
        messages = materialize(unparsed)
        bids = assemble_bids(messages).withColumn("route", F.lit(STRUCTURED))
        rejects = filter_new_rejects(
            store, get_item_line_rejects(messages, "item_file")
        )
        run.append_all({BIDS: bids, REJECTS: rejects})
