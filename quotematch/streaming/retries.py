"""Track retry status from a stream of chat model replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotematch.functions.answers import VALID
from quotematch.operators.answers import MAX_ATTEMPTS, with_verdicts
from quotematch.schemas import RETRY_STATUS
from quotematch.sources.store import Store
from quotematch.streaming.landing import for_each_batch, state_on_disk


def compute_retry_status(
    replies: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Classify each message as `accepted`, `pending` or `failed`.

    The aggregates are a set and a minimum, so out-of-order or duplicate replies do not affect them.
    """
    valid_reply = F.when(
        F.col("verdict") == VALID,
        F.struct(
            F.col("attempt").alias("accepted_attempt"),
            "due_date",
            F.size("items").alias("item_count"),
        ),
    )
    outcome = (
        F.when(F.col("first_valid").isNotNull(), "accepted")
        .when(F.col("replies") == max_attempts, "failed")
        .otherwise("pending")
    )
    return (
        with_verdicts(replies.where(F.col("attempt").between(1, max_attempts)))
        .groupBy("message_id")
        .agg(
            F.size(F.collect_set("attempt")).alias("replies"),
            F.min(valid_reply).alias("first_valid"),
        )
        .select("message_id", "replies", outcome.alias("outcome"), "first_valid.*")
    )


def stream_model_retries(
    replies: DataFrame,
    store: Store,
    max_attempts: int = MAX_ATTEMPTS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per message in `retry_status`, upserting only the rows each batch updates."""

    def upsert_batch(updated_statuses: DataFrame, _batch_id: int) -> None:
        with store.run("retries") as run:
            run.upsert(RETRY_STATUS, updated_statuses)

    statuses = compute_retry_status(replies, max_attempts)
    with state_on_disk(replies.sparkSession):
        return for_each_batch(
            statuses, store, "retries", every, upsert_batch, mode="update"
        )
