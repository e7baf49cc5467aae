"""Extract bids from free-form mail with a chat model, validating its answers and retrying failures."""

import math
import time
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.answers import VALID
from quotematch.operators.answers import (
    DETAILED_PROMPT,
    MAX_ATTEMPTS,
    Responder,
    read_template,
    recorded_chat,
    render_prompts,
    with_verdicts,
)
from quotematch.operators.bids import (
    MODEL_ROUTE,
    ParseResult,
    ParserRoute,
    default_route_name,
)
from quotematch.operators.rejects import as_rejects
from quotematch.plans.intake import take_in
from quotematch.plans.quarantine import filter_new_rejects
from quotematch.schemas import BIDS, MODEL_ANSWERS, REJECTS
from quotematch.session import materialize, new_scratch_path, temporary_scratch
from quotematch.sources.filesystem import HadoopPath
from quotematch.sources.store import Store


class ExtractionFailed(RuntimeError):
    """Raised in strict mode when the model gives no valid answer for some messages.

    `failures` holds each failed message's `message_id` and `verdicts`, one per attempt.
    """

    def __init__(self, failures: DataFrame):
        super().__init__(
            "The model gave no valid answer for some messages; see `failures`."
        )
        self.failures = failures


class ModelParser:
    """Parses messages by prompting a model up to `max_attempts` times each.

    Model calls cost money and are non-deterministic, so answers are checkpointed to the store's
    `model_answers` table before use, in batches of about `calls_per_run`. Calls recorded there are
    not repeated after a restart. If a message has no valid answer, a `strict` parser raises
    ExtractionFailed; otherwise the message gets an empty bid.
    """

    def __init__(
        self,
        store: Store,
        responder: Responder,
        template: str | Path = DETAILED_PROMPT,
        *,
        strict: bool = True,
        max_attempts: int = MAX_ATTEMPTS,
        retry_seconds: float = 1.0,
        calls_per_run: int = 2_000,
    ):
        if max_attempts < 1:
            raise ValueError("max_attempts must be at least 1.")
        self._store = store
        self._responder = responder
        self._template = read_template(template)
        self._strict = strict
        self._max_attempts = max_attempts
        self._retry_seconds = retry_seconds
        self._calls_per_run = calls_per_run

    @classmethod
    def replaying(cls, store: Store, replies: DataFrame, strict: bool) -> "ModelParser":
        """Create a parser that replays recorded replies. These are free, so it skips delays and rarely commits."""
        return cls(
            store,
            recorded_chat(replies),
            strict=strict,
            retry_seconds=0,
            calls_per_run=10**9,
        )

    @property
    def route(self) -> ParserRoute:
        return ParserRoute(MODEL_ROUTE, self.parse)

    def parse(self, messages: DataFrame) -> ParseResult:
        """Return bids and rejected answers for deduplicated messages with `message_id` and `clean_text`."""
        prompts = render_prompts(messages, self._template)
        not_before = 0.0
        for attempt in range(1, self._max_attempts + 1):
            self._ask(prompts, attempt, not_before)
            not_before = time.monotonic() + self._retry_seconds

        answers = (
            self._store.read(MODEL_ANSWERS)
            .where(F.col("attempt") <= self._max_attempts)
            .join(messages, "message_id", "left_semi")
        )
        bids = _aggregate_bids(answers)
        failures = bids.where(~F.col("accepted")).select("message_id", "verdicts")
        if self._strict and not failures.isEmpty():
            raise ExtractionFailed(failures)
        reason = F.when(
            F.col("verdict") != VALID, F.concat_ws(": ", "verdict", "call_error")
        )
        return ParseResult(
            bids, as_rejects(answers, "model_answer", "message_id", reason, "attempt")
        )

    def _ask(self, prompts: DataFrame, attempt: int, not_before: float) -> None:
        is_completed = (F.col("attempt") == attempt) | (F.col("verdict") == VALID)
        completed = self._store.read(MODEL_ANSWERS).where(is_completed)
        for batch in _iter_prompt_batches(
            prompts.join(completed, "message_id", "left_anti"), self._calls_per_run
        ):
            answers = with_verdicts(self._responder(batch, attempt)).withColumns(
                {
                    "attempt": F.lit(attempt),
                    "prompt_md5": F.md5("prompt"),
                    "asked_at": F.current_timestamp(),
                }
            )
            time.sleep(max(0.0, not_before - time.monotonic()))
            with self._store.run("ask") as run:
                run.append(MODEL_ANSWERS, answers)
            self._store.merge_recent_writes()


def _iter_prompt_batches(prompts: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Materialize the prompts once and yield them in hash partitions of about `batch_size` rows."""
    spark = prompts.sparkSession
    materialized_df = materialize(prompts)
    num_batches = math.ceil(materialized_df.count() / batch_size)
    if num_batches <= 1:
        yield from [materialized_df] * num_batches
        return
    scratch_path = new_scratch_path(spark, "shares")
    bucketed_df = materialized_df.withColumn(
        "share", F.pmod(F.xxhash64("message_id"), num_batches)
    )
    bucketed_df.repartition("share").write.partitionBy("share").parquet(scratch_path)
    for batch_path in (
        f"{scratch_path}/share={batch_id}" for batch_id in range(num_batches)
    ):
        if HadoopPath(spark, batch_path).exists():
            yield spark.read.schema(materialized_df.schema).parquet(batch_path)


def _aggregate_bids(answers: DataFrame) -> DataFrame:
    valid_attempt = F.when(F.col("verdict") == VALID, F.col("attempt"))
    items = F.coalesce("bid.items", F.array())
    return (
        answers.groupBy("message_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("attempt", "verdict"))).alias(
                "attempts"
            ),
            F.min_by(F.struct("due_date", "items"), valid_attempt).alias("bid"),
        )
        .select(
            "message_id",
            F.lit(MODEL_ROUTE).alias("route"),
            F.col("attempts.verdict").alias("verdicts"),
            F.size("attempts").alias("calls"),
            F.col("bid").isNotNull().alias("accepted"),
            "bid.due_date",
            F.size(items).alias("item_count"),
            items.alias("items"),
        )
    )


def publish_bids(messages: DataFrame, store: Store, parser: ModelParser) -> None:
    """Store a bid for each message that has none. If a strict parser fails, nothing is published."""
    bids, rejects = parser.parse(
        messages.join(store.read(BIDS), "message_id", "left_anti")
    )
    with store.run("bids") as run:
        run.append_all({BIDS: bids, REJECTS: filter_new_rejects(store, rejects)})


def infer_bids(mail: DataFrame | str, store: Store, parser: ModelParser) -> None:
    """Store bids for new messages that are routed to the model rather than the structured parser."""
    with temporary_scratch(store.spark):
        messages = take_in(mail, store).messages
        publish_bids(
            messages.where(default_route_name("source_type") == MODEL_ROUTE),
            store,
            parser,
        )
