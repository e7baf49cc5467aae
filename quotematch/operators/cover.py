"""Greedy set cover: a small set of suppliers that together can quote all matched items of a request.

Each step picks the supplier that covers the most uncovered items, breaking ties by lowest id.
Marginal gains never increase, so sorting the picks by the same rule recovers the greedy order
regardless of the order in which they were computed.
"""

import heapq
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotematch.operators.frames import union_all
from quotematch.operators.matching import Matcher, join_to_items
from quotematch.operators.quoting import matches_with_supplier
from quotematch.operators.skew import salted_join
from quotematch.session import TuningConfig, materialize

_PICKS_TYPE = pa.list_(pa.struct({"supplier_id": pa.int64(), "new_items": pa.int64()}))
_SUPPLIER_KEY = ["message_id", "supplier_id"]
_DEMAND_COLUMNS = ["message_id", "suppliers", "items"]


def _solve_greedy_cover(demands: list[dict]) -> list[tuple[int, int]]:
    """Return the greedy picks for one request, given its `items` count per set of covering `suppliers`."""
    gains = Counter()
    demands_by_supplier = defaultdict(list)
    for demand in demands:
        for supplier in demand["suppliers"]:
            gains[supplier] += demand["items"]
            demands_by_supplier[supplier].append(demand)
    heap = sorted((-gain, supplier) for supplier, gain in gains.items())
    picks = []
    while heap:
        negated_gain, supplier = heapq.heappop(heap)
        if gains[supplier] == -negated_gain:
            picks.append((supplier, gains[supplier]))
            for demand in demands_by_supplier[supplier]:
                gains.subtract(dict.fromkeys(demand["suppliers"], demand["items"]))
                demand["items"] = 0
        elif gains[supplier]:
            heapq.heappush(heap, (-gains[supplier], supplier))
    return picks


def _solve_covers_locally(demands: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_PICKS_TYPE))
    def pick_suppliers(requests: pa.Array) -> pa.Array:
        return pa.array(
            [_solve_greedy_cover(request.as_py()) for request in requests], _PICKS_TYPE
        )

    demand_list = F.collect_list(F.struct("suppliers", "items")).alias("needs")
    return (
        demands.groupBy("message_id")
        .agg(demand_list)
        .select("message_id", F.inline(pick_suppliers("needs")))
    )


def _pick_dominant_suppliers(demands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the suppliers that rank first for every item they cover, and the remaining demands.

    No overlapping supplier can be picked earlier, so the greedy algorithm would pick each at its current gain.
    """
    candidates = demands.withColumn("supplier_id", F.explode("suppliers"))
    gains = candidates.groupBy(*_SUPPLIER_KEY).agg(F.sum("items").alias("new_items"))
    sort_key = F.struct((-F.col("new_items")).alias("lack"), "supplier_id", "new_items")
    top_suppliers = (
        salted_join(candidates, gains, _SUPPLIER_KEY)
        .groupBy(*_DEMAND_COLUMNS)
        .agg(F.min(sort_key).alias("top"))
    )
    top_suppliers = materialize(
        top_suppliers.select(*_DEMAND_COLUMNS, "top.supplier_id", "top.new_items")
    )
    picks = (
        top_suppliers.groupBy(*_SUPPLIER_KEY, "new_items")
        .agg(F.sum("items").alias("won"))
        .where(F.col("won") == F.col("new_items"))
    )
    remaining = salted_join(
        top_suppliers, picks.drop("new_items"), _SUPPLIER_KEY, "left"
    )
    return picks.drop("won"), remaining.where(F.col("won").isNull()).select(
        *_DEMAND_COLUMNS
    )


def greedy_cover(demands: DataFrame) -> DataFrame:
    """Return the greedy picks for each `message_id`, given its `items` count per distinct set of `suppliers`.

    A request within the group row limit is solved in a single task. Larger requests are reduced by
    distributed iterations until they fit within the limit.
    """
    max_rows = TuningConfig.GROUP_ROWS.of(demands.sparkSession)
    picks = []
    while True:
        demands = materialize(demands)
        oversized = (
            demands.groupBy("message_id").count().where(F.col("count") > max_rows)
        )
        if oversized.isEmpty():
            break
        flagged = salted_join(demands, oversized, ["message_id"], "left")
        picks.append(_solve_covers_locally(flagged.where(F.col("count").isNull())))
        dominant_picks, demands = _pick_dominant_suppliers(
            flagged.where(F.col("count").isNotNull()).drop("count")
        )
        picks[-1] = materialize(picks[-1].unionByName(dominant_picks))

    pick_window = Window.partitionBy("message_id").orderBy(
        F.desc("new_items"), "supplier_id"
    )
    return union_all(*picks, _solve_covers_locally(demands)).select(
        "message_id",
        F.row_number().over(pick_window).alias("pick_no"),
        "supplier_id",
        "new_items",
        F.sum("new_items").over(pick_window).alias("covered_items"),
    )


def compute_supplier_cover(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the suppliers to contact for each request, in order, with the number of new items each covers."""
    supplier_sets = (
        matches_with_supplier(items, matcher)
        .groupBy("request_key")
        .agg(F.sort_array(F.collect_set("supplier_id")).alias("suppliers"))
    )
    matched_items = join_to_items(items, ["item_id", "message_id"], supplier_sets)
    return greedy_cover(
        matched_items.groupBy("message_id", "suppliers").agg(
            F.count("*").alias("items")
        )
    )
