"""Jobs that populate the supplier table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.operators.numbering import get_max_id, with_sequential_ids
from quotematch.schemas import SUPPLIERS
from quotematch.sources.store import Store

REJECTED_SUPPLIER_ID = -1

_IS_COMPLETE = "name IS NOT NULL AND email IS NOT NULL"


def register_suppliers(signups: DataFrame, store: Store) -> DataFrame:
    """Append the signups that have a name and an email, assigning new ids in `signup_id` order.

    Returns every signup with its `supplier_id`, which is REJECTED_SUPPLIER_ID for incomplete signups.
    """
    signups = signups.select("signup_id", "name", "email")
    max_id = get_max_id(store.read(SUPPLIERS))
    accepted = with_sequential_ids(signups.where(_IS_COMPLETE), ["signup_id"], max_id)
    with store.run("register") as run:
        run.append(SUPPLIERS, accepted)
    rejected = signups.where(f"NOT ({_IS_COMPLETE})").withColumn(
        "id", F.lit(REJECTED_SUPPLIER_ID)
    )
    return accepted.unionByName(rejected).selectExpr(
        "signup_id", "id AS supplier_id", "name", "email"
    )


def seed_if_empty(seed: DataFrame, store: Store) -> bool:
    """Seed the supplier table if it is empty, and return whether it was seeded.

    Ids are preserved if `seed` has an `id` column; otherwise they are assigned from 1 in `signup_id` order.
    """
    if not store.read(SUPPLIERS).isEmpty():
        return False
    suppliers = seed.where(_IS_COMPLETE)
    if "id" not in seed.columns:
        suppliers = with_sequential_ids(suppliers, ["signup_id"], 0)
    with store.run("seed") as run:
        run.append(SUPPLIERS, suppliers)
    return True
