"""Customer ids that belong to one person.

Ids are linked if they differ only in case or surrounding spaces, or if their profiles
share an email address.  Whoever is connected by a chain of links is one person.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(text: str) -> Column:
    """Text without surrounding spaces and in lower case."""
    return F.lower(F.trim(text))


def linked_groups(members: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Return (``item``, ``group``): items that share a tie, directly or by a chain, get the same group.

    ``members`` has one row per ``item`` and ``tie``, both text and not NULL.  In every
    round each group joins the neighbour that comes first in an order drawn anew for the
    round, so the groups left shrink by a constant factor on average, long chains
    included.  A popular tie is only ever a minimum over its members.  ``keep(rows, name)``
    writes the rows of a round and returns a scan of them.
    """
    pairs = keep(members.select(F.col("item").alias("group"), "tie").distinct(), "ties_0")
    moves = []
    while True:
        turn = len(moves)
        drawn = F.struct(F.xxhash64("group", F.lit(turn)).alias("place"), "group")
        first = pairs.groupBy("tie").agg(F.min(drawn).alias("first"))
        nearest = pairs.join(first, "tie").groupBy("group").agg(F.min("first")["group"].alias("into"))
        moved = keep(nearest, f"moves_{turn}")
        moves.append(moved)
        if moved.where("group <> into").isEmpty():
            break
        pairs = keep(pairs.join(moved, "group").select(F.col("into").alias("group"), "tie").distinct(), f"ties_{turn + 1}")

    def follow(groups: DataFrame, moved: DataFrame) -> DataFrame:
        return groups.join(moved, "group").select("item", F.col("into").alias("group"))

    return reduce(follow, moves[1:], moves[0].select(F.col("group").alias("item"), F.col("into").alias("group")))


def customer_identity_groups(
    profiles: DataFrame, orders: DataFrame, facts: DataFrame, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Every customer id of ``profiles`` and ``orders`` with its person, and its order rows and revenue in ``facts``.

    A person is named by the least of their ids.  Every profile row counts, old versions
    included, but an email without an "@" links nobody.  Ids without orders have 0.
    """
    ids = profiles.select("customer_id").unionByName(orders.select("customer_id")).where("customer_id is not null").distinct()
    ids = keep(ids.withColumn("item", folded("customer_id")), "ids")
    mails = profiles.where("customer_id is not null and email like '%@%'")
    groups = linked_groups(mails.select(folded("customer_id").alias("item"), folded("email").alias("tie")), keep)
    # A group is named by one of its own items, so an id without an email can stand for itself.
    named = keep(ids.join(groups, "item", "left").select("customer_id", F.coalesce("group", "item").alias("group")), "groups")
    persons = named.groupBy("group").agg(F.min("customer_id").alias("person_id"), F.count("*").alias("person_ids"))
    sums = facts.groupBy("customer_id").agg(F.count("*").alias("order_rows"), F.sum("amount").alias("order_amount"))
    return named.join(persons, "group").join(sums, "customer_id", "left").select(
        "customer_id",
        "person_id",
        "person_ids",
        F.coalesce("order_rows", F.lit(0)).alias("order_rows"),
        F.coalesce("order_amount", F.lit(0.0)).alias("order_amount"),
    )
