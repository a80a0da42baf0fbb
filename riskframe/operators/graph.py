"""Connected components, and groups of users linked by shared cards.

Every vertex points at a smaller vertex of its component, itself at first.
Each round, a vertex learns the smallest label among its neighbours, offers
that label to itself and to its current root, so that whole trees merge, and
then takes the label of its label (pointer jumping).  The number of rounds
grows with the logarithm of a chain's length.  The loop ends only when a
round changes nothing, so labels are always final.

A round is joins and grouped minimums, which combine before they shuffle and
whose hot keys adaptive execution can split.  Its labels are checkpointed to
the shared checkpoint folder, which cuts the lineage and lets a lost executor
cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import cleaning as C
from riskframe.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges`` (two id columns); component is its smallest id.

    Edges with a null end are ignored; a vertex linked only to itself is its own component.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    ends = edges.select(a.alias("u"), b.alias("v")).dropna()
    both = ends.union(ends.select("v", "u")).distinct().checkpoint()
    labels = both.groupBy(F.col("u").alias("id")).agg(F.least("id", F.min("v")).alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.v == labels.id).groupBy("u").agg(F.min("label").alias("near"))
        told = labels.join(near, labels.id == near.u).select("id", "label", F.least("label", "near").alias("near"))
        offers = told.select("id", F.col("near").alias("new"), F.col("label").alias("old")).union(
            told.groupBy("label").agg(F.min("near")).select("label", "min(near)", F.lit(None).cast("long"))
        )
        hooked = offers.groupBy("id").agg(F.min("new").alias("new"), F.min("old").alias("old"))
        parent = hooked.select(F.col("id").alias("p"), F.col("new").alias("up"))
        labels = (
            hooked.join(parent, hooked.new == parent.p)
            .select("id", F.col("up").alias("label"), (F.col("up") != F.col("old")).alias("moved"))
            .checkpoint()
        )
        done = labels.filter("moved").isEmpty()
        labels = labels.drop("moved")
        if done:
            return labels.withColumnRenamed("label", "component")


def card_edges(tx_clean_all: DataFrame) -> DataFrame:
    rows = tx_clean_all.filter(F.col("id_user").isNotNull() & (F.col("card_mask_hash") != C.MISSING))
    return rows.select("id_user", "card_mask_hash").distinct()


def connected_users(edges: DataFrame) -> DataFrame:
    """Label every user of ``edges`` (id_user, card_mask_hash) who shares a card with its component's smallest id.

    A card links all its users to the smallest of them, so it adds one edge per user, not one per pair.
    """
    first = edges.groupBy("card_mask_hash").agg(F.min("id_user").alias("first"), F.max("id_user").alias("last"))
    linked = edges.join(first.filter("first < last"), "card_mask_hash").select("id_user", "first")
    return connected_components(linked).select(F.col("id").alias("id_user"), F.col("component").alias("label"))


def card_link_components(tx_clean_all: DataFrame, min_size: int = 2) -> DataFrame:
    """Users in components of at least ``min_size`` users, with the component id and size."""
    labels = connected_users(card_edges(tx_clean_all))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, "label").filter(F.col("component_size") >= min_size)
    return out.select("id_user", F.col("label").alias("component_id"), "component_size")
