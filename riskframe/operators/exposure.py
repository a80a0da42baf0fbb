"""How many other users, and known frauds among them, share a card with each user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import cleaning as C
from riskframe.session import stored

#: The sets of users that are counted: all, those with a label, and known frauds.
SETS = ("linked_users", "linked_labelled", "linked_fraud")


def linked_fraud_exposure(tx: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user who shares a card with another: linked users, labelled ones and frauds, each counted once.

    ``tx`` and ``users`` are cleaned.  No pair of users is listed, so a card with a million users is
    no harder than a million cards.  With one shared card, a user's links are the card's users.
    With several, the cards' user sets are joined: they are bitmaps over user numbers, combined by OR.
    """
    used = tx.filter(F.col("id_user").isNotNull() & (F.col("card_mask_hash") != C.MISSING))
    used = used.select("id_user", F.col("card_mask_hash").alias("card")).distinct()
    used = used.join(users.select("id_user", "is_fraud"), "id_user", "left")
    member = {"linked_users": F.lit(True), "linked_labelled": F.col("is_fraud").isNotNull(), "linked_fraud": F.col("is_fraud") == 1}
    own = {s: C.flag(member[s]) for s in SETS}
    cards = used.groupBy("card").agg(*[F.sum(own[s]).alias(s) for s in SETS]).filter(F.col("linked_users") > 1)
    links = stored(used.join(cards, "card"), "shared-cards")

    per_user = links.groupBy("id_user", "is_fraud").agg(
        F.count(F.lit(1)).alias("n_shared_cards"), F.min("card").alias("home"), *[F.max(s).alias(s) for s in SETS])
    # Users of one card get neighbouring numbers, so that few bitmaps hold them.  Stored, as numbers must not change.
    numbered = stored(per_user.repartitionByRange("home", "id_user").withColumn("number", F.monotonically_increasing_id()), "linked-users")
    several = numbered.filter("n_shared_cards > 1").select("id_user")
    wanted = links.join(several, "id_user", "left_semi").select("id_user", "card")

    bit = lambda c: F.bitmap_construct_agg(c)
    place = F.bitmap_bit_position("number")
    sets = links.select("id_user", "card", "is_fraud").join(numbered.select("id_user", "number"), "id_user")
    sets = sets.join(wanted.select("card").distinct(), "card", "left_semi")
    sets = sets.groupBy("card", F.bitmap_bucket_number("number").alias("part")).agg(
        *[bit(F.when(member[s], place)).alias(s) for s in SETS])
    joined = wanted.join(sets, "card").groupBy("id_user", "part").agg(*[F.bitmap_or_agg(s).alias(s) for s in SETS])
    united = joined.groupBy("id_user").agg(*[F.sum(F.bitmap_count(s)).alias(f"all_{s}") for s in SETS])

    def others(s: str) -> Column:
        return (F.coalesce(F.col(f"all_{s}"), F.col(s)) - own[s]).alias(f"n_{s}")

    found = numbered.join(united, "id_user", "left").select("id_user", "is_fraud", "n_shared_cards", *map(others, SETS))
    return found.withColumn("linked_fraud_rate", F.try_divide("n_linked_fraud", "n_linked_labelled"))
