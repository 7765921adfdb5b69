"""Exact co-occurrence counts for pairs sharing at least two baskets, avoiding a full self-join of large baskets.

Each pair is generated from its more frequent member. Pairing a member with the rest of a basket
costs the basket's size; looking up its *witnesses*, the other baskets that contain it, costs its
frequency. Each membership uses the cheaper strategy (after Chiba and Nishizeki, 1985). The witnesses
prune a large basket to the members that can be in a repeated pair. These are then self-joined either
per witness or across the whole pruned basket, whichever produces fewer pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import Salting
from shoptrail.storage import materialize

# Baskets up to this size are always self-joined directly, which is cheaper than pruning them first.
SMALL_BASKET_SIZE = 64


def count_repeated_pairs(
    memberships: DataFrame, small_basket_size: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Count the ``shared`` baskets of each pair found in two or more of them.

    ``memberships`` has distinct rows of ``basket`` and ``member``. A pair is returned as the structs
    ``major`` and ``minor``, each with the fields ``baskets`` (the member's basket count) and ``member``.
    """
    pairs = generate_candidate_pairs(memberships, small_basket_size)
    return (
        pairs.groupBy("major", "minor")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") > 1)
    )


def generate_candidate_pairs(
    memberships: DataFrame, small_basket_size: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Return ``basket``, ``major`` and ``minor`` for a subset of all pairs that includes every repeated pair."""
    memberships = materialize(memberships)
    member_salting = Salting.of(memberships, "member")
    basket_salting = Salting.of(memberships, "basket")
    member_counts = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") > 1)
    )
    basket_sizes = (
        memberships.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    entries = materialize(
        basket_salting.join(
            member_salting.join(memberships, member_counts), basket_sizes
        )
    )

    use_direct_join = F.col("size") <= F.greatest("baskets", F.lit(small_basket_size))
    pairs = _pairs(entries.filter(use_direct_join), entries, basket_salting)
    to_prune = entries.filter(~use_direct_join).drop("size")
    if to_prune.isEmpty():
        return pairs

    witnesses = entries.select("member", F.col("basket").alias("witness"))
    witness_matches = materialize(
        member_salting.join(witnesses, to_prune).filter(
            F.col("basket") != F.col("witness")
        )
    )
    witness_salting = Salting.of(witness_matches, "basket", "witness")
    overlaps = (
        witness_matches.groupBy("basket", "witness")
        .agg(F.count("*").alias("overlap"))
        .filter(F.col("overlap") > 1)
    )
    candidates = materialize(witness_salting.join(witness_matches, overlaps))
    pruned = candidates.groupBy(*to_prune.columns).agg(
        F.sum("overlap").alias("partners")
    )
    strategies = pruned.groupBy("basket").agg(
        (F.avg("partners") < F.count("*")).alias("by_witness")
    )
    sparse, dense = (
        materialize(
            basket_salting.join(df, strategies.filter(F.col("by_witness") == is_sparse))
        )
        for df, is_sparse in ((candidates, True), (pruned, False))
    )
    return pairs.union(_pairs(sparse, sparse, witness_salting).distinct()).union(
        _pairs(dense, dense, basket_salting)
    )


def _pairs(majors: DataFrame, minors: DataFrame, within: Salting) -> DataFrame:
    entry = F.struct("baskets", "member")
    joined = within.join(
        minors.withColumn("minor", entry),
        majors.select(*within.keys, entry.alias("major")),
    )
    return joined.filter(F.col("major") > F.col("minor")).select(
        "basket", "major", "minor"
    )
