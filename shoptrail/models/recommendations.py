"""Personalized popularity-based item recommendations.

Users tend to stay within a few categories and prefer the popular items in each. The probability
that a user's next item is ``i`` is therefore modelled as ``P(category of i | user) * P(i | category)``. A
user's category affinity is smoothed with a shop-wide prior, which matters less as their history grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import all_not_null
from shoptrail.operators.ranking import top_n
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timeline import Timeline, cumulative_count
from shoptrail.session import shuffle_width
from shoptrail.storage import materialize

# Strength of the shop-wide prior, as a pseudo-count of items in the user's history.
PRIOR_ITEMS = 5

_PAGE_SIZE = 1024
_NO_CATEGORY = -(2**63)


def recommend(history: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` unseen items for each user, or all their unseen items if there are fewer.

    The result is identical to scoring every item for every user. Within a category, scores follow popularity, so
    it is enough to score its top ``n + k`` items, where ``k`` is the number the user has interacted with there.
    Categories in which the user has no interactions are covered in the same way by the shop-wide ranking.
    """
    category = F.coalesce(F.min("category_id").cast("long"), F.lit(_NO_CATEGORY)).alias(
        "category"
    )
    interactions = materialize(
        history.filter(all_not_null("user_id", "item_id"))
        .groupBy("user_id", "item_id")
        .agg(category)
    )
    items = materialize(_compute_item_popularity(interactions))
    item_count, interaction_count = items.agg(F.count("*"), F.sum("users")).first()
    prior = PRIOR_ITEMS * F.col("users") / (interaction_count or 1)

    category_ranking = materialize(_rank_items(items, "category"))
    categories = category_ranking.groupBy("category").agg(
        F.min("place").alias("top"),
        F.max("place").alias("bottom"),
        F.sum("users").alias("category_users"),
    )
    categorized = lookup_join(
        interactions.drop("category"), items.drop("users"), "item_id", item_count
    )
    affinities = materialize(
        categorized.groupBy("user_id", "category").agg(F.count("*").alias("liked"))
    )
    users = affinities.groupBy("user_id").agg(F.sum("liked").alias("history"))

    category_positions = _explode_rank_positions(
        lookup_join(affinities, categories, "category", item_count), F.col("liked") + n
    )
    category_candidates = lookup_join(
        category_positions, category_ranking.drop("category"), "place", item_count
    ).select(
        "user_id",
        "item_id",
        (F.col("liked") * F.col("users") / F.col("category_users") + prior).alias(
            "weight"
        ),
    )
    global_positions = _explode_rank_positions(
        users.withColumns({"top": F.lit(0), "bottom": F.lit(item_count - 1)}),
        F.col("history") + n,
    )
    global_candidates = lookup_join(
        global_positions, _rank_items(items), "place", item_count
    ).select("user_id", "item_id", prior.alias("weight"))
    # Union in already-seen items with a null weight, which flags the matching candidates for exclusion.
    candidates = (
        category_candidates.unionByName(global_candidates)
        .unionByName(
            interactions.select("user_id", "item_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "item_id")
        .agg(
            F.max("weight").alias("weight"),
            F.every(all_not_null("weight")).alias("untouched"),
        )
    )
    top_items = top_n(
        candidates.filter("untouched"), ["user_id"], "weight", "item_id", n
    )
    score = F.col("weight") / (F.col("history") + PRIOR_ITEMS)
    return top_items.join(users, "user_id").select(
        "user_id", "rnk", "item_id", score.alias("score")
    )


def _compute_item_popularity(interactions: DataFrame) -> DataFrame:
    """Return each item's count of distinct ``users`` and its most frequent category."""
    category_counts = interactions.groupBy("item_id", "category").count()
    main_category = F.max_by("category", F.struct("count", "category"))
    return category_counts.groupBy("item_id").agg(
        F.sum("count").alias("users"), main_category.alias("category")
    )


def _rank_items(items: DataFrame, *group_columns: str) -> DataFrame:
    """Assign each item a global zero-based ``place``, ordered by ``group_columns`` and then by descending popularity."""
    timeline = Timeline.of(
        items.withColumn("unpopularity", -F.col("users")),
        [],
        [*group_columns, "unpopularity", "item_id"],
    )
    return timeline.preceding(place=cumulative_count(F.lit(True))).rows.select(
        "place", "item_id", "users", *group_columns
    )


def _explode_rank_positions(rank_ranges: DataFrame, depth: Column) -> DataFrame:
    """Explode up to ``depth`` positions from ``top`` to ``bottom``, repartitioning by page to avoid skew from crawlers."""
    page_start = F.col("first")
    last_position = F.least(F.col("top") + depth - 1, "bottom")
    return (
        rank_ranges.withColumn(
            "first", F.explode(F.sequence("top", last_position, F.lit(_PAGE_SIZE)))
        )
        .repartition(shuffle_width(rank_ranges.sparkSession), "user_id", "first")
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    page_start, F.least(page_start + (_PAGE_SIZE - 1), last_position)
                )
            ),
        )
    )
