import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from shoptrail.operators import skew
from shoptrail.operators.cooccurrence import (
    generate_candidate_pairs,
    count_repeated_pairs,
)
from shoptrail.operators.graphs import connected_components, find_nearest_seeds
from shoptrail.plans.risk import detect_attack_rings
from shoptrail.plans.shoppers import compute_item_pagerank
from shoptrail.queries.logins import login_attack_rings
from shoptrail.queries.shoppers import item_browse_rank
from shoptrail.sources.formats import BEHAVIOR, LOGIN
from shoptrail.sources.shop_logs import BEHAVIOR_LOG, LOGIN_LOG
from tests.rows import create_events_df, create_df, collect_sorted_tuples


def reference_connected_components(logins_df):
    components = []
    for user_id, ip in collect_sorted_tuples(
        logins_df.filter("event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''"),
        "user_id",
        "ip",
    ):
        user_ids, ips = {user_id}, {ip}
        for component in [
            component
            for component in components
            if user_id in component[0] or ip in component[1]
        ]:
            components.remove(component)
            user_ids, ips = user_ids | component[0], ips | component[1]
        components.append((user_ids, ips))
    return sorted(
        (user_id, min(user_ids), len(user_ids), len(ips))
        for user_ids, ips in components
        for user_id in user_ids
    )


def test_connected_components_spanning_multiple_partitions(spark):
    chain_nodes = random.Random(4).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain_nodes)] + [
        (2000, 1000 + leaf) for leaf in range(200)
    ] * 2
    components_df = connected_components(
        create_df(spark, "high long, low long", edges), links_per_task=80
    )
    star_nodes = [*range(1001, 1200), 2000]
    assert collect_sorted_tuples(components_df) == [
        (node, -100) for node in range(-99, 100)
    ] + [(node, 1000) for node in star_nodes]


def test_attack_rings_handle_long_chains_and_high_degree_ips(spark):
    rng = random.Random(5)
    chain_user_ids = rng.sample(range(-100, 100), 200)
    rows = [
        (user_id, f"link{index}", "fail", None)
        for index, pair in enumerate(pairwise(chain_user_ids))
        for user_id in pair
    ]
    rows += [(1000 + i, "busy", "fail", 0) for i in range(200)] * 2
    rows += [
        (2000 + rng.randrange(150), f"home{rng.randrange(150)}", "fail", 0)
        for _ in range(200)
    ]
    rows += [
        (0, "busy", "FAIL", 0),
        (None, "busy", "fail", 0),
        (1, "", "fail", 0),
        (1000, "", "fail", 0),
    ]
    logins_df = create_events_df(spark, LOGIN, rows)
    assert collect_sorted_tuples(
        detect_attack_rings(logins_df)
    ) == reference_connected_components(logins_df)


def test_attack_rings_match_reference_on_stored_logs(spark, stored_logs):
    assert collect_sorted_tuples(
        login_attack_rings(spark, stored_logs)
    ) == reference_connected_components(LOGIN_LOG.read(spark, stored_logs))


def test_nearest_seed_respects_max_hops_and_breaks_ties_by_smallest_id(spark):
    path_graph_df = create_df(
        spark,
        "node long, group long",
        [(node, node + offset) for node in range(9) for offset in (0, 1)],
    )
    nearest_seeds_df = find_nearest_seeds(
        path_graph_df, create_df(spark, "node long", [(0,), (4,), (50,)]), max_hops=3
    )
    expected = [
        (0, 0, 0),
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 4),
        (4, 0, 4),
        (5, 1, 4),
        (6, 2, 4),
        (7, 3, 4),
        (50, 0, 50),
    ]
    assert collect_sorted_tuples(nearest_seeds_df) == expected


def reference_propagate_scores(events_df, iterations):
    views = collect_sorted_tuples(
        events_df.filter("behavior = 'pv'")
        .select("user_id", "ts", "seq", "item_id")
        .dropna()
    )
    transitions = defaultdict(list)
    for (user_id, ts, _, item_id), (next_user_id, next_ts, _, next_item_id) in pairwise(
        views
    ):
        if user_id == next_user_id and item_id != next_item_id and next_ts - ts <= 1800:
            transitions[item_id].append(next_item_id)
    item_ids = {view[3] for view in views}
    scores = dict.fromkeys(item_ids, 1 / max(len(item_ids), 1))
    for _ in range(iterations):
        dangling_mass = sum(
            scores[item_id] for item_id in item_ids if item_id not in transitions
        )
        contributions = Counter()
        for item_id, targets in transitions.items():
            for target in targets:
                contributions[target] += scores[item_id] / len(targets)
        scores = {
            item_id: 0.15 / len(item_ids)
            + 0.85 * (contributions[item_id] + dangling_mass / len(item_ids))
            for item_id in item_ids
        }
    return scores


@pytest.mark.parametrize(
    ("count", "broadcast_bytes"), [(400, 0), (400, 2**20), (1, 2**20), (0, 2**20)]
)
def test_item_pagerank_matches_reference_with_and_without_broadcast(
    spark, monkeypatch, count, broadcast_bytes
):
    monkeypatch.setattr(skew, "LARGEST_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(6)
    rows = [
        (
            rng.choice([1, 1, 2, 3]),
            rng.choice([0, rng.randrange(90)]),
            None,
            "pv",
            rng.randrange(300) * 600,
        )
        for _ in range(count)
    ]
    events_df = create_events_df(
        spark,
        BEHAVIOR,
        rows + [(None, 5, 1, "pv", 0), (1, None, 1, "pv", 0), (1, 999, 1, "PV", 0)],
    )
    assert dict(
        collect_sorted_tuples(compute_item_pagerank(events_df, iterations=3))
    ) == pytest.approx(reference_propagate_scores(events_df, 3), rel=1e-9)


def test_item_pagerank_matches_reference_on_stored_logs(spark, stored_logs):
    expected = reference_propagate_scores(BEHAVIOR_LOG.read(spark, stored_logs), 20)
    assert dict(
        collect_sorted_tuples(item_browse_rank(spark, stored_logs))
    ) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("small_basket", [0, 6, 64])
def test_repeated_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, small_basket
):
    rng = random.Random(7)
    sizes = [120, 90, 70, 20, 20, *(rng.randrange(1, 8) for _ in range(60))]
    baskets = [{int(150 * rng.random() ** 2) for _ in range(size)} for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    baskets_df = create_df(
        spark,
        "basket long, member long",
        [
            (basket_id, member)
            for basket_id, basket in enumerate(baskets)
            for member in basket
        ],
    )
    actual = collect_sorted_tuples(
        count_repeated_pairs(baskets_df, small_basket).selectExpr(
            "major.member AS a", "minor.member AS b", "shared"
        )
    )
    assert sorted((min(a, b), max(a, b), n) for a, b, n in actual) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )


def test_oversized_basket_avoids_quadratic_pair_explosion(spark):
    """A naive self-join of the basket containing every member would produce five billion rows."""
    members_df = spark.range(100_000)
    baskets_df = members_df.selectExpr("-1L AS basket", "id AS member").union(
        members_df.selectExpr("id DIV 2", "id")
    )
    assert count_repeated_pairs(baskets_df).count() == 50_000


def test_identical_large_baskets_generate_no_more_candidates_than_naive_self_join(
    spark,
):
    baskets_df = spark.range(4000).selectExpr(
        "id DIV 100 AS basket", "id % 100 AS member"
    )
    pairs_df = generate_candidate_pairs(baskets_df)
    assert pairs_df.count() == 198_000
    assert pairs_df.distinct().count() == 198_000
