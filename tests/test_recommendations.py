"""Recommendations against SQL, and related posts against all pairs."""

import random
from collections import defaultdict

import pytest

from feedpulse.operators import related
from feedpulse.plans import recommendations as R
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recommendations_match_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(R.post_recommendations(spark, tables_dir), R.POST_RECOMMENDATIONS_SQL, tables_dir)


def _related(likes, k):
    users = defaultdict(set)
    for user, post in likes:
        users[post].add(user)
    found = set()
    for p, mine in users.items():
        scored = [(-len(mine & other) / len(mine | other), q) for q, other in users.items() if q != p and len(mine & other) >= 2]
        found |= {(p, q, -s) for s, q in sorted(scored)[:k]}
    return found


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("many", [3, 12, 1000])
def test_users_with_very_many_likes_change_nothing(spark, seed, many):
    draw = random.Random(seed)
    likes = {(u, draw.randrange(60)) for u in range(25) for _ in range(draw.choice([1, 2, 4, 6]))}
    likes |= {(100 + u, p) for u in range(4) for p in range(60) if draw.random() < 0.8}
    table = spark.createDataFrame(sorted(likes), "user_id long, post_id long")
    rows = related.related_posts(table, k=3, many=many).collect()
    assert {tuple(r) for r in rows} == _related(likes, 3)
    assert len(rows) == len({(r.post_id, r.related_id) for r in rows})


def test_reason_and_seen_posts(spark):
    likes = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "user_id long, post_id long")
    alike = spark.createDataFrame([(10, 20, 0.5), (11, 20, 0.5), (10, 21, 0.5), (11, 22, 0.9)], "post_id long, related_id long, likeness double")
    seen = likes.union(spark.createDataFrame([(1, 21), (1, 21)], likes.schema))
    found = related.recommend(likes, alike, seen, k=2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 22, 0.9, 11), (1, 2, 20, 0.5, 10), (2, 1, 20, 0.5, 10), (2, 2, 21, 0.5, 10)]


def test_no_likes(spark):
    nothing = spark.createDataFrame([], "user_id long, post_id long")
    assert related.recommend(nothing, related.related_posts(nothing), nothing).count() == 0
