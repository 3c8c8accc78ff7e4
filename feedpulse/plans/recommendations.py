"""Posts to show each user, chosen by what people with the same likes like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions import core as C
from feedpulse.operators import related
from feedpulse.sinks.storage import materialize
from feedpulse.sources import tables


def post_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, neighbours: int = 20) -> DataFrame:
    """Each user's ``k`` best posts not yet in their feed, with the liked post that speaks for each.

    Candidates are the ``neighbours`` posts most like each post that the user
    likes. Users whose likes lead to no unseen post have no rows.
    """
    seen = tables.feed_actions(spark, tables_dir).where("user_id is not null and post_id is not null")
    likes = materialize(seen.where(C.is_like()).select("user_id", "post_id").distinct())
    return related.recommend(likes, related.related_posts(likes, neighbours), seen, k)


POST_RECOMMENDATIONS_SQL = """
WITH likes AS (
  SELECT DISTINCT user_id, post_id FROM feed_actions WHERE action = 'like' AND post_id IS NOT NULL
), sizes AS (
  SELECT post_id, count(*) AS likers FROM likes GROUP BY 1
), pairs AS (
  SELECT x.post_id, y.post_id AS related_id, count(*) AS together
  FROM likes x JOIN likes y ON x.user_id = y.user_id AND x.post_id != y.post_id
  GROUP BY ALL HAVING count(*) >= 2
), related AS (
  SELECT p.post_id, related_id, together / CAST(s.likers + r.likers - together AS DOUBLE) AS likeness
  FROM pairs p JOIN sizes s ON s.post_id = p.post_id JOIN sizes r ON r.post_id = related_id
  QUALIFY row_number() OVER (PARTITION BY p.post_id ORDER BY likeness DESC, related_id) <= 20
), offers AS (
  SELECT l.user_id, r.related_id AS post_id, r.likeness AS score, l.post_id AS because_post_id
  FROM likes l JOIN related r USING (post_id)
  WHERE NOT EXISTS (SELECT 1 FROM feed_actions f WHERE f.user_id = l.user_id AND f.post_id = r.related_id)
  QUALIFY row_number() OVER (PARTITION BY l.user_id, r.related_id ORDER BY r.likeness DESC, l.post_id) = 1
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, post_id) AS INTEGER) AS position,
       post_id, score, because_post_id
FROM offers QUALIFY position <= 10
"""
