"""Posts liked by the same people, and what to recommend because of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.tasks import deal_out
from feedpulse.sinks.storage import materialize


def _common_lists(likes: DataFrame) -> DataFrame:
    """A row for every two posts ``a < b`` of one user; few enough, as no user here has very many likes."""
    own = likes.groupBy("user_id").agg(F.sort_array(F.collect_list("post_id")).alias("posts"))
    first = own.select("posts", F.posexplode("posts").alias("place", "a"))
    return first.select("a", F.explode(F.slice("posts", F.col("place") + 2, F.size("posts"))).alias("b"), F.lit(1).alias("together"))


def _through_collectors(posts: DataFrame, k: int, min_together: int) -> DataFrame:
    """The pairs that only collectors link and that can still be among the ``k`` best of a post.

    To a post, all posts that share the same number of collectors with it, and
    nobody else, differ only in their number of likers. The fewest likers win,
    so ``k + 1`` posts stand for all others (one may be the post itself).
    """
    linked = posts.where(F.size("collectors") >= min_together)
    fewest = Window.partitionBy("collectors").orderBy("likers", "post_id")
    groups = (
        linked.withColumn("place", F.row_number().over(fewest))
        .where(F.col("place") <= k + 1)
        .groupBy("collectors")
        .agg(F.collect_list(F.struct("likers", "post_id")).alias("offered"))
    )
    by_user = groups.withColumn("user_id", F.explode("collectors"))
    near = (
        by_user.select("user_id", "collectors")
        .join(by_user.select("user_id", F.col("collectors").alias("others")), "user_id")
        .groupBy("collectors", "others")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= min_together)
        .join(groups.select(F.col("collectors").alias("others"), "offered"), "others")
        .select("collectors", "shared", F.inline("offered"))
    )
    fewest = Window.partitionBy("collectors", "shared").orderBy("likers", "post_id")
    near = near.withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1)
    pairs = linked.select("collectors", F.col("post_id").alias("x")).join(near.select("collectors", F.col("post_id").alias("y")), "collectors")
    return pairs.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.lit(0).alias("together"))


def related_posts(likes: DataFrame, k: int = 20, min_together: int = 2, many: int = 2000) -> DataFrame:
    """The ``k`` posts most like each post: ``post_id, related_id, likeness``.

    ``likes`` holds every ``(user_id, post_id)`` once and is read several times. The likeness of two posts is
    the share of users who like both among those who like either, for posts that
    ``min_together`` users like together; ties go to the lower id.

    Users with more than ``many`` likes ("collectors") would make a pair of every
    two of their posts. They are few, so each post carries the list of its
    collectors instead. That changes the work, not the result.
    """
    collectors = materialize(likes.groupBy("user_id").count().where(F.col("count") > many).select("user_id", F.lit(True).alias("collects")))
    marked = likes.join(collectors, "user_id", "left")
    posts = materialize(
        marked.groupBy("post_id").agg(
            F.count("*").alias("likers"), F.sort_array(F.collect_list(F.when(F.col("collects"), F.col("user_id")))).alias("collectors")
        )
    )
    pairs = _common_lists(marked.where("collects is null"))
    if collectors.isEmpty():
        pairs = pairs.groupBy("a", "b").agg(F.sum("together").alias("together")).where(F.col("together") >= min_together)
    else:
        pairs = pairs.unionByName(_through_collectors(posts, k, min_together)).groupBy("a", "b").agg(F.sum("together").alias("together"))

    def side(name: str) -> DataFrame:
        return posts.select(F.col("post_id").alias(name), F.col("likers").alias(f"likers_{name}"), F.col("collectors").alias(f"collectors_{name}"))

    both = F.col("together") + F.size(F.array_intersect("collectors_a", "collectors_b"))
    likeness = both / (F.col("likers_a") + F.col("likers_b") - both)
    known = pairs.join(side("a"), "a").join(side("b"), "b").where(both >= min_together).select("a", "b", likeness.alias("likeness"))
    ways = [F.struct(F.col(x).alias("post_id"), F.col(y).alias("related_id")) for x, y in ("ab", "ba")]
    directed = known.select(F.inline(F.array(*ways)), "likeness")
    best = Window.partitionBy("post_id").orderBy(F.desc("likeness"), "related_id")
    return directed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def recommend(likes: DataFrame, related: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best unseen posts: ``user_id, position, post_id, score, because_post_id``.

    Posts related to a liked one are offered with their likeness as ``score``, and
    the liked post that gives the highest one as the reason. ``seen`` holds the
    ``(user_id, post_id)`` that are never offered; repeats don't matter.
    """
    lists = related.groupBy("post_id").agg(F.collect_list(F.struct("related_id", "likeness")).alias("offered"))
    offered = likes.join(lists, "post_id").select(
        "user_id", F.col("post_id").alias("because"), F.col("offered.related_id").alias("posts"), F.col("offered.likeness").alias("scores")
    )
    shown = seen.select("user_id", F.array("post_id").alias("posts"))
    # All that concerns a user goes to one task at once, a list for each like, and is never dealt out again.
    of_user = deal_out(offered.unionByName(shown, allowMissingColumns=True), "user_id")
    reason = F.when(F.col("because").isNotNull(), F.struct("score", (-F.col("because")).alias("because")))
    offers = (
        of_user.select("user_id", "because", F.posexplode("posts").alias("at", "post_id"), "scores")
        .select("user_id", "post_id", "because", F.get("scores", "at").alias("score"))
        .groupBy("user_id", "post_id")
        .agg(F.max(reason).alias("reason"), F.bool_or(F.col("because").isNull()).alias("shown"))
        .where("not shown")
        .select("user_id", "post_id", "reason.score", (-F.col("reason.because")).alias("because_post_id"))
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "post_id")
    return offers.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "user_id", "position", "post_id", "score", "because_post_id"
    )
