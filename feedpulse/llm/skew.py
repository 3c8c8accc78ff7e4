"""Joins of groups to their members that keep no large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(members: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner", parts: int = 1000) -> DataFrame:
    """Join ``groups``, one row for each ``key``, to the members that share the key.

    Groups of more than 1/``parts`` of all members are broadcast: fewer than
    ``parts`` can be that large. The others are shuffled with their members.
    ``size`` is the column of ``groups`` with the number of members. ``how`` is
    ``inner`` or ``left``. Both inputs are read twice, so they should be stored.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    large = F.broadcast(groups.where(F.col(size) > total / parts))
    small = groups.where(F.col(size) <= total / parts)
    others = members.join(large.select(key), key, "left_anti")
    return members.join(large, key).unionByName(others.join(small, key, how))
