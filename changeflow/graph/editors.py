"""Co-editing groups and influence ranking for human editors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.graph.components import connected_components
from changeflow.graph.influence import page_rank
from changeflow.operators.filters import (
    filter_actor,
    filter_named_users,
    filter_page_revisions,
)
from changeflow.operators.pages import with_previous_revision
from changeflow.operators.skew import skew_join_summary
from changeflow.scratch import Scratch


def editor_links(events: DataFrame) -> DataFrame:
    """Build edges from each human editor (`vertex`) to the authors of the preceding revisions.

    `weight` counts how often the editor directly followed `target`. Every editor also has a
    self-loop of weight 0. A page with n revisions adds fewer than n edges between editors but
    still connects all of them.
    """
    revisions = filter_named_users(filter_actor(filter_page_revisions(events), "human"))
    user = F.col("user")
    targets = F.array_distinct(F.array(user, F.coalesce("previous.user", user)))
    return (
        with_previous_revision(revisions, ["user"])
        .select(user.alias("vertex"), F.explode(targets).alias("target"))
        .groupBy("vertex", "target")
        .agg(F.count_if(F.col("vertex") != F.col("target")).alias("weight"))
    )


def coedit_groups(events: DataFrame) -> DataFrame:
    """Group human editors into connected components based on shared pages.

    Each group is named after its lexicographically smallest username.
    """
    scratch = Scratch(events.sparkSession, "coedit-groups")
    components = connected_components(
        editor_links(events).select("vertex", "target"), scratch
    )
    members = scratch.save(components.withColumnRenamed("vertex", "user"))
    scratch.release_all_but(members)
    groups = members.groupBy("component").agg(
        F.min("user").alias("group_name"), F.count("*").alias("group_size")
    )
    joined = skew_join_summary(
        members, scratch.save(groups), ["component"], "group_size", "user"
    )
    return joined.select("user", "group_name", "group_size")


def editor_influence_rank(events: DataFrame) -> DataFrame:
    """Rank human editors by PageRank over the graph of who edits directly after whom."""
    ranks = page_rank(
        editor_links(events), Scratch(events.sparkSession, "editor-influence")
    )
    return ranks.toDF("user", "influence", "followers")
