"""Survey scores of agents, compared as if all had served the same clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.plans.kpis import real_chat_facts
from supportlens.plans.surveys import latest_scores
from supportlens.sources.store import stored
from supportlens.sources.tables import Sources

#: The fit ends when no agent's mean error is larger, in points.
LARGEST_ERROR = 1e-10


def agent_groups(links: DataFrame) -> DataFrame:
    """(agent_id, group_id): the smallest agent that shared clients lead to, for the agents in ``links``.

    Agents take the smallest id known at any of their clients, then the one known to that agent,
    which shortens long chains quickly.
    """
    groups = stored(links.select("agent_id", F.col("agent_id").alias("group_id")).distinct())
    while True:
        at_client = links.join(groups, "agent_id").groupBy("client_id").agg(F.min("group_id").alias("group_id"))
        near = stored(links.join(at_client, "client_id").groupBy("agent_id").agg(F.min("group_id").alias("near")))
        further = near.select(F.col("agent_id").alias("near"), F.col("near").alias("group_id"))
        before, groups = groups, stored(near.join(further, "near").select("agent_id", "group_id"))
        if groups.join(before, ["agent_id", "group_id"], "left_anti").isEmpty():
            return groups


def _fitted(cells: DataFrame) -> DataFrame:
    """(agent_id, effect) of the least-squares fit, up to a constant for each group of agents.

    With the best client effects for given agent effects put in, equations for the agents alone
    remain.  Conjugate gradients solve them: each step spreads a direction from agents to
    clients and back with two joins, and only five sums reach the driver.
    """
    clients = cells.groupBy("client_id").agg(F.sum("n").alias("client_n"), F.sum("total").alias("client_total"))
    share = F.col("n") / F.col("client_n")
    links = stored(cells.join(clients, "client_id").select("agent_id", "client_id", "n", share.alias("share"), (F.col("total") - share * F.col("client_total")).alias("gap")))
    state = links.groupBy("agent_id").agg(F.sum("n").cast("double").alias("weight"), F.sum("gap").alias("rest"))
    state = stored(state.select("*", F.lit(0.0).alias("effect"), (F.col("rest") / F.col("weight")).alias("direction")))
    while True:
        at_client = links.join(state, "agent_id").groupBy("client_id").agg(F.sum(F.col("share") * F.col("direction")).alias("mean"))
        back = links.join(at_client, "client_id").groupBy("agent_id").agg(F.sum(F.col("n") * F.col("mean")).alias("back"))
        state = stored(state.join(back, "agent_id").withColumn("image", F.col("weight") * F.col("direction") - F.col("back")).drop("back"))
        worst, rest, bend, mixed, image = state.agg(
            F.max(F.abs(F.col("rest") / F.col("weight"))),
            F.sum(F.col("rest") * F.col("rest") / F.col("weight")),
            F.sum(F.col("direction") * F.col("image")),
            F.sum(F.col("rest") * F.col("image") / F.col("weight")),
            F.sum(F.col("image") * F.col("image") / F.col("weight")),
        ).first()
        if worst is None or worst <= LARGEST_ERROR or bend <= 0:
            return state.select("agent_id", "effect")
        step = rest / bend
        turn = max(0.0, rest - 2 * step * mixed + step * step * image) / rest
        left = F.col("rest") - step * F.col("image")
        state = state.select(
            "agent_id",
            "weight",
            left.alias("rest"),
            (F.col("effect") + step * F.col("direction")).alias("effect"),
            (left / F.col("weight") + turn * F.col("direction")).alias("direction"),
        )


def agent_score_comparison(sources: Sources) -> DataFrame:
    """Per agent: scored chats, mean score, and by how many points the agent is above or below
    others once clients who score everyone low or high are allowed for.

    A chat's score is fitted as its agent's effect plus its client's.  Agents can be compared
    only if shared clients link them, directly or through others; such a group has one
    ``group_id`` and a mean effect of 0 over its chats.  An agent alone in a group has no effect.
    """
    facts = real_chat_facts(sources, with_parts=False).filter("agent_assignee_id is not null")
    scored = facts.join(latest_scores(sources.survey_answers), "conversation_id")
    cells = stored(
        scored.groupBy(F.col("agent_assignee_id").alias("agent_id"), "client_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    )
    groups = agent_groups(cells)
    linked = groups.join(groups.groupBy("group_id").count().filter("count > 1"), "group_id", "left_semi")
    effects = _fitted(cells.join(linked, "agent_id", "left_semi"))

    agents = cells.groupBy("agent_id").agg(F.sum("n").alias("chat_count"), (F.sum("total") / F.sum("n")).alias("avg_score"))
    agents = agents.join(groups, "agent_id").join(effects, "agent_id", "left")
    means = agents.groupBy("group_id").agg((F.sum(F.col("effect") * F.col("chat_count")) / F.sum("chat_count")).alias("mean"))
    return agents.join(means, "group_id").select("agent_id", "group_id", "chat_count", "avg_score", (F.col("effect") - F.col("mean")).alias("effect"))
