"""Weekly network metrics and community tracking from a log of ``src, dst, weight, event_time`` contacts.

Each week is a separate layer of a multilayer graph, so all weeks are processed in one run.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr

from tiescope.functions.formulas import week_start
from tiescope.graph import canonicalize_pairs
from tiescope.operators.build import build_multilayer_graph
from tiescope.operators.components import resolve_pointer_roots
from tiescope.operators.louvain import LouvainSettings, louvain
from tiescope.operators.triangles import local_clustering
from tiescope.plans.lookup import SkewSafeJoiner, lookup_join
from tiescope.plans.scratch import MaterializedTable, materialize, store

_COMMUNITY_KEY = ["week_start", "community"]


def week_starts(days: Collection[datetime.date] | None) -> list[datetime.date] | None:
    """Return the sorted, distinct Mondays of the weeks containing ``days``; ``None`` means all weeks."""
    return (
        None
        if days is None
        else sorted({day - datetime.timedelta(day.weekday()) for day in days})
    )


def weekly_measures(
    events: DataFrame, weeks: Collection[datetime.date] | None = None
) -> DataFrame:
    """Return ``week_start, vertex_count, edge_count, triangles, mean_clustering, kept_edges`` per week with a contact.

    ``kept_edges`` counts the pairs that were also in contact the previous week. If ``weeks`` is given,
    only the weeks containing those dates are computed.
    """
    mondays = week_starts(weeks)
    if mondays:
        one_week = datetime.timedelta(weeks=1)
        events = events.filter(
            f"event_time >= '{mondays[0] - one_week}' AND event_time < '{mondays[-1] + one_week}'"
        )
    pairs = materialize(_weekly_contacts(events).distinct())
    selected_pairs = (
        pairs if mondays is None else pairs.filter(col("week_start").isin(mondays))
    )
    multilayer_graph = build_multilayer_graph(
        selected_pairs.selectExpr("*", "1D AS w_fwd", "1D AS w_bwd"), "week_start"
    )
    metrics = (
        local_clustering(multilayer_graph)
        .join(multilayer_graph.vertices, "id")
        .groupBy("week_start")
        .agg(
            expr("count(*) AS vertex_count"),
            expr("sum(degree) DIV 2 AS edge_count"),
            expr("sum(triangles) DIV 3 AS triangles"),
            expr("avg(clustering) AS mean_clustering"),
        )
    )
    retained_pairs = selected_pairs.join(
        pairs.withColumn("week_start", date_add("week_start", 7)),
        pairs.columns,
        "left_semi",
    )
    retained_counts = retained_pairs.groupBy("week_start").agg(
        expr("count(*) AS kept_edges")
    )
    return metrics.join(retained_counts, "week_start", "left").fillna({"kept_edges": 0})


def weekly_communities(events: DataFrame) -> DataFrame:
    """Return ``week_start, id, community``: each week's Louvain communities, labelled by their smallest id.

    Pairs are weighted by contact count. Each week is normalised to the same total weight, so that with
    the number of weeks as the resolution, a single Louvain run optimises every week's own modularity.
    """
    pairs = store(_weekly_contacts(events).groupBy("week_start", "src", "dst").count())
    totals = store(pairs.frame.groupBy("week_start").agg(expr("sum(count) AS total")))
    multilayer_graph = build_multilayer_graph(pairs.frame, "week_start")
    edges_with_totals = SkewSafeJoiner(pairs.frame.select("week_start")).join(
        multilayer_graph.edges, totals.frame, "week_start", size=totals.size
    )
    normalized_graph = multilayer_graph.with_edges(
        edges_with_totals.selectExpr(
            "src", "dst", "count / total AS w_fwd", "count / total AS w_bwd"
        )
    )
    assignments = louvain(
        normalized_graph,
        LouvainSettings(resolution=totals.rows),
        columns=("week_start", "member"),
    )
    return assignments.withColumnRenamed("member", "id")


def track_communities(assignments: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Track ``week_start, id, community`` assignments over time, returning one row per week and community.

    A community's predecessor (``parent``) and successor (``heir``) are the communities that share the most
    members with it in the previous and next week. Each must share at least ``min_share`` of its ``members``,
    and at least two. Mutually matched predecessors and successors form one lineage, identified by
    ``first_week`` and ``first_community``.

    ``origin`` is ``merged`` if secondary predecessors together contributed at least ``min_share`` of its members.
    Otherwise it is ``formed`` without a predecessor, ``split`` if the predecessor split or does not have it
    as its successor, and else ``grew``, ``shrank`` or ``continued``. ``fate`` mirrors this with ``splits``,
    ``dissolves``, ``merges`` and ``continues``, and is null in the last week.
    """
    matches = store(
        _match_predecessors_and_successors(assignments, min_share),
        last_week="string(max(week_start))",
    )
    reverse_matches = matches.frame.selectExpr(
        "stack(2, date_sub(week_start, 7), parent, with_parent, 0L, date_add(week_start, 7), heir, 0L, with_heir)"
        " AS (week_start, community, given, taken)"
    )
    secondary_flows = reverse_matches.groupBy(*_COMMUNITY_KEY).agg(
        expr("sum(given) - max(given) AS shed"),
        expr("sum(taken) - max(taken) AS absorbed"),
    )
    communities = store(
        matches.frame.join(secondary_flows, _COMMUNITY_KEY, "left").selectExpr(
            "*",
            f"shed >= {min_share} * members AS splits",
            f"absorbed >= {min_share} * members AS merged",
        )
    )
    enriched = materialize(
        _join_related_community(
            _join_related_community(communities.frame, communities, "parent", -7),
            communities,
            "heir",
            7,
        )
    )

    key_sql = "struct(week_start, community)"
    parent_key_sql = (
        "struct(date_sub(week_start, 7) AS week_start, parent AS community)"
    )
    pointers = enriched.selectExpr(
        f"{key_sql} AS id",
        f"if(parent_heir = community, {parent_key_sql}, {key_sql}) AS target",
    )
    roots = resolve_pointer_roots(pointers)
    lineages = roots.frame.select("id.*", "target.*").toDF(
        *_COMMUNITY_KEY, "first_week", "first_community"
    )
    return enriched.join(lineages, _COMMUNITY_KEY).selectExpr(
        *_COMMUNITY_KEY,
        "members",
        "first_week",
        "first_community",
        "parent",
        "heir",
        """CASE WHEN merged THEN 'merged'
                WHEN parent IS NULL THEN 'formed'
                WHEN parent_splits OR parent_heir IS DISTINCT FROM community THEN 'split'
                WHEN members > parent_members THEN 'grew'
                WHEN members < parent_members THEN 'shrank'
                ELSE 'continued' END AS origin""",
        f"""CASE WHEN string(week_start) = '{matches.metrics["last_week"]}' THEN NULL
                WHEN splits THEN 'splits'
                WHEN heir IS NULL THEN 'dissolves'
                WHEN heir_merged OR heir_parent IS DISTINCT FROM community THEN 'merges'
                ELSE 'continues' END AS fate""",
    )


def _weekly_contacts(events: DataFrame) -> DataFrame:
    weekly_events = events.filter("event_time IS NOT NULL").withColumn(
        "week_start", week_start("event_time")
    )
    return canonicalize_pairs(weekly_events, "week_start")


def _match_predecessors_and_successors(
    assignments: DataFrame, min_share: float
) -> DataFrame:
    """Return each community's ``members, parent, heir`` and the shared member counts ``with_parent, with_heir``."""
    # Each window partition holds only one row per week.
    window_sql = "OVER (PARTITION BY id ORDER BY week_start)"
    transitions = assignments.selectExpr(
        *_COMMUNITY_KEY,
        f"if(lag(week_start) {window_sql} = date_sub(week_start, 7), lag(community) {window_sql}, NULL) AS before",
        f"if(lead(week_start) {window_sql} = date_add(week_start, 7), lead(community) {window_sql}, NULL) AS after",
    )
    flows = transitions.selectExpr(
        *_COMMUNITY_KEY, "stack(2, 'parent', before, 'heir', after) AS (role, other)"
    )
    agg_exprs = ["sum(count) DIV 2 AS members"]
    select_exprs = ["members"]
    for role in ("parent", "heir"):
        agg_exprs.append(
            f"min(struct(-count AS rank, other)) FILTER (WHERE role = '{role}' AND known) AS {role}"
        )
        meets_threshold_sql = f"-{role}.rank >= greatest(2, {min_share} * members)"
        select_exprs += [
            f"if({meets_threshold_sql}, {role}.other, NULL) AS {role}",
            f"-{role}.rank AS with_{role}",
        ]
    flow_counts = (
        flows.groupBy(*flows.columns)
        .count()
        .withColumn("known", expr("other IS NOT NULL"))
    )
    return (
        flow_counts.groupBy(*_COMMUNITY_KEY)
        .agg(*map(expr, agg_exprs))
        .selectExpr(*_COMMUNITY_KEY, *select_exprs)
    )


def _join_related_community(
    df: DataFrame, communities: MaterializedTable, role: str, offset_days: int
) -> DataFrame:
    """Join the attributes of each community's predecessor or successor, ``offset_days`` away, as ``<role>_*``."""
    prefixed_cols = (
        f"{name} AS {role}_{name}"
        for name in ("members", "parent", "heir", "splits", "merged")
    )
    related = communities.frame.selectExpr(
        f"date_sub(week_start, {offset_days}) AS week_start",
        f"community AS {role}",
        *prefixed_cols,
    )
    matched = lookup_join(
        df.filter(f"{role} IS NOT NULL"),
        related,
        ["week_start", role],
        size=communities.size,
    )
    return matched.unionByName(df.filter(f"{role} IS NULL"), allowMissingColumns=True)
