"""Queries for community detection and for scoring and profiling existing communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiescope.operators import communities, louvain, modularity, schemes, timeline
from tiescope.plans.scratch import new_output_path, scratch_scope
from tiescope.queries import sql
from tiescope.sources.sinks import write_graph, write_table
from tiescope.sources.tables import TableReader


def unweighted_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directed modularity of the input communities, treating every positive weight as 1."""
    tables = TableReader(spark, data_dir)
    return modularity.modularity(tables.weighted_graph(), tables["memberships"])


UNWEIGHTED_MODULARITY_SQL = sql.build_statement(
    sql.GRAPH, sql.MEMBERS, sql.modularity_query("members", weighted=False)
)


def weighted_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted directed modularity of the input communities."""
    tables = TableReader(spark, data_dir)
    return modularity.modularity(
        tables.weighted_graph(), tables["memberships"], weighted=True
    )


WEIGHTED_MODULARITY_SQL = sql.build_statement(
    sql.GRAPH, sql.MEMBERS, sql.modularity_query("members", weighted=True)
)

_ENDS_WITH_COMMUNITIES = """
placed AS (
    SELECT e.*, a.community, b.community AS reached
    FROM ends e LEFT JOIN members a ON a.id = e.id LEFT JOIN members b ON b.id = nbr),
total AS (SELECT nullif(sum(w_out), 0) AS m FROM ends)"""


def community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's contribution to weighted modularity."""
    tables = TableReader(spark, data_dir)
    return modularity.community_stats(
        tables.weighted_graph(), tables["memberships"], weighted=True
    )


COMMUNITY_STATS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.MEMBERS,
    _ENDS_WITH_COMMUNITIES,
    """SELECT community, count(DISTINCT id) AS members,
           coalesce(sum(w_out) FILTER (community = reached), 0) AS internal,
           coalesce(sum(w_out), 0) AS out_volume, coalesce(sum(w_in), 0) AS in_volume,
           internal / (FROM total) - out_volume * in_volume / pow((FROM total), 2) AS contribution
    FROM members LEFT JOIN placed USING (id, community) GROUP BY community""",
)


def best_community_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's move to a neighboring community with the largest positive modularity gain, if any."""
    tables = TableReader(spark, data_dir)
    return modularity.best_moves(tables.weighted_graph(), tables["memberships"])


BEST_MOVES_SQL = sql.build_statement(
    sql.GRAPH,
    sql.MEMBERS,
    _ENDS_WITH_COMMUNITIES,
    """ volumes AS (SELECT community, sum(w_out) AS o, sum(w_in) AS n FROM placed GROUP BY community),
    own AS (
        SELECT id, community, sum(w_out) AS o, sum(w_in) AS n, (FROM total) AS m,
               coalesce(sum(w_out + w_in) FILTER (id <> nbr AND community = reached), 0) AS home
        FROM placed GROUP BY id, community),
    pulls AS (
        SELECT id, reached AS target, sum(w_out + w_in) AS pull FROM placed WHERE community <> reached GROUP BY ALL),
    moves AS (
        SELECT id, v.community, target,
               (m * (pull - home) + (a.o * a.n - (a.o - v.o) * (a.n - v.n)) + (b.o * b.n - (b.o + v.o) * (b.n + v.n)))
               / (m * m) AS gain
        FROM pulls JOIN own v USING (id) JOIN volumes a USING (community) JOIN volumes b ON b.community = target)""",
    "SELECT * FROM moves WHERE gain > 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY gain DESC, target) = 1",
)


@scratch_scope()
def community_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Contract each input community to a single vertex, write the resulting graph, and return its edges."""
    tables = TableReader(spark, data_dir)
    contracted = communities.contract_communities(
        tables.weighted_graph(), tables["memberships"]
    )
    edges = write_graph(
        contracted, output or new_output_path(spark, "community-graph")
    ).edges
    return edges.withColumnsRenamed({"src": "src_community", "dst": "dst_community"})


COMMUNITY_FLOWS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.MEMBERS,
    _ENDS_WITH_COMMUNITIES,
    """SELECT community AS src_community, reached AS dst_community,
           sum(w_out) / seen AS w_fwd, sum(w_in) / seen AS w_bwd, count(*) // seen AS edge_count
    FROM (SELECT *, CASE WHEN community = reached THEN 2 ELSE 1 END AS seen FROM placed WHERE community <= reached)
    GROUP BY community, reached, seen""",
)


def community_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diversity of each vertex's outgoing weight across communities, and its intra-community share."""
    tables = TableReader(spark, data_dir)
    return communities.community_diversity(
        tables.weighted_graph(), tables["memberships"]
    )


COMMUNITY_DIVERSITY_SQL = sql.build_statement(
    sql.GRAPH,
    sql.MEMBERS,
    _ENDS_WITH_COMMUNITIES,
    """ shares AS (
        SELECT id, community, reached, sum(w_out) / sum(sum(w_out)) OVER (PARTITION BY id) AS p
        FROM placed WHERE w_out > 0 AND id <> nbr AND reached IS NOT NULL GROUP BY id, community, reached)""",
    """SELECT id, count(*) AS communities,
           CASE WHEN count(*) = 1 THEN 1 ELSE sum(-p * log10(p)) / log10(count(*)) END AS diversity,
           CASE WHEN community IS NOT NULL THEN coalesce(sum(p) FILTER (reached = community), 0) END AS home_share
    FROM shares GROUP BY id, community""",
)


def community_top_leaders(
    spark: SparkSession, data_dir: str, per_community: int = 3
) -> DataFrame:
    """Return each community's top social leaders by triangle count, e.g. for campaign targeting."""
    tables = TableReader(spark, data_dir)
    return communities.top_leaders(
        tables.unweighted_graph(), tables["memberships"], per_community
    )


TOP_LEADERS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.MEMBERS,
    sql.COHESION,
    """SELECT community, row_number() OVER (PARTITION BY community ORDER BY triangles DESC, id) AS place,
           id, triangles, degree
    FROM structure JOIN members USING (id) WHERE is_leader QUALIFY place <= 3""",
)


def community_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core numbers within each community's induced subgraph and flag its innermost core."""
    tables = TableReader(spark, data_dir)
    return communities.community_core_numbers(
        tables.unweighted_graph(), tables["memberships"]
    )


COMMUNITY_CORES_SQL = sql.build_statement(
    sql.GRAPH,
    sql.MEMBERS,
    _ENDS_WITH_COMMUNITIES,
    " inner_links AS (SELECT id, nbr FROM placed WHERE id <> nbr AND community = reached)",
    sql.cores_cte("inner_links", "cores"),
    """SELECT id, community, coalesce(c.core, 0) AS core,
           coalesce(c.core = max(c.core) OVER (PARTITION BY community), false) AS is_innermost
    FROM members LEFT JOIN cores c USING (id)""",
)


def bridge_brokers(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top vertices by number of inter-community local bridges (edges with no common neighbor)."""
    tables = TableReader(spark, data_dir)
    return communities.bridge_brokers(
        tables.unweighted_graph(), tables["memberships"], count
    )


BRIDGE_BROKERS_SQL = sql.build_statement(
    sql.GRAPH,
    sql.MEMBERS,
    sql.COHESION,
    _ENDS_WITH_COMMUNITIES,
    """SELECT row_number() OVER (ORDER BY count(*) DESC, id) AS place, id, count(*) AS bridges,
           count(DISTINCT reached) AS communities_reached
    FROM placed JOIN embedded ON src = least(id, nbr) AND dst = greatest(id, nbr)
    WHERE common = 0 AND community <> reached GROUP BY id QUALIFY place <= 100""",
)

_SCHEMES = """
grouped AS (
    SELECT scheme, id, min(community) AS community FROM scheme_memberships
    WHERE id IS NOT NULL AND community IS NOT NULL GROUP BY scheme, id)"""


def compare_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare community assignment schemes by their weighted and unweighted modularity."""
    tables = TableReader(spark, data_dir)
    return schemes.compare_schemes(
        tables.weighted_graph(), tables["scheme_memberships"]
    )


_SCHEME_MEMBERS = "(SELECT * FROM grouped WHERE scheme = s.scheme)"
SCHEME_MODULARITY_SQL = sql.build_statement(
    sql.GRAPH,
    _SCHEMES,
    f"""SELECT scheme, (SELECT count(*) FROM {_SCHEME_MEMBERS} JOIN declared USING (id)) AS assigned,
           ({sql.modularity_query(_SCHEME_MEMBERS, weighted=False)}) AS modularity,
           ({sql.modularity_query(_SCHEME_MEMBERS, weighted=True)}) AS weighted_modularity
    FROM (SELECT DISTINCT scheme FROM scheme_memberships) s""",
)


def scheme_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized mutual information between each pair of community assignment schemes."""
    return schemes.scheme_agreement(TableReader(spark, data_dir)["scheme_memberships"])


SCHEME_AGREEMENT_SQL = sql.build_statement(
    _SCHEMES,
    """SELECT a.scheme AS scheme_a, b.scheme AS scheme_b, count(*) AS shared,
           coalesce(2 - 2 * entropy(a.community || '/' || b.community)
                        / nullif(entropy(a.community) + entropy(b.community), 0), 1) AS agreement
    FROM grouped a JOIN grouped b ON a.id = b.id AND a.scheme < b.scheme GROUP BY 1, 2""",
)


@scratch_scope()
def louvain_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect and write Louvain communities. Rerunning with the same ``output`` resumes an interrupted run."""
    output = output or new_output_path(spark, "louvain")
    assignments = louvain.louvain(
        TableReader(spark, data_dir).weighted_graph(), resume_in=output
    )
    return write_table(assignments, output, "communities")


def louvain_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every level of the Louvain community hierarchy, from finest to coarsest."""
    return louvain.louvain_hierarchy(TableReader(spark, data_dir).weighted_graph())


@scratch_scope()
def track_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write weekly community assignments and track how communities form, grow, merge, split and dissolve."""
    output = output or new_output_path(spark, "tracking")
    events = (
        TableReader(spark, data_dir)["arc_feed"]
        .select("event_id", "src", "dst", "event_time")
        .distinct()
    )
    assignments = write_table(
        timeline.weekly_communities(events), output, "weekly_communities"
    )
    return write_table(
        timeline.track_communities(assignments), output, "community_history"
    )
