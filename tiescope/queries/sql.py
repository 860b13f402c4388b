"""Shared fragments of the reference SQL that defines each query's expected result.

The SQL runs on DuckDB, with each table registered as a view of the same name. It implements the metric
definitions directly, without optimizing for scale, to provide an independent check on the Spark code.
"""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Combine common table expressions (CTEs) and a final ``SELECT`` into one statement."""
    return "WITH RECURSIVE " + ",".join(parts[:-1]) + "\n" + parts[-1]


CLEAN_WEIGHT = "CASE WHEN weight IS NULL THEN 1 WHEN isfinite(weight) AND weight > 0 THEN weight ELSE 0 END::DOUBLE"

# Base CTEs for statements on the typed tables: declared(id, label) and given(src, dst, weight).
TABLE_INPUT = f"""
declared AS (SELECT id, min(label) AS label FROM vertices WHERE id IS NOT NULL GROUP BY id),
given AS (SELECT src, dst, {CLEAN_WEIGHT} AS weight FROM arcs WHERE src IS NOT NULL AND dst IS NOT NULL)"""

_VALID_ARCS = """
used AS (SELECT * FROM given WHERE src IN (SELECT id FROM declared) AND dst IN (SELECT id FROM declared))"""
_ENDS = """
ends AS (
    SELECT src AS id, dst AS nbr, w_fwd AS w_out, w_bwd AS w_in FROM edges
    UNION ALL SELECT dst, src, w_bwd, w_fwd FROM edges)"""

UNDIRECTED_GRAPH = f"{_VALID_ARCS}, edges AS (SELECT src, dst, weight AS w_fwd, weight AS w_bwd FROM used),{_ENDS}"

MERGED_GRAPH = f"""{_VALID_ARCS},
edges AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
           coalesce(max(weight) FILTER (src <= dst), 0) AS w_fwd, coalesce(max(weight) FILTER (src >= dst), 0) AS w_bwd
    FROM used GROUP BY 1, 2),{_ENDS},
ties AS (SELECT src, dst, w_fwd + w_bwd AS weight FROM edges WHERE src < dst),
links AS (SELECT id, nbr, w_out + w_in AS weight FROM ends WHERE id <> nbr),
link_counts AS (SELECT id, count(*) AS degree FROM links GROUP BY id)"""

GRAPH = f"{TABLE_INPUT},{MERGED_GRAPH}"

FEED = f"""
feed AS (
    SELECT src, dst, {CLEAN_WEIGHT} AS weight, event_time, logged_at FROM (SELECT DISTINCT * FROM arc_feed)
    WHERE src IS NOT NULL AND dst IS NOT NULL)"""

MEMBERS = """
members AS (
    SELECT id, min(community) AS community FROM memberships JOIN declared USING (id)
    WHERE community IS NOT NULL GROUP BY id)"""

WEIGHT_METRICS = """
senders AS (SELECT id, count(*) AS degree, sum(w_out) AS strength FROM ends GROUP BY id),
spread AS (
    SELECT id, degree, strength,
           sum(CASE WHEN w_out > 0 THEN -w_out / strength * log10(w_out / strength) ELSE 0 END) AS entropy,
           CASE WHEN degree = 1 THEN 1 ELSE entropy / log10(degree) END AS diversity
    FROM ends JOIN senders USING (id) GROUP BY id, degree, strength),
scored AS (
    SELECT src, dst, w_fwd, w_bwd,
           CASE WHEN a.strength > 0 THEN w_fwd / a.strength ELSE 0 END AS p_fwd,
           CASE WHEN b.strength > 0 THEN w_bwd / b.strength ELSE 0 END AS p_bwd,
           pow(1 - p_fwd, a.degree - 1) AS alpha_fwd, pow(1 - p_bwd, b.degree - 1) AS alpha_bwd,
           least(alpha_fwd, alpha_bwd) AS alpha
    FROM edges JOIN senders a ON a.id = src JOIN senders b ON b.id = dst)"""


def triangles_cte(edge_table: str, name: str) -> str:
    """Build the triangle CTEs ``name(a, b, c)`` and ``name_counts(id, triangles)`` from ``edge_table(src < dst)``."""
    return f"""
{name} AS (
    SELECT ab.src AS a, ab.dst AS b, ac.dst AS c
    FROM {edge_table} ab JOIN {edge_table} ac ON ab.src = ac.src JOIN {edge_table} bc ON bc.src = ab.dst AND bc.dst = ac.dst),
{name}_counts AS (SELECT id, count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS id FROM {name}) GROUP BY id)"""


COHESION = f"""{triangles_cte("ties", "trios")},
cohesion AS (
    SELECT id, degree, coalesce(t.triangles, 0) AS triangles,
           CASE WHEN degree = 1 THEN 1 ELSE 2 * coalesce(t.triangles, 0) / (degree * (degree - 1)) END AS clustering
    FROM link_counts LEFT JOIN trios_counts t USING (id)),
structure AS (
    SELECT own.*, bool_and(own.triangles >= other.triangles) AS is_leader, avg(other.degree) AS neighbor_degree
    FROM links JOIN cohesion own USING (id) JOIN cohesion other ON other.id = nbr GROUP BY ALL),
side_counts AS (
    SELECT src, dst, count(*) AS shared
    FROM (SELECT unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst FROM trios) GROUP BY ALL),
embedded AS (
    SELECT src, dst, weight, coalesce(shared, 0) AS common,
           common / nullif(a.degree + b.degree - 2 - common, 0) AS overlap
    FROM ties LEFT JOIN side_counts USING (src, dst)
    JOIN link_counts a ON a.id = src JOIN link_counts b ON b.id = dst)"""


def cores_cte(adjacency_table: str, name: str) -> str:
    """Build the CTE ``name(id, core)`` from ``adjacency_table(id, nbr)``, which lists each edge in both directions."""
    return f"""
{name}_steps(id, core, changed) AS (
    SELECT id, count(*), true FROM {adjacency_table} GROUP BY id
    UNION ALL
    SELECT id, max(least(seen, position)), max(least(seen, position)) < max(own)
    FROM (
        SELECT l.id, a.core AS own, b.core AS seen,
               row_number() OVER (PARTITION BY l.id ORDER BY b.core DESC) AS position
        FROM {adjacency_table} l JOIN {name}_steps a ON a.id = l.id JOIN {name}_steps b ON b.id = l.nbr
        WHERE EXISTS (SELECT 1 FROM {name}_steps WHERE changed))
    GROUP BY id),
{name} AS (SELECT id, min(core) AS core FROM {name}_steps GROUP BY id)"""


CORES = cores_cte("links", "cores")


def components_cte(edge_table: str, name: str) -> str:
    """Build the connected components CTE ``name(id, component, component_size)`` from ``edge_table(src, dst)``."""
    return f"""
{name}_links AS (SELECT src AS id, dst AS nbr FROM {edge_table} UNION ALL SELECT dst, src FROM {edge_table}),
{name}_steps(id, component, changed) AS (
    SELECT DISTINCT id, id, true FROM {name}_links
    UNION ALL
    SELECT l.id, least(min(a.component), min(b.component)), min(b.component) < min(a.component)
    FROM {name}_links l JOIN {name}_steps a ON a.id = l.id JOIN {name}_steps b ON b.id = l.nbr
    WHERE EXISTS (SELECT 1 FROM {name}_steps WHERE changed)
    GROUP BY l.id),
{name} AS (
    SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size
    FROM (SELECT id, min(component) AS component FROM {name}_steps GROUP BY id))"""


def modularity_query(membership_table: str, weighted: bool) -> str:
    """Build a ``SELECT`` for the modularity of ``membership_table(id, community)`` over the graph's ``ends`` CTE."""
    out_weight, in_weight = (
        ("w_out", "w_in") if weighted else ("(w_out > 0)::DOUBLE", "(w_in > 0)::DOUBLE")
    )
    return f"""
SELECT sum(inside / m - sent * received / (m * m)) AS modularity
FROM (
    SELECT sum(CASE WHEN e.id = nbr OR a.community = b.community THEN {out_weight} ELSE 0 END) AS inside,
           sum({out_weight}) AS sent, sum({in_weight}) AS received, (SELECT nullif(sum({out_weight}), 0) FROM ends) AS m
    FROM ends e LEFT JOIN {membership_table} a ON a.id = e.id LEFT JOIN {membership_table} b ON b.id = nbr
    GROUP BY a.community, CASE WHEN a.community IS NULL THEN e.id END)"""


def labelled_edges_query(edge_table: str) -> str:
    """Build a ``SELECT`` that adds both endpoint labels to ``edge_table``, using ``-1`` for undeclared vertices."""
    return f"""
SELECT e.*, CASE WHEN a.id IS NULL THEN '-1' ELSE a.label END AS src_label,
       CASE WHEN b.id IS NULL THEN '-1' ELSE b.label END AS dst_label
FROM {edge_table} e LEFT JOIN declared a ON a.id = src LEFT JOIN declared b ON b.id = dst"""


def checked_lines(kind: str) -> str:
    """Build the CTE ``checked_<kind>`` with each line's fields, parsed values and validation error, if any."""
    int_template = "CASE WHEN regexp_full_match(fields[{0}], '[+-]?[0-9]+') THEN TRY_CAST(fields[{0}] AS BIGINT) END"
    return rf"""
checked_{kind} AS (
    SELECT '{kind}' AS kind, file_name, line_no, line, string_split(rtrim(line, ','), ',') AS fields,
           {int_template.format(1)} AS first_id, {int_template.format(2)} AS second_id,
           CASE WHEN len(fields) = 2 THEN 1
                WHEN regexp_full_match(fields[4], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(fields[4] AS DOUBLE) END AS weight,
           CASE WHEN len(fields) < 2 OR (kind = 'arc' AND len(fields) = 3) THEN 'field_count'
                WHEN first_id IS NULL OR (kind <> 'vertex' AND second_id IS NULL) THEN 'bad_integer'
                WHEN kind = 'arc' AND NOT coalesce(isfinite(weight), false) THEN 'bad_weight' END AS reason
    FROM {kind}_lines)"""


def file_input_cte(weight_expr: str = "weight") -> str:
    """Build the CTEs ``declared(id, label)`` and ``given(src, dst, weight)`` from the raw line tables."""
    return f"""{checked_lines("vertex")},{checked_lines("arc")},
declared AS (SELECT first_id AS id, min(fields[2]) AS label FROM checked_vertex WHERE reason IS NULL GROUP BY 1),
given AS (SELECT first_id AS src, second_id AS dst, {weight_expr} AS weight FROM checked_arc WHERE reason IS NULL)"""
