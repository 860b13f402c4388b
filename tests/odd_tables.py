"""A small synthetic dataset with deliberately dirty tables for edge-case tests."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests import networks
from tests.support import arrow_table
from tiescope.sources.tables import SCHEMAS

HUB_ID = 7
_LABELS = [
    None,
    "",
    "-1",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "Zoë",
    "名前",
    "\U0001f600",
    "～",
    "plain",
]
_LINE_LABELS = ["-1", "b", ",x", "a,"]
_EDGE_CASE_WEIGHTS = [None, 0.0, -0.0, -3.5, math.nan, math.inf, -math.inf]
_EDGE_CASE_LINES = [
    "",
    ",,",
    "# note",
    "1",
    "1,",
    " 1,2",
    "1, 2",
    "1,2,5",
    "1,2,x,,5",
    "1,2,x,NaN",
    "1,2,x,1e999",
    "1;2",
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> Path:
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def generate_edge_case_rows(seed: int = 5) -> dict[str, list]:
    """Generate rows with nulls, duplicates, extreme IDs and skewed keys.

    One hub vertex, one community and one order each account for about a third of their table.
    """
    rng = random.Random(seed)
    vertex_ids = [-(2**63), 2**63 - 1, 2**53 + 1, *range(-20, 380)]
    candidate_ids = [*vertex_ids, *range(900, 910), None]

    def random_weight():
        return (
            rng.choice(_EDGE_CASE_WEIGHTS)
            if rng.random() < 0.15
            else rng.randrange(1, 160) / 4
        )

    def random_pairs(count):
        for _ in range(count):
            cluster = vertex_ids[(start := rng.randrange(0, 330, 10)) : start + 12]
            sample = rng.random()
            if sample < 0.34:
                yield HUB_ID, rng.choice(vertex_ids[:350])
            else:
                yield rng.choice(cluster), rng.choice(
                    cluster if sample < 0.94 else candidate_ids
                )

    def random_memberships(communities):
        return [
            (vertex, rng.choice([0, 0, 0, None, *communities]))
            for vertex in rng.choices(candidate_ids, k=500)
        ]

    def build_line_rows(file_prefix, base_lines):
        shuffled = rng.sample(
            [*base_lines, *_EDGE_CASE_LINES], len(base_lines) + len(_EDGE_CASE_LINES)
        )
        return [
            (f"{file_prefix}-{i % 3}.txt", i // 3 + 1, line)
            for i, line in enumerate(shuffled)
        ]

    events = []
    for event_id, (src, dst) in enumerate([*random_pairs(1500), (None, 3)]):
        ingest_time = datetime.datetime(2024, 12, 22) + datetime.timedelta(
            hours=rng.randrange(24 * 20)
        )
        event_time = ingest_time - datetime.timedelta(
            hours=rng.choice([0, 0, 1, -1, 24, 25, 200])
        )
        events.append(
            (
                event_id,
                src,
                dst,
                random_weight(),
                event_time if event_id % 50 else None,
                ingest_time,
            )
        )
    disconnected_arcs = [
        *networks.clique(range(500, 506)),
        *networks.path(range(510, 515)),
        (520, 521),
        (522, 522),
    ]
    return {
        "vertices": [
            (vertex, rng.choice(_LABELS))
            for vertex in [*vertex_ids, *vertex_ids[:60], *range(500, 530), None]
        ],
        "arcs": [
            (*pair, random_weight())
            for pair in [
                *random_pairs(3000),
                *disconnected_arcs,
                (None, 1),
                (None, None),
            ]
        ]
        + [(1, 2, 2.0)] * 40,
        "memberships": random_memberships([1, 2, 3, HUB_ID, -(2**63)]),
        "scheme_memberships": [
            *(
                (vertex, "fine", community)
                for vertex, community in random_memberships(range(60))
            ),
            *(
                (vertex, "Fine", community)
                for vertex, community in random_memberships([1, 2])
            ),
            *(
                (vertex, scheme, 4)
                for vertex in vertex_ids[:30]
                for scheme in ("", "één")
            ),
            (1, "unused", None),
        ],
        "arc_feed": [*events, *rng.choices(events, k=100)],
        "vertex_outcomes": [
            (vertex, rng.choice([True, False, False, False, None]))
            for vertex in candidate_ids[:-1:2]
        ],
        "pair_outcomes": [
            (i, src, dst or src, rng.choice([True, False, None]))
            for i, (src, dst) in enumerate(random_pairs(300))
        ],
        "vertex_lines": build_line_rows(
            "vertices",
            [f"{vertex},{rng.choice(_LINE_LABELS)}" for vertex in vertex_ids * 2],
        ),
        "arc_lines": build_line_rows(
            "arcs",
            [f"{src},{dst},tag,{random_weight()}" for src, dst in random_pairs(2000)]
            + ["+01,-2,,"],
        ),
        "community_lines": build_line_rows(
            "groups",
            [
                f"{vertex},{community}"
                for vertex, community in random_memberships([1, 2, 3])
            ],
        ),
        "part": [(part,) for part in range(380)],
        "lineitem": [(1, part) for part in range(40, 400)]
        + [(rng.randrange(2, 200), rng.choice([None, *range(80)])) for _ in range(700)],
    }
