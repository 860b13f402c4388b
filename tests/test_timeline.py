from __future__ import annotations

import datetime

from tests import networks
from tests.odd_tables import write_tables
from tests.support import collect_by_key, frame
from tiescope.cli import main
from tiescope.operators.timeline import track_communities
from tiescope.queries import communities, reports

WEEKS = [
    datetime.date(2024, 12, 23) + datetime.timedelta(weeks=offset)
    for offset in range(3)
]


def build_weekly_events(edges_by_week) -> list[tuple]:
    events = []
    for week, edges in zip(WEEKS, edges_by_week):
        for src, dst in edges:
            event_time = datetime.datetime.combine(
                week, datetime.time(23, 59)
            ) + datetime.timedelta(len(events) % 7)
            events.append((len(events), src, dst, 1.0, event_time, event_time))
    return events


def test_track_communities_classifies_every_transition_type(spark):
    week1 = [
        range(0, 6),
        range(10, 14),
        range(20, 25),
        range(30, 39),
        range(40, 44),
        range(60, 66),
    ]
    week2 = [
        range(0, 8),
        [*range(10, 14), *range(20, 25)],
        range(30, 34),
        range(34, 39),
        range(50, 54),
        range(60, 66),
    ]
    week3 = [range(2, 8)]
    groups = [
        (week, group)
        for week, week_groups in zip(WEEKS, (week1, week2, week3))
        for group in week_groups
    ]
    rows = [(week, member, group[0]) for week, group in groups for member in group]
    history_df = track_communities(
        frame(spark, rows, "week_start DATE, id BIGINT, community BIGINT")
    )
    actual = collect_by_key(
        history_df.select(
            "week_start", "community", "origin", "fate", "first_week", "first_community"
        ),
        2,
    )
    assert actual == {
        (WEEKS[0], 0): ("formed", "continues", WEEKS[0], 0),
        (WEEKS[0], 10): ("formed", "merges", WEEKS[0], 10),
        (WEEKS[0], 20): ("formed", "merges", WEEKS[0], 20),
        (WEEKS[0], 30): ("formed", "splits", WEEKS[0], 30),
        (WEEKS[0], 40): ("formed", "dissolves", WEEKS[0], 40),
        (WEEKS[0], 60): ("formed", "continues", WEEKS[0], 60),
        (WEEKS[1], 0): ("grew", "continues", WEEKS[0], 0),
        (WEEKS[1], 10): ("merged", "dissolves", WEEKS[0], 20),
        (WEEKS[1], 30): ("split", "dissolves", WEEKS[1], 30),
        (WEEKS[1], 34): ("split", "dissolves", WEEKS[0], 30),
        (WEEKS[1], 50): ("formed", "dissolves", WEEKS[1], 50),
        (WEEKS[1], 60): ("continued", "dissolves", WEEKS[0], 60),
        (WEEKS[2], 2): ("shrank", None, WEEKS[0], 0),
    }


def test_communities_are_detected_per_week(spark, tmp_path):
    separate_cliques = [
        *networks.clique(range(0, 4)),
        *networks.clique(range(4, 7)),
        *networks.clique(range(10, 17)),
    ]
    merged_cliques = [*networks.clique(range(0, 7)), *networks.clique(range(10, 17))]
    events = build_weekly_events([separate_cliques, merged_cliques])
    dirty_events = [
        events[0],
        (900, 1, 1, 1.0, *events[0][4:]),
        (901, 1, 10, 1.0, None, events[0][5]),
    ]
    history_df = communities.track_communities(
        spark, str(write_tables(tmp_path, {"arc_feed": events + dirty_events}))
    )
    assert collect_by_key(
        history_df.select("week_start", "community", "members", "origin"), 2
    ) == {
        (WEEKS[0], 0): (4, "formed"),
        (WEEKS[0], 4): (3, "formed"),
        (WEEKS[0], 10): (7, "formed"),
        (WEEKS[1], 0): (7, "merged"),
        (WEEKS[1], 10): (7, "continued"),
    }


def test_rerunning_a_week_overwrites_only_that_week(spark, tmp_path):
    output = str(tmp_path / "output")
    write_tables(
        tmp_path, {"arc_feed": build_weekly_events([[(1, 2)], [(2, 1)], [(3, 4)]])}
    )
    first_run = collect_by_key(
        reports.weekly_network_measures(spark, str(tmp_path), output)
    )
    assert first_run == {
        WEEKS[0]: (2, 1, 0, 1, 0),
        WEEKS[1]: (2, 1, 0, 1, 1),
        WEEKS[2]: (2, 1, 0, 1, 0),
    }
    write_tables(
        tmp_path,
        {
            "arc_feed": build_weekly_events(
                [[(1, 2), (2, 3)], networks.clique([1, 2, 3]), []]
            )
        },
    )
    main(
        [
            "tables",
            "weekly-network-measures",
            "--input",
            str(tmp_path),
            "--output",
            output,
            "--weeks",
            "2025-01-02",
        ]
    )
    assert collect_by_key(spark.read.parquet(f"{output}/result")) == {
        **first_run,
        WEEKS[1]: (3, 3, 1, 1, 2),
    }
    assert collect_by_key(
        reports.weekly_network_measures(spark, str(tmp_path), output, [WEEKS[2]])
    ).keys() == set(WEEKS[:2])
    write_tables(tmp_path, {"arc_feed": build_weekly_events([[(1, 2)]])})
    assert collect_by_key(
        reports.weekly_network_measures(spark, str(tmp_path), output)
    ) == {WEEKS[0]: first_run[WEEKS[0]]}
