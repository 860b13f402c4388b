"""Reference prefix trie and conversation generator. All chat turns are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
_TEXTS = ["hello there", "tell me\tmore\x0bplease", "é 漢 字", "", None]


def random_turns(seed: int, conv_ids) -> list[tuple]:
    """Generate short conversations with null, tied and duplicate turns, using few texts so that many share a prefix."""
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([turn, turn, 9 * turn - 20, 1, None]),
            rng.choice(["user"] * 5 + ["", None]),
            text,
        )
        for conv_id in conv_ids
        for turn, text in enumerate(
            rng.choices(_TEXTS, [8, 3, 1, 1, 1], k=rng.randint(1, 7))
        )
    ]


def group_ordered_turns(rows) -> dict[int, list[tuple[str, str]]]:
    """Return each conversation's ``(role, text)`` pairs in turn order."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def expected_trie_rows(
    conversations: dict[int, list[tuple[str, str]]],
) -> dict[tuple[int, int], tuple]:
    """Return the expected trie nodes, keyed by minimum conversation ID and depth.

    Each value holds the parent's minimum conversation ID, the conversation and child counts, the subtree
    totals (leaves and words saved), and a digest of the IDs of the conversations that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows, subtree_totals = {}, {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_totals = ids_by_prefix[prefix], [
            subtree_totals[child] for child in children[prefix]
        ]
        word_count = (
            len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        )
        leaf_count, words_saved = map(
            sum, zip((0, (len(conv_ids) - 1) * word_count), *child_totals)
        )
        subtree_totals[prefix] = leaf_count or 1, words_saved
        children[prefix[:-1]].add(prefix)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows[conv_ids[0], len(prefix)] = (
            parent_id,
            len(conv_ids),
            len(child_totals),
            *subtree_totals[prefix],
            digest,
        )
    return rows
