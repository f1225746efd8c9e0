"""Tests for editor connected components and PageRank against in-memory reference solutions."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from changeflow.graph import editors
from tests.samples import REFERENCE_TIME, generate_edge_case_events
from tests.support import make_event, make_events_df, rows


def _make_page_history(title: str, users: list[str]) -> list[dict]:
    common_fields = {"type": "edit", "bot": False, "wiki": "fr", "title": title}
    return [
        make_event(
            id=f"{title}-{n}",
            dt=REFERENCE_TIME + timedelta(seconds=n // 2),
            user=user,
            **common_fields,
        )
        for n, user in enumerate(users)
    ]


def _make_sample_events() -> list[dict]:
    """Return edge-case events plus a long path, a star, a busy page, a cycle and an isolated node."""
    chain = [f"chain{n}" for n in range(80)]
    random.Random(4).shuffle(chain)
    pages = [
        *map(list, pairwise(chain)),
        *([f"fan{n}", "hub"] for n in range(40)),
        [f"crowd{n % 35}" for n in range(60)],
        ["r1", "r2", "r3", "r1"],
        ["loner", "loner"],
    ]
    revisions = [
        row
        for n, users in enumerate(pages)
        for row in _make_page_history(f"p{n}", users)
    ]
    return generate_edge_case_events(300) + revisions


EVENTS = _make_sample_events()


def get_page_editors() -> list[list[str]]:
    editors_by_page = defaultdict(list)
    for row in sorted(EVENTS, key=lambda row: (row["dt"], row["id"])):
        page_key = (row["wiki"], row["title"])
        if (
            row["type"] in ("edit", "new")
            and row["bot"] is False
            and None not in page_key
        ):
            editors_by_page[page_key] += [row["user"]] if row["user"] else []
    return list(editors_by_page.values())


def test_coedit_groups_match_reference_connected_components(spark, at_any_size):
    groups = []
    for users in map(set, get_page_editors()):
        disjoint_groups = [group for group in groups if not group & users]
        groups = [
            *disjoint_groups,
            users.union(*(group for group in groups if group & users)),
        ]
    expected = [(user, min(group), len(group)) for group in groups for user in group]
    assert sorted(rows(editors.coedit_groups(make_events_df(spark, EVENTS)))) == sorted(
        expected
    )


def test_influence_matches_exact_pagerank(spark, at_any_size):
    pages = get_page_editors()
    users = sorted({user for page in pages for user in page})
    edge_weights = Counter(
        pair for page in pages for pair in pairwise(page) if pair[0] != pair[1]
    )
    adjacency = np.zeros((len(users), len(users)))
    for (earlier, later), weight in edge_weights.items():
        adjacency[users.index(earlier), users.index(later)] = weight
    in_degrees = np.count_nonzero(adjacency, axis=1)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(users)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(users), 0.15 / len(users)))

    actual = sorted(rows(editors.editor_influence_rank(make_events_df(spark, EVENTS))))
    assert [(user, count) for user, _, count in actual] == list(zip(users, in_degrees))
    assert [influence for _, influence, _ in actual] == pytest.approx(
        expected, rel=0.01
    )
    assert sum(influence for _, influence, _ in actual) == pytest.approx(1)


@pytest.mark.parametrize(
    "analysis", [editors.coedit_groups, editors.editor_influence_rank]
)
def test_returns_no_rows_without_human_editors(spark, analysis):
    bot_events = [row | {"bot": True} for row in _make_page_history("p", ["robo"])]
    assert rows(analysis(make_events_df(spark, bot_events))) == []
