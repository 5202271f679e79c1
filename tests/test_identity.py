"""Tests comparing duplicate member clusters with brute-force pairwise matching. All names are synthetic."""

from datetime import date
from itertools import combinations
from random import Random

from riskloom.analytics.identity import cluster_duplicate_members
from tests.brute_force import components, edit_distance
from tests.tables import create_df, collect_rows

LETTERS = "abéE 𝔘"


def _add_typos(rng: Random, name: str) -> str:
    for _ in range(rng.choice([0, 1, 1, 2, 2])):
        index = rng.choice([0, len(name), rng.randint(0, len(name))])
        name = (
            name[:index]
            + rng.choice(["", *LETTERS])
            + name[index + rng.randint(0, 1) :]
        )
    return name


def _is_match(left: tuple, right: tuple) -> bool:
    names = [(row[1] or "").lower().replace(" ", "") for row in (left, right)]
    matching_field_count = sum(
        a is not None and a == b for a, b in zip(left[2:], right[2:])
    )
    is_candidate = matching_field_count >= 2 and abs(len(names[0]) - len(names[1])) <= 1
    return is_candidate and all(names) and edit_distance(*names) <= 1


def test_duplicate_clusters_match_brute_force(spark):
    rng = Random(5)
    names = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (0, 1, 2, 3, 7, 16, 49, 130)
    ]
    members = [
        (
            member_id,
            None if member_id % 50 == 0 else _add_typos(rng, rng.choice(names)),
            rng.choice([30, 31, 32, None]),
            rng.choice(["Alden", "alden", "", None]),
            rng.choice([date(2020, 5, 1), date(2021, 6, 1), None]),
        )
        for member_id in range(300)
    ]
    clusters = components(
        (a[0], b[0]) for a, b in combinations(members, 2) if _is_match(a, b)
    )
    expected = {row[0]: (row[0], row[0], 1) for row in members}
    expected.update(
        {
            member_id: (member_id, min(ids), len(ids))
            for ids in clusters
            for member_id in ids
        }
    )
    assert len(clusters) > 10

    schema = "member_id bigint, name string, age int, city string, join_date date"
    assert collect_rows(
        cluster_duplicate_members(create_df(spark, schema, members))
    ) == sorted(expected.values())
