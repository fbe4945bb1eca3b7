"""Tests for load balancing of candidate-verification tiles across tasks."""

from collections import Counter
from itertools import combinations_with_replacement

from lotfolio.llm.linking import assign_tiles_to_tasks
from lotfolio.runtime import parallelism
from tests.llm.corpus import make_documents

TILES = "cell_a long, cell_b long"
MEMBERS = "cell long, size long"


def test_assigns_each_tile_once_and_keeps_max_load_within_one_tile_of_mean(spark):
    # Cell 0 has few members, but each is large enough to count as ten.
    cell_weights = {cell: 200 if cell < 8 else 2 for cell in range(1000)}
    members = (
        [(0, 2560)] * 20
        + [(cell, 1) for cell in range(1, 1000) for _ in range(cell_weights[cell])]
        + [(None, 1)]
    )
    tiles = [
        *combinations_with_replacement(range(8), 2),
        *((cell, cell + 1) for cell in range(8, 999)),
    ]
    candidate_tiles = make_documents(
        spark, tiles + [(cell_b, cell_a) for cell_a, cell_b in tiles], TILES
    )
    assignments = assign_tiles_to_tasks(
        candidate_tiles, make_documents(spark, members, MEMBERS)
    ).collect()

    assert sorted((cell_a, cell_b) for cell_a, cell_b, _ in assignments) == sorted(
        tiles
    )
    task_loads = Counter()
    for cell_a, cell_b, task in assignments:
        task_loads[task] += sum(cell_weights[cell] for cell in {cell_a, cell_b})
    assert sorted(task_loads) == list(range(parallelism(spark)))
    assert max(task_loads.values()) <= task_loads.total() / len(task_loads) + 400


def test_empty_tiles_return_no_assignments(spark):
    assert (
        assign_tiles_to_tasks(
            make_documents(spark, [], TILES), make_documents(spark, [(1, 5)], MEMBERS)
        ).collect()
        == []
    )
