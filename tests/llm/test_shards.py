from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from creditloom.llm.shards import ShardSet
from creditloom.llm.transport import min_cost_flow
from creditloom.sources import files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    generate_text,
)
from tests.support import Stopped, assert_same_rows

ROWS = [(n, generate_text(n % 900, 10)) for n in range(1000)]


def collect_shard_assignments(shards: ShardSet) -> dict:
    """Return (shard, slot) by document ID, asserting correct manifest sizes and contiguous slots."""
    rows = shards.read().collect()
    slots_by_shard = defaultdict(list)
    sizes = [0] * shards.n_shards
    for row in rows:
        assert row.size == len((row.document.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert sizes == shards.sizes()
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {row.document.doc_id: (row.shard, row.slot) for row in rows}


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.integers(1, 3, 3)
    capacities = rng.integers(2, 4, 3)
    costs = rng.integers(0, 9, (3, 3))
    flow = min_cost_flow(supplies, capacities, costs)
    assert (flow >= 0).all() and (flow.sum(1) == supplies).all()
    assert (flow.sum(0) <= capacities).all()
    unit_sources = np.repeat(range(3), supplies)
    assignments = map(list, product(range(3), repeat=len(unit_sources)))
    feasible = [
        sinks
        for sinks in assignments
        if (np.bincount(sinks, minlength=3) <= capacities).all()
    ]
    assert (flow * costs).sum() == min(
        costs[unit_sources, sinks].sum() for sinks in feasible
    )


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        min_cost_flow([5], [2, 2], np.array([[0, 1]]))


def test_adding_a_shard_moves_only_excess_rows_and_is_crash_safe(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise Stopped

    old_shards = ShardSet.create(
        documents(spark, ROWS), str(tmp_path), 3, file_bytes=5000
    )
    before = collect_shard_assignments(old_shards)
    capacities = old_shards.equal_capacities(4)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "create_json", simulate_crash)
        old_shards.reshard(capacities)
    assert collect_shard_assignments(ShardSet(spark, str(tmp_path))) == before

    new_shards = old_shards.reshard(capacities)
    after = collect_shard_assignments(new_shards)
    assert all(abs(size - capacities[0]) < 400 for size in new_shards.sizes())
    assert {
        after[doc_id][0] for doc_id in after if after[doc_id][0] != before[doc_id][0]
    } == {3}
    assert all(after[doc_id][0] == after[doc_id + 900][0] for doc_id in range(100))
    assert (
        len(set(old_shards.files) & set(new_shards.files)) >= len(old_shards.files) / 2
    )
    assert new_shards.paths(0)[0] == old_shards.paths(0)[0]


def test_reducing_shard_count_splits_skewed_group(spark, tmp_path):
    rows = ROWS[:300] + [(1000 + n, generate_text(0, 10)) for n in range(600)]
    old_shards = ShardSet.create(documents(spark, rows), str(tmp_path), 7)
    new_shards = old_shards.reshard(old_shards.equal_capacities(3))
    assert len(collect_shard_assignments(new_shards)) == len(rows)
    assert max(new_shards.sizes()) < 1.05 * min(new_shards.sizes())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_reshard_preserves_all_rows(spark, tmp_path, rows):
    old_shards = ShardSet.create(documents(spark, rows), str(tmp_path), 2)
    new_shards = old_shards.reshard(old_shards.equal_capacities(5))
    collect_shard_assignments(new_shards)
    assert_same_rows(
        collect_ids_and_texts(new_shards.read().select("document.*")), rows
    )
