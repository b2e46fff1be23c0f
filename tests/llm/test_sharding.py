from __future__ import annotations

from collections import Counter

import numpy as np

from ledgerlake.llm.sharding import deal_to_shards, jump_hash, write_shards

SCHEMA = "doc_id long, text string, shard string, part int"


def one_jump_hash(key: int, shards: int) -> int:
    """The published algorithm, one key at a time."""
    place, target = -1, 0
    while target < shards:
        place = target
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        target = int((place + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return place


def test_jump_hash_agrees_with_the_published_loop():
    keys = np.random.default_rng(3).integers(-(1 << 63), (1 << 63) - 1, 2000)
    for shards in (1, 2, 16, 17, 1000):
        assert jump_hash(keys, shards).tolist() == [one_jump_hash(int(k) % (1 << 64), shards) for k in keys]


def test_a_new_shard_takes_rows_only_into_itself_and_slots_are_gapless(table):
    rows = [(i, "tæxt" * (i % 7), "s", 1) for i in range(2000)] + [(None, None, None, None), (5, "again", None, None)]
    for slots_per_task in (50_000, 20):
        found = deal_to_shards(table(rows, SCHEMA), slots_per_task=slots_per_task).collect()
        assert len(found) == len(rows)
        assert all(r.grown_shard in (r.shard, 16) for r in found)
        assert 60 < sum(r.grown_shard == 16 for r in found) < 180  # about one in seventeen
        slots = {}
        for r in found:
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert {r.size for r in found if r.doc_id is None} == {1}
        assert next(r.size for r in found if r.doc_id == 3) == 16


def test_empty_table(table):
    assert deal_to_shards(table([], SCHEMA)).count() == 0


def test_written_shards_hold_all_rows(spark, table, out_dir):
    write_shards(table([(i, "t") for i in range(50)], "doc_id long, text string"), f"{out_dir}/shards", shards=4)
    back = spark.read.parquet(f"{out_dir}/shards")
    counts = Counter(r.shard for r in back.collect())
    assert sum(counts.values()) == 50 and set(counts) <= {0, 1, 2, 3}
