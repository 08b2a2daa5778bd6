"""The genetic search for full sequences, and packing of pieces whose ids don't tell them apart."""

from __future__ import annotations

import random

from clicklog.llm.packing import CAPACITY, best_fit, crossover, evolve, pack_pieces


def test_crossover_saves_sequences():
    rng = random.Random(1)
    size = [min(CAPACITY, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(3000)]
    fewest = -(-sum(size) // CAPACITY)
    first, second = (best_fit([], rng.sample(range(3000), 3000), size, CAPACITY) for _ in range(2))
    child = crossover(first, second, size, CAPACITY, rng)
    assert fewest <= len(child) < min(len(first), len(second))
    assert sorted(i for _, items in child for i in items) == list(range(3000))
    assert all(room == CAPACITY - sum(size[i] for i in items) >= 0 for room, items in child)
    place = evolve(size, None, 1)
    assert max(place) + 1 <= fewest + 1 and max(evolve(size, place, 2)) <= max(place)


def test_every_row_has_one_place(spark):
    given = [(None, 0, 700), (None, 0, 700), (None, 0, 30), (1, 0, 3000), (1, 0, 3000), (2, 0, CAPACITY), (2, 1, 5)]
    packed = pack_pieces(spark.createDataFrame(given, "id long, piece int, length long"))
    assert packed.columns == ["id", "piece", "length", "sequence_id", "offset"]
    rows = packed.collect()
    assert sorted(map(str, (tuple(r)[:3] for r in rows))) == sorted(map(str, given))
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= CAPACITY
