"""Tight packing: every id lies once in a gapless sequence, and few sequences are used."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import best_fit
from starmart.llm.packing import TOKENIZER_FILE

#: Made-up texts: nulls, an empty one, repeated rows, one that is cut, one of exactly 64 ids with its end.
TEXTS = [None, "", "same words", "same words", " a" * 63, "one two  three\n\n" * 60, *(" b" * n for n in range(1, 60))]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_pieces_hold_every_id_once_in_gapless_sequences(spark, path):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, length int, part string")
    found = best_fit.pack_tightly(docs.repartition(3), path, size=64).toPandas()
    plain = Tokenizer.from_file(path)
    for doc_id, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, best_fit.END_ID]
        own = found[found.doc_id == doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.piece.tolist() == list(range(-(-len(ids) // 64))) and (own.length[1:] == 64).all()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 64) + 1


def test_no_documents_and_documents_without_id(spark, path):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (5, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["length"]) for r in best_fit.pack_tightly(docs, path).collect()) == [(0, 3), (0, 3), (5, 1)]
    assert best_fit.pack_tightly(docs.limit(0), path).count() == 0


def first_fit_decreasing(sizes: list[int], size: int) -> int:
    gaps: list[int] = []
    for n in sorted(sizes, reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= n), len(gaps))
        gaps[at:at + 1] = [(gaps[at] if at < len(gaps) else size) - n]
    return len(gaps)


def test_plans_use_no_more_sequences_than_first_fit():
    draw = random.Random(3)
    for longest, number in [(100, 40), (60, 300), (30, 1000), (100, 1), (51, 200)]:
        sizes = [draw.randint(1, longest) for _ in range(number)]
        plan, loads, placed = list(best_fit.plan_sequences(Counter(sizes), 100)), Counter(), Counter()
        for length, first, each, sequences, sequence, offset in plan:
            assert first == placed[length]
            placed[length] += each * sequences
            for i in range(sequence, sequence + sequences):
                assert offset == loads[i]
                loads[i] += each * length
        assert placed == Counter(sizes) and max(loads.values()) <= 100
        assert len(loads) <= first_fit_decreasing(sizes, 100)


def test_the_tightest_pair_is_the_one_of_all_pairs():
    draw = random.Random(5)
    for _ in range(200):
        left = Counter(draw.randint(1, 40) for _ in range(12))
        chosen = Counter({n: draw.randint(0, left[n]) for n in left})
        room = draw.randint(2, 70)
        pairs = [a + b for a, b in combinations((left - chosen).elements(), 2) if a + b <= room]
        assert sum(best_fit.tightest_pair(left, chosen, sorted(left), room)) == max(pairs, default=0)
