from __future__ import annotations

import math
import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_prose
from tillhouse.llm.induced_sorting import sort_suffixes
from tillhouse.llm.spill import BandQueue, SpillWorkspace

REPETITIVE_TEXTS = st.lists(
    st.tuples(st.text("abc", max_size=5), st.integers(1, 12)), max_size=8
).map(lambda runs: "".join(pattern * repeats for pattern, repeats in runs).encode())


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("spill"))


def assert_matches_brute_force(
    text: bytes, max_lcp: int, workspace: SpillWorkspace
) -> None:
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    prefixes = [text[i : i + max_lcp] for i in suffix_array]
    lcp_array = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    blocks = sort_suffixes(np.frombuffer(text, np.uint8), max_lcp, workspace)
    assert [
        pair for block in blocks for pair in zip(*map(np.ndarray.tolist, block))
    ] == list(zip(suffix_array, lcp_array))


@settings(max_examples=250, deadline=None, database=None, derandomize=True)
@given(
    st.binary(max_size=80) | REPETITIVE_TEXTS,
    st.sampled_from([1, 2, 7, 1000]),
    st.sampled_from([1, 1 << 14, 1 << 27]),
)
@example(b"\xff" * 90 + b"\x00" * 90 + b"\xff", 1000, 1 << 14)
def test_suffix_and_lcp_arrays_match_brute_force(folder, text, max_lcp, memory):
    assert_matches_brute_force(text, max_lcp, SpillWorkspace(folder, memory))


@pytest.mark.parametrize("memory", [1 << 17, 1 << 27])
def test_handles_deep_recursion_and_long_runs(folder, memory):
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 2500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    text = (
        fibonacci[-1] + generate_prose(300, 1).encode() * 3 + b"z" * 1500 + b"ab" * 700
    )
    assert_matches_brute_force(text, 400, SpillWorkspace(folder, memory))


def test_peak_memory_is_bounded_when_suffix_array_exceeds_budget(folder):
    text = np.frombuffer(generate_prose(40_000, 1).encode() * 2, np.uint8)
    budget_bytes = 2 << 20
    tracemalloc.start()
    position_sum = sum(
        int(positions.sum())
        for positions, _ in sort_suffixes(
            text, 400, SpillWorkspace(folder, budget_bytes)
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert position_sum == sum(
        range(len(text))
    ) and peak_bytes < 2 * budget_bytes < 12 * len(text)
    assert not os.listdir(folder)


def test_spilled_queue_preserves_order_within_each_band(folder):
    queue = BandQueue(np.array([0, 5, 10]), 2, np.int32, SpillWorkspace(folder, 1))
    queue.push(np.array([[1, 7], [10, 11]]))
    queue.push(np.array([[0, 1], [12, 13]]))
    queue.push_front(np.array([[4], [14]]))
    assert queue.pop(0, 1).tolist() == [[4], [14]]
    assert queue.pop(0, math.inf).tolist() == [[1, 0, 1], [10, 12, 13]]
    assert queue.has(1) and not queue.has(0)
    queue.close()
