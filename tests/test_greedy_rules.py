"""Tests that the partitioned greedy algorithms match their sequential equivalents."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from coinherit.operators import blocks
from coinherit.parallel import graphs
from coinherit.queries.defaults import EUROPEANS
from tests import brute_force


@pytest.fixture(scope="module")
def records(tables):
    return brute_force.decode(tables, EUROPEANS)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.tuples(st.integers(0, 59), st.integers(0, 8)), min_size=15),
    st.integers(1, 40),
)
def test_block_overlap_resolution_is_independent_of_batch_size(candidates, batch_size):
    def select_non_overlapping(spans: list[tuple]) -> list[tuple]:
        selected = []
        for start, end in spans:
            selected += [(start, end)] * all(
                end < low or high < start for low, high in selected
            )
        return selected

    spans = [
        (start, start + size)
        for start, size in sorted(
            sorted(candidates), key=lambda candidate: -candidate[1]
        )
    ]
    rows = [
        dict(chrom=chrom, origin=0, start_bp=start, end_bp=end)
        for chrom in "12"
        for start, end in spans
    ]
    batches = pa.Table.from_pylist(rows).to_batches(batch_size)
    actual = defaultdict(list)
    for columns in blocks._resolve_overlaps(60, 8, batches):
        for row in pa.table(columns).to_pylist():
            actual[row["chrom"], row["taken"]].append((row["start_bp"], row["end_bp"]))
    for chrom in "12":
        assert all(8 < start and end < 60 for start, end in actual[chrom, True])
        assert sorted(
            actual[chrom, True] + select_non_overlapping(actual[chrom, False])
        ) == sorted(select_non_overlapping(spans))


def test_graph_algorithms_handle_chain_spanning_multiple_slices(spark, monkeypatch):
    monkeypatch.setattr(graphs, "ROWS_PER_SLICE", 20)
    nodes = range(60)
    edges = [
        ("1", node, node, neighbor, 1)
        for node in nodes
        for neighbor in nodes
        if abs(node - neighbor) <= 1
    ]
    edges_df = spark.createDataFrame(
        edges, "chrom string, pos long, node long, other long, weight long"
    )
    independent_set_df = graphs.greedy_independent_set(
        edges_df.where("other <= node"), ["pos"]
    )
    assert rows(independent_set_df) == [(node,) for node in nodes[::2]]
    assert rows(graphs.components(edges_df)) == [(node, 0) for node in nodes]
    assert rows(graphs.greedy_cover(edges_df)) == [
        (node, node // 3 * 3 + 1, 3) for node in nodes
    ]
