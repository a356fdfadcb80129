import pickletools
from types import SimpleNamespace

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from coinherit.llm.ranking import TopKLists, broadcast_block


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2), st.integers(-3, 3)), min_size=1),
        max_size=5,
    )
)
def test_top_k_keeps_highest_scores_across_batches_and_breaks_ties_by_lowest_id(
    batches,
):
    top_k, all_rows = TopKLists(3, k=2), []
    for batch in batches:
        rows = [
            (query_idx, -len(all_rows) - i, score)
            for i, (query_idx, score) in enumerate(batch)
        ]
        top_k.offer(*np.array(rows).T)
        all_rows += rows
    ranked = sorted(all_rows, key=lambda row: (-row[2], row[1]))
    expected = [
        row
        for query_idx in range(3)
        for row in [row for row in ranked if row[0] == query_idx][:2]
    ]
    assert [*zip(*top_k.entries())] == expected


def test_broadcast_block_pickles_classes_by_value():
    def fake_broadcast(value: bytes) -> SimpleNamespace:
        opcode_args.extend(argument for _, argument, _ in pickletools.genops(value))
        return SimpleNamespace(value=value)

    opcode_args = []
    spark = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=fake_broadcast))
    assert broadcast_block(spark, TopKLists(1, k=7))().k == 7 and "offer" in opcode_args
