from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.llm.suffix_array import suffix_array


@settings(max_examples=600, deadline=None)
@given(st.integers(1, 5).flatmap(lambda top: st.lists(st.integers(0, top), max_size=60)))
def test_matches_sorting_all_suffixes(symbols):
    assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_periodic_and_long():
    for symbols in ([1] * 3000, [1, 2] * 1500, [*range(3000)], [*range(3000, 0, -1)], [0, 1, 0, 1, 1] * 500):
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])
