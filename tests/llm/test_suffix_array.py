"""Suffix arrays against plain sorting."""

from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.suffix_array import suffix_array


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_order_equals_sorting(symbols):
    assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_periodic_and_long():
    for symbols in ([1] * 500, [1, 2] * 300, [2, 1, 1] * 200 + [3], list(range(300))[::-1]):
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])
