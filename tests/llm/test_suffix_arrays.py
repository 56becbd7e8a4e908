"""Test suffix sorting, longest common prefixes (LCP) and search against plain Python."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from opsight.llm.suffix_arrays import SuffixArray, Symbols, sort_suffixes

sequences = st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=1, max_size=150)
dtypes = st.sampled_from([np.uint8, np.uint32])


@settings(deadline=None, database=None)
@given(sequences, dtypes, st.integers(1, 40))
def test_suffix_order_and_lcp_match_brute_force(values, dtype, limit):
    suffix_array = SuffixArray(np.array(values, dtype))
    order = sorted(range(len(values)), key=lambda start: values[start:])
    lcp_lengths = [
        len(commonprefix([values[a:], values[b:]])) for a, b in zip(order, order[1:])
    ]
    assert suffix_array.order.tolist() == order
    assert suffix_array.common_prefixes(limit).tolist() == [
        min(n, limit) for n in [0, *lcp_lengths]
    ]
    reaches_limit = suffix_array.common_prefixes(limit, at_least=limit) == limit
    assert reaches_limit.tolist() == [n >= limit for n in [0, *lcp_lengths]]


@settings(deadline=None, database=None)
@given(sequences, sequences, dtypes)
def test_search_finds_longest_matches_and_all_occurrences(values, pattern, dtype):
    suffix_array = SuffixArray(np.array(values, dtype))
    starts = np.arange(len(pattern))
    query_args = Symbols(np.array(pattern, dtype)), starts, len(pattern) - starts
    results = zip(
        starts,
        *suffix_array.longest_matches(*query_args),
        *suffix_array.occurrences(*query_args),
    )
    for start, length, position, first_rank, count in results:
        lcp_lengths = [
            len(commonprefix([values[i:], pattern[start:]])) for i in range(len(values))
        ]
        full_matches = [
            i for i, n in enumerate(lcp_lengths) if n == len(pattern) - start
        ]
        assert length == max(lcp_lengths) == lcp_lengths[position]
        assert (
            sorted(suffix_array.order[first_rank : first_rank + count]) == full_matches
        )


def test_sorts_sequence_too_long_for_packed_keys():
    values = np.random.default_rng(0).integers(4, size=2**21 + 5, dtype=np.uint8)
    order = sort_suffixes(values)[0]
    data = values.tobytes()
    prefixes = [data[start : start + 64] for start in order[::997]]
    assert prefixes == sorted(prefixes)
    assert np.bincount(order).max() == 1
