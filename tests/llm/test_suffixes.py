import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm.suffixes import common_prefixes, suffix_array


def _common(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=40).map(str.encode), st.integers(0, 3))
def test_order_and_prefixes_equal_plain_sorting(part, repeats):
    data = part * (repeats + 1) + part[:5]
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, len(data))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    lengths = common_prefixes(text, order, len(data))
    assert lengths[1:].tolist() == [_common(data[a:], data[b:]) for a, b in zip(order[:-1], order[1:])]


@settings(max_examples=100, deadline=None)
@given(st.text("ab", min_size=1, max_size=80).map(str.encode))
def test_limited_depth_keeps_equal_prefixes_together(data):
    order = suffix_array(np.frombuffer(data, np.uint8), 5)
    assert [data[i:i + 5] for i in order] == sorted(data[i:i + 5] for i in range(len(data)))
