import random

import numpy as np
import pytest
import xxhash

from cohortcast.llm.span_hashes import hash_spans


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("n_bytes", [0, 1, 100])
def test_all_span_hashes_match_xxhash(n_bytes, seed):
    data = random.Random(n_bytes).randbytes(n_bytes)
    starts, ends = np.triu_indices(n_bytes + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], seed)
        for start, end in zip(starts, ends, strict=True)
    ]
    assert hash_spans(data, starts, ends - starts, seed).tolist() == expected


def test_empty_span_list_returns_no_hashes():
    assert (
        hash_spans(b"text", np.zeros(0, np.int64), np.zeros(0, np.int64), 42).tolist()
        == []
    )
