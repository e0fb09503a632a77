"""The key index of token files."""

import numpy as np

from shopstream.llm.token_files import KeyIndex


def test_keys_are_told_from_all_others():
    random = np.random.default_rng(1)
    keys = np.unique(random.integers(-(1 << 62), 1 << 62, 60_000))
    keys, absent = keys[::2], np.concatenate([keys[1::2], np.setdiff1d(np.arange(500_000), keys)])
    index = KeyIndex.build(keys)
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(absent) == -1).all()
    assert (KeyIndex.build(keys[:0]).find(absent) == -1).all()
