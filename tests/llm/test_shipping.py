"""Text functions for Python workers load and run where this package is not installed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerline.llm import texts


def test_powers_are_kept_per_size():
    data = np.arange(200, dtype=np.uint8)
    small, large = texts.prefix_sums(data[:3]), texts.prefix_sums(data)
    assert (large[:4] == small).all() and (texts.prefix_sums(data[:3]) == small).all()
