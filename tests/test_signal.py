"""Tests for per-task memory usage of signal transforms."""

import tracemalloc

import numpy as np
import pyarrow as pa

from coilwatch.functions import signal
from coilwatch.functions.matrices import from_matrix


def test_transform_peak_memory_is_below_input_batch_size(monkeypatch):
    monkeypatch.setattr(
        signal.F, "arrow_udf", lambda function, schema: lambda column: function
    )
    transform = signal.compute_transforms(
        "x", list(signal.FOURIER_PARTS), trailing_samples=5
    )
    signals = np.random.default_rng(0).normal(size=(2000, 726))
    batch = from_matrix(signals)
    dc_magnitudes = []
    trailing_stds = []
    tracemalloc.start()
    try:
        for output_batch in transform(iter([batch])):
            dc_magnitudes += [
                values[0].as_py() for values in output_batch.field("magnitude")
            ]
            trailing_stds += [
                values[-1].as_py() for values in output_batch.field("trailing_std")
            ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < signals.nbytes
    np.testing.assert_allclose(dc_magnitudes, np.abs(signals.sum(axis=1)))
    np.testing.assert_allclose(trailing_stds, signals[:, -5:].std(axis=1, ddof=1))
