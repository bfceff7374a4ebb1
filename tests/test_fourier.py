"""Random Fourier features of one batch."""

import tracemalloc

import numpy as np

from tabprep.operators.models import fourier_batch


def test_a_batch_is_held_once():
    rng = np.random.default_rng(1)
    x, w, b = rng.normal(size=(10000, 17)), rng.normal(size=(300, 17)), rng.uniform(size=300)
    tracemalloc.start()
    got = fourier_batch(x, w, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * 10000 * 300 * 8
    assert np.allclose(np.array(got[7].as_py()), np.sqrt(2 / 300) * np.cos(w @ x[7] + b))
