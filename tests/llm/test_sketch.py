"""Size and content of a part's sketch, whatever the size of the corpus. The tokens are made up."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.llm.sketch import PART_BYTES, Estimates, part_sketch

TOKENS = np.random.default_rng(1).integers(0, 1 << 64, PART_BYTES // 6, dtype=np.uint64)


@pytest.mark.parametrize("slot_bits, share", [(31, 0.6), (37, 0.9), (39, 0.95), (42, 1.6)])
def test_a_part_has_a_small_sketch_in_corpora_up_to_a_terabyte(slot_bits, share):
    sketch = part_sketch(0, TOKENS, slot_bits)
    assert sketch.nbytes + 64 * len(sketch) < share * PART_BYTES


@pytest.mark.parametrize("slot_bits", [26, 31, 42])
def test_every_slot_keeps_its_count(slot_bits):
    tokens = np.repeat(TOKENS[:5000], np.arange(5000) % 400 + 1)
    counts = Estimates(part_sketch(3, tokens, slot_bits), slot_bits)(TOKENS[:5000])
    slots, seen = np.unique(tokens >> np.uint64(64 - slot_bits), return_counts=True)
    want = dict(zip(slots.tolist(), np.minimum(seen, 255).tolist()))
    assert counts.tolist() == [want[s] for s in (TOKENS[:5000] >> np.uint64(64 - slot_bits)).tolist()]
