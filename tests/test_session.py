"""Session settings: shuffle partitions sized from the input."""

from __future__ import annotations

from clickweave.session import TARGET_SHUFFLE_BYTES, shuffle_partitions_for


def test_shuffle_partitions_follow_input_size():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(TARGET_SHUFFLE_BYTES * 8) == 8
    assert shuffle_partitions_for(TARGET_SHUFFLE_BYTES * 8 + 1) == 9
    # 100 TB of input: about 800,000 partitions of 128 MiB.
    assert shuffle_partitions_for(100 * 1024**4) == 819200
