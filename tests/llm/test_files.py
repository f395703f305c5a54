"""Test that files written directly by tasks are published atomically."""

import pytest

from coppice.llm.files import publishing


def test_failed_attempt_cleans_up_and_preserves_committed_file(tmp_path):
    target = tmp_path / "part"
    with pytest.raises(InterruptedError), publishing(
        f"file:{target}"
    ) as failed_attempt:
        failed_attempt.write(b"half")
        with publishing(f"file:{target}") as successful_attempt:
            successful_attempt.write(b"whole")
            assert not target.exists()
        raise InterruptedError
    assert list(tmp_path.iterdir()) == [target] and target.read_bytes() == b"whole"
