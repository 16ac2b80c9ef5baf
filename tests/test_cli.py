"""The command-line runner finds every job and reads arguments."""

from __future__ import annotations

from marketlake.__main__ import literal


def test_arguments_are_literals_or_text():
    assert literal("5") == 5
    assert literal("['AAA', 'BBB']") == ["AAA", "BBB"]
    assert literal("None") is None
    assert literal("2024-01-05") == "2024-01-05"
    assert literal("high") == "high"
