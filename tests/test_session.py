import time

import pytest

from tillhouse.session import run_concurrently


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    completed = []

    def fail() -> None:
        raise OSError("first")

    def complete_after_delay() -> None:
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(OSError, match="first"):
        run_concurrently(spark, [fail, complete_after_delay])
    assert completed
