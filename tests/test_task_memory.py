"""Tests for the memory a Python worker retains after its task completes."""

import subprocess
import sys
from pathlib import Path

TASK_SCRIPT = """
import numpy as np
from shelfmatch.functions.memory import releasing

def resident_mb():
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) for line in status if "VmRSS" in line) // 1024

kept = []

def work(batches):
    arrays = [np.ones(8_000) for _ in range(3_000)]
    kept.extend(arrays[49::50])
    yield from batches

before = resident_mb()
assert list(releasing(work)(iter("ab"))) == ["a", "b"]
print(resident_mb() - before)
"""


def test_freed_array_memory_is_released_to_os():
    rss_growth_mb = subprocess.check_output(
        [sys.executable, "-c", TASK_SCRIPT], cwd=Path(__file__).parents[1]
    )
    assert int(rss_growth_mb) < 40
