"""The current state of stored tables, which one run after another replaces.

A state is a small JSON file that names the folders of its tables. A run writes
new folders first and then the next numbered state, in one step. So readers see
all tables of a state or none, and earlier results stay readable. Of two runs
that finish at once, one gets the number; the other has to look again at what
is stored now.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession

from clickweave.sources import files


def _state_file(root: str, number: int) -> str:
    return os.path.join(root, f"state-{number:06d}.json")


def current(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the latest state; 0 and an empty one when there is none."""
    number, state = 0, {}
    while text := files.read_text(spark, _state_file(root, number + 1)):
        number, state = number + 1, json.loads(text)
    return number, state


def publish(spark: SparkSession, root: str, after: int, state: dict) -> bool:
    """Makes ``state`` the one after number ``after``; False when another run was first."""
    return files.create_text(spark, _state_file(root, after + 1), json.dumps(state))
