"""Clickstream analytics on Spark: clean, deduplicate and sessionize behaviour
logs, measure conversion funnels, find bot accounts and write the final events.
"""

from clickweave.config import DEFAULT, JobConfig

__all__ = ["DEFAULT", "JobConfig"]
