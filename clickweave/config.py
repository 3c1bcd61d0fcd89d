"""Job parameters with the defaults of the batch behaviour-log job."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Behaviour types in funnel order: view, favourite (save), cart, purchase.
BEHAVIORS = ("pv", "fav", "cart", "buy")

# Funnel stages: (stage_order, stage name, behaviours that reach it).
FUNNEL_STAGES = (
    (1, "pv", ("pv",)),
    (2, "fav_cart", ("fav", "cart")),
    (3, "buy", ("buy",)),
)


@dataclass(frozen=True)
class JobConfig:
    """Every threshold the job uses, so none is hard-coded in the operators.

    ``min_ts``/``max_ts`` are inclusive Unix-second bounds of the 2017 log
    (the lower is midnight in UTC+8, the upper 23:59:59 UTC on 31 December).
    ``gap_seconds`` cuts sessions when the gap is strictly above it.
    Abnormal (bot) sessions last strictly longer than
    ``abnormal_duration_seconds`` and hold at least ``abnormal_min_events``.
    ``abnormal_scope`` is ``"behavior"`` (sessions cut within each user and
    behaviour type) or ``"user"`` (across all of a user's events).
    ``slice_seconds`` is the width of the time slices that sessionization
    splits each user into, so a very active account never lands in one task.
    ``day_offset_seconds`` shifts Unix time to the business calendar (UTC+8).
    """

    min_ts: int = 1483200000
    max_ts: int = 1514764799
    behaviors: tuple[str, ...] = BEHAVIORS
    gap_seconds: int = 1800
    abnormal_gap_seconds: int = 1800
    abnormal_duration_seconds: int = 28800
    abnormal_min_events: int = 10
    abnormal_scope: str = "behavior"
    slice_seconds: int = 3600
    day_offset_seconds: int = 8 * 3600

    def with_(self, **changes) -> "JobConfig":
        return replace(self, **changes)


DEFAULT = JobConfig()
