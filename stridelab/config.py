"""Parameters of the gait analysis, with the study's defaults."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The three acceleration channels the analyses use, in report order.
AXES = ("ax", "ay", "az")

# The five fields of a recording file under its usual header, in file order.
STANDARD_FIELDS = ("time", "ax", "ay", "az", "atotal")

# Report column for each (comparison, axis), in the order the study publishes
# them: the regular walk, the injured walk, then left and right hand.
REPORT_COLUMNS = (
    ("ax_regular", "regular", "ax"),
    ("ay_regular", "regular", "ay"),
    ("az_regular", "regular", "az"),
    ("ax_injury", "injury", "ax"),
    ("ay_injury", "injury", "ay"),
    ("az_injury", "injury", "az"),
    ("axL_hand", "L_hand", "ax"),
    ("ayL_hand", "L_hand", "ay"),
    ("azL_hand", "L_hand", "az"),
    ("axR_hand", "R_hand", "ax"),
    ("ayR_hand", "R_hand", "ay"),
    ("azR_hand", "R_hand", "az"),
)

# Activity tokens and side letters searched for in recording names.
ACTIVITY_TOKENS = ("regular", "injury", "hand")
SIDE_TOKENS = ("L", "R")


@dataclass(frozen=True)
class GaitParams:
    """Knobs of the pipeline.

    lo, hi       strict sample-number bounds of the trim (keep lo < n < hi);
                 hi=None keeps every sample after lo.
    segment_size samples per variance segment (150 = 1.5 s at 100 Hz).
    chunk_size   samples per filter task; longer signals are filtered in
                 overlapping chunks so no task holds a whole long recording
                 (more if the slowest filter needs a longer overlap).
    """

    lo: int = 400
    hi: int | None = 6400
    segment_size: int = 150
    chunk_size: int = 8192
    axes: tuple[str, ...] = field(default=AXES)

    def with_(self, **changes) -> "GaitParams":
        return replace(self, **changes)


DEFAULT = GaitParams()
