"""stridelab: gait-symmetry analytics for accelerometer recordings on Spark.

The library turns raw, chunk-uploaded accelerometer lines into cleaned,
numbered recordings, smooths every axis with a zero-phase Butterworth
low-pass filter, measures variance over fixed-length segments and compares
recordings with two-sample t-tests.  Every step is a DataFrame -> DataFrame
function, so the steps compose into one lazy Spark plan.
"""

from stridelab.config import AXES, GaitParams

__all__ = ["AXES", "GaitParams"]
