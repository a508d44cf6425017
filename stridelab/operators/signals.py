"""Per-signal operators: trim, split into axes, zero-phase low-pass filter,
fixed-length segments, segment variance and per-signal moments.

A signal is one (recording, axis) series ordered by ``pos``.  The only step
that runs Python on the executors is the filter, a recursion that looks both
ways and has no window-frame form; it runs as a grouped pandas function over
bounded chunks of each signal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import stridelab.functions.butterworth as _butterworth
from stridelab.config import AXES, DEFAULT, GaitParams
from stridelab.functions.butterworth import pad_length, seam_overlap, zero_phase
from stridelab.functions.names import recording_name
from stridelab.operators.cleaning import number_rows
from stridelab.sources.storage import materialise

# Ship the filter code inside each task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(_butterworth)


def trim_samples(numbered: DataFrame, lo: int | None = DEFAULT.lo, hi: int | None = DEFAULT.hi) -> DataFrame:
    """Keep samples with lo < sample_no < hi (both strict; None = unbounded)."""
    out = numbered
    if lo is not None:
        out = out.where(F.col("sample_no") > F.lit(lo))
    if hi is not None:
        out = out.where(F.col("sample_no") < F.lit(hi))
    return out


def split_axes(trimmed: DataFrame, lo: int | None = DEFAULT.lo, axes=AXES) -> DataFrame:
    """One row per sample and axis; pos restarts at 0 after the trim.

    Uses ``stack`` (a generator in the same stage) rather than a union or
    unpivot, so the rows keep the partitioning of their input.
    """
    base = 0 if lo is None else lo
    pairs = ", ".join(f"'{a}', `{a}`" for a in axes)
    return trimmed.select(
        "recording",
        (F.col("sample_no") - F.lit(base + 1)).cast("long").alias("pos"),
        "time",
        F.expr(f"stack({len(axes)}, {pairs}) as (axis, value)"),
    ).select("recording", "axis", "pos", "time", "value")


def _finite(c: str):
    v = F.col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def _chunk_sizes(settings: dict[str, tuple[float, int]], params: GaitParams) -> tuple[int, int]:
    """Length of the chunks of a long signal, and of their overlap."""
    overlap = max((seam_overlap(*s) for s in settings.values()), default=1)
    return max(int(params.chunk_size), 2 * overlap), overlap


def _chunks(size: int, overlap: int):
    """The chunks that need the sample ``pos`` of a signal of ``_n`` samples."""
    k = F.floor(F.col("pos") / F.lit(size)).cast("long")
    prev_ = F.when((F.col("pos") - k * size < overlap) & (k > 0), k - 1)
    next_ = F.when(((k + 1) * size - F.col("pos") <= overlap) & ((k + 1) * size < F.col("_n")), k + 1)
    return F.filter(F.array(k, prev_, next_), lambda c: c.isNotNull())


def zero_phase_lowpass(signals: DataFrame, cutoffs: DataFrame, keys=("recording", "axis"),
                       carry=(), params: GaitParams = DEFAULT, single_chunk: bool = False) -> DataFrame:
    """Forward-backward Butterworth low-pass of every signal.

    ``signals`` holds keys, ``axis``, ``pos`` (0 .. n-1 without gaps) and
    ``value``; ``cutoffs`` holds axis, cutoff and filter_order.  Returns keys,
    pos, carried columns, value and ``filtered``.  A signal with a null, NaN
    or infinite value, or too short to pad, gets null ``filtered``.

    Signals longer than ``params.chunk_size`` are cut into chunks that share
    some samples with each neighbour; each chunk is filtered alone and keeps
    only its own samples, so a task never holds a whole long recording.  The
    overlap follows from the lowest cutoff, so that the seams stay exact.  Signals
    that fit in one chunk are filtered exactly.  ``single_chunk`` declares
    that no signal is longer than chunk_size (for example after the trim),
    which lets each signal be filtered as one group.
    """
    keys = list(keys)
    carry = list(carry)
    C = W = int(params.chunk_size)
    if not single_chunk:
        C, W = _chunk_sizes(cutoff_settings(cutoffs, params.axes), params)
    # The cutoff table holds one row per axis; only the analysed axes are
    # kept, so the broadcast side is bounded by the number of axes.
    cut = F.broadcast(cutoffs.where(F.col("axis").isin(*params.axes))
                      .select("axis", "cutoff", "filter_order"))
    rows = signals.join(cut, "axis")
    if single_chunk:
        # Every signal fits one group: length and validity are seen whole
        # inside the group, so no per-signal statistics pass is needed.
        rows = rows.withColumn("_chunk", F.lit(0).cast("long"))
    else:
        stats = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.bool_and(_finite("value")).alias("_ok"))
        rows = rows.join(stats, keys)
        rows = rows.withColumn("_chunk", F.explode(_chunks(C, W)))

    fields = {f.name: f for f in rows.schema.fields}
    out_fields = [fields[c] for c in keys + ["pos"] + carry + ["value"]]
    out_schema = T.StructType(out_fields + [T.StructField("filtered", T.DoubleType())])
    out_cols = [f.name for f in out_schema.fields]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="stable")
        order = int(pdf["filter_order"].iat[0])
        cutoff = float(pdf["cutoff"].iat[0])
        pos = pdf["pos"].to_numpy()
        x = pdf["value"].to_numpy(dtype=np.float64)
        if single_chunk:
            chunk, n = 0, len(pdf)
            own = np.ones(len(pdf), dtype=bool)
            ok = bool(np.isfinite(x).all()) and n > pad_length(order)
        else:
            chunk = int(pdf["_chunk"].iat[0])
            n = int(pdf["_n"].iat[0])
            own = (pos // C) == chunk
            ok = bool(pdf["_ok"].iat[0]) and n > pad_length(order)
        result = pdf.loc[own, out_cols[:-1]].copy()
        if ok:
            filtered = zero_phase(x, cutoff, order, pad_left=pos[0] == 0, pad_right=pos[-1] == n - 1)
            result["filtered"] = pd.array(filtered[own], dtype="Float64")
        else:
            result["filtered"] = pd.array([None] * int(own.sum()), dtype="Float64")
        return result

    return rows.groupBy(*keys, "_chunk").applyInPandas(kernel, out_schema)


def fits_one_chunk(params: GaitParams) -> bool:
    """True when the trim bounds every signal to one filter chunk."""
    return params.hi is not None and params.hi - (params.lo or 0) - 1 <= params.chunk_size


FILTERED_SCHEMA = T.StructType([
    T.StructField("recording", T.StringType()),
    T.StructField("axis", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("filtered", T.DoubleType()),
])


def cutoff_settings(cutoffs: DataFrame, axes=AXES) -> dict[str, tuple[float, int]]:
    """Cutoff and filter order of each analysed axis (one row per axis)."""
    rows = {r["axis"]: (float(r["cutoff"]), int(r["filter_order"])) for r in cutoffs.where(F.col("axis").isin(*axes)).collect()}
    return {a: rows[a] for a in axes if a in rows}


def map_recordings(trimmed: DataFrame, cutoffs: DataFrame, use, schema, carry=(), params: GaitParams = DEFAULT,
                   lowpass: bool = True) -> DataFrame:
    """Rows that ``use`` makes of each recording and its filtered axes.

    ``use`` gets the recording's ``pos``, raw axes and the columns ``carry``
    in order of ``pos``, and the filtered values by axis (None if an axis
    can't be filtered; no axes without ``lowpass``).  Each recording is one
    group, so the trim must bound it to one filter chunk.
    """
    if not fits_one_chunk(params):
        raise ValueError(f"needs a trim to at most {params.chunk_size} samples")
    settings = cutoff_settings(cutoffs, params.axes)
    base = 0 if params.lo is None else params.lo
    wide = trimmed.select("recording", (F.col("sample_no") - F.lit(base + 1)).cast("long").alias("pos"), *settings, *carry)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="stable")
        filtered = {}
        for a, (cutoff, order) in settings.items() if lowpass else ():
            x = pdf[a].to_numpy(dtype=np.float64)
            filtered[a] = zero_phase(x, cutoff, order) if len(x) > pad_length(order) and np.isfinite(x).all() else None
        return use(pdf, filtered)

    return wide.groupBy("recording").applyInPandas(kernel, schema)


def lowpass_recordings(trimmed: DataFrame, cutoffs: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    """Filter every axis of every trimmed recording: the same result as
    split_axes followed by lowpass_filter, with a third of the rows shuffled
    and a third of the groups.  The samples travel wide (ax, ay, az per row)
    and the kernel emits one long row per axis.
    """
    def long(recording: pd.DataFrame, filtered: dict) -> pd.DataFrame:
        n = len(recording)
        return pd.concat([pd.DataFrame({
            "recording": recording["recording"].to_numpy(), "axis": a, "pos": recording["pos"].to_numpy(),
            "value": recording[a].to_numpy(), "filtered": pd.array([None] * n if x is None else x, dtype="Float64")})
            for a, x in filtered.items()], ignore_index=True)

    if not fits_one_chunk(params):
        return _map_long_recordings(trimmed, cutoffs, long, params)
    return map_recordings(trimmed, cutoffs, long, FILTERED_SCHEMA, params=params)


def _map_long_recordings(trimmed: DataFrame, cutoffs: DataFrame, use, params: GaitParams) -> DataFrame:
    """What ``use`` makes of each recording and its filtered axes, in
    overlapping chunks, see zero_phase_lowpass."""
    settings = cutoff_settings(cutoffs, params.axes)
    size, overlap = _chunk_sizes(settings, params)
    base = 0 if params.lo is None else params.lo
    wide = trimmed.select("recording", (F.col("sample_no") - F.lit(base + 1)).cast("long").alias("pos"), *settings)
    bad = sum((F.when(F.bool_and(_finite(a)), 0).otherwise(1 << i) for i, a in enumerate(settings)), F.lit(0))
    whole = materialise(wide.groupBy("recording").agg(F.count(F.lit(1)).alias("_n"), bad.alias("_bad")))
    rows = wide.join(F.broadcast(whole), "recording").withColumn("_chunk", F.explode(_chunks(size, overlap)))

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", kind="stable")
        pos = pdf["pos"].to_numpy()
        n, bad, own = int(pdf["_n"].iat[0]), int(pdf["_bad"].iat[0]), pos // size == pdf["_chunk"].iat[0]
        filtered = {}
        for i, (a, (cutoff, order)) in enumerate(settings.items()):
            ok = not bad >> i & 1 and n > pad_length(order)
            filtered[a] = zero_phase(pdf[a].to_numpy(dtype=np.float64), cutoff, order, pad_left=pos[0] == 0,
                                     pad_right=pos[-1] == n - 1)[own] if ok else None
        return use(pdf[own], filtered)

    return rows.groupBy("recording", "_chunk").applyInPandas(kernel, FILTERED_SCHEMA)


def lowpass_filter(split: DataFrame, cutoffs: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    """Filter every (recording, axis) signal of split_axes output."""
    out = zero_phase_lowpass(split.select("recording", "axis", "pos", "value"), cutoffs,
                             params=params, single_chunk=fits_one_chunk(params))
    return out.select("recording", "axis", "pos", "value", "filtered")


def segment_samples(filtered: DataFrame, size: int = DEFAULT.segment_size) -> DataFrame:
    """Tumbling segments of ``size`` samples per signal, numbered from 0."""
    return filtered.withColumn("segment", F.floor(F.col("pos") / F.lit(size)).cast("long"))


def segment_variance(segmented: DataFrame) -> DataFrame:
    """Sample variance (divisor n - 1) of the filtered values per segment."""
    return segmented.groupBy("recording", "axis", "segment").agg(
        F.count("filtered").alias("n"),
        F.var_samp("filtered").alias("variance"))


def signal_moments(variances: DataFrame) -> DataFrame:
    """Count, mean and sample variance of each signal's segment variances."""
    return variances.groupBy("recording", "axis").agg(
        F.count("variance").alias("n"),
        F.avg("variance").alias("mean"),
        F.var_samp("variance").alias("var"))


def excerpt(current: DataFrame, start: int = 1000, stop: int = 1600, axis: str = "ax") -> DataFrame:
    """Raw rows start <= idx < stop of every recording, before any cleaning.

    idx numbers each recording's current lines from 0 in file order.  The
    lines are counted and then read, so their versions are merged once before.
    """
    rows = materialise(current.select(recording_name("file_path").alias("recording"), "file_path", "line_no",
                                      "time", F.col(axis).alias("value")))
    numbered = number_rows(rows, "idx", 0, keep=(start - 1, stop))
    return numbered.select("recording", "idx", "time", "value")


def raw_vs_filtered(excerpt_rows: DataFrame, cutoffs: DataFrame, axis: str = "ax",
                    start: int = 1000, stop: int = 1600, params: GaitParams = DEFAULT) -> DataFrame:
    """Raw and filtered values of each excerpt, the excerpt filtered alone."""
    sig = excerpt_rows.select(
        "recording", F.lit(axis).alias("axis"),
        (F.col("idx") - F.lit(start)).alias("pos"), "idx", "time", "value",
        F.isnan("value").alias("value_nan"), F.isnan("time").alias("time_nan"))
    out = zero_phase_lowpass(sig, cutoffs, carry=("idx", "time", "value_nan", "time_nan"), params=params.with_(axes=(axis,)),
                             single_chunk=stop - start <= params.chunk_size)
    # pandas doesn't tell NaN from null
    given = [F.when(F.col(f"{c}_nan"), F.lit(float("nan"))).otherwise(F.col(c)).alias(c) for c in ("time", "value")]
    return out.select("recording", "axis", "idx", *given, "filtered")
