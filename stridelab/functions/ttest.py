"""Student's two-sample t-test as Spark column expressions.

The two-sided tail is the regularised incomplete beta I_x(dof/2, 1/2) at
x = dof / (dof + t^2), evaluated directly (not as 1 - cdf) so that tiny
p-values keep their relative accuracy.  It is computed in the JVM by
Apache Commons Math, which ships with Spark, through ``java_method``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta I_x(a, b); null when any input is null."""
    call = F.call_function(
        "java_method", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    d = dof.cast("double")
    x = d / (d + t * t)
    return F.when(t.isNotNull() & (d > 0), incomplete_beta(x, d / F.lit(2.0), F.lit(0.5)))


def normal_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal value; null if it is null."""
    call = F.call_function("java_method", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                           (F.abs(z) / F.sqrt(F.lit(2.0))).cast("double"))
    return F.when(z.isNotNull(), call.cast("double"))


def pooled_ttest(n_a: Column, mean_a: Column, var_a: Column,
                 n_b: Column, mean_b: Column, var_b: Column) -> dict[str, Column]:
    """dof, t_stat and p_value of the pooled-variance test from moments.

    t and p are null when a side has fewer than two observations or the
    pooled variance is zero.  Swapping the sides negates t and keeps p.
    """
    na = n_a.cast("double")
    nb = n_b.cast("double")
    dof = (n_a + n_b - F.lit(2)).cast("long")
    valid = (n_a >= 2) & (n_b >= 2)
    sp2 = F.when(valid, ((na - 1) * var_a + (nb - 1) * var_b) / (na + nb - 2))
    se = F.sqrt(sp2 * (F.lit(1.0) / na + F.lit(1.0) / nb))
    t = F.when(valid & (sp2 > 0), (mean_a - mean_b) / se)
    return {"dof": dof, "t_stat": t, "p_value": two_sided_p(t, dof)}
