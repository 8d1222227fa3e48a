"""Upper-tail probabilities of the chi-square and F distributions.

Spark SQL has no built-ins for these but bundles Apache Commons Math, which ``reflect`` can call.
Both tails are computed directly rather than as 1 - CDF, so they stay accurate down to 1e-300.
Use them on aggregated rows only: reflection is too slow to run once per payment.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, log1p, reflect, when

# Above this, the beta function's argument is too close to 1 to represent accurately as a double.
_LARGE_DOF = 1e7


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    qualified_name = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(qualified_name, lit(method_name), *args).cast("double")


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic; 1 at zero degrees of freedom."""
    return (
        when(statistic.isNull() | isnan(statistic) | dof.isNull(), None)
        .when((statistic <= 0) | (dof <= 0), 1.0)
        .when(statistic > 10 * dof + 2000, 0.0)
        .otherwise(
            _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
        )
    )


def f_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of an F statistic with (1, ``dof``) degrees of freedom."""
    chi_square_approx = (dof - 0.5) * log1p(statistic / dof)
    return (
        when(statistic.isNull() | isnan(statistic) | dof.isNull() | (dof <= 0), None)
        .when(statistic == math.inf, 0.0)
        .when(dof > _LARGE_DOF, chi_square_tail(chi_square_approx, lit(1)))
        .otherwise(
            _call_special_function(
                "Beta", "regularizedBeta", dof / (dof + statistic), dof / 2, lit(0.5)
            )
        )
    )
