"""The interpolated trigram score.

For a trigram w1 w2 w3 with counts N3 = c(w1 w2 w3), N2 = c(w2 w3), N1 = c(w3),
C2 = c(w1 w2), C1 = c(w2) (or c(w3) in the as-coded variant) and the corpus
size C0::

    k3 = (ln(N3 + 1) + 1) / (ln(N3 + 1) + 2)
    k2 = (ln(N2 + 1) + 1) / (ln(N2 + 1) + 2)
    P  = k3*N3/C2 + (1 - k3)*k2*N2/C1 + (1 - k3)*(1 - k2)*N1/C0

This is the weighting of Thede and Harper's second-order HMM (ACL 1999).
Scores are not normalised per context.  Logs of non-positive numbers and
divisions by zero give NULL, which the range filter then drops, as NaN is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ranks compare probabilities rounded to this many decimals so that the last
# bits of floating-point evaluation order cannot reorder near-equal scores.
RANK_DECIMALS = 9


def weight(count: Column) -> Column:
    """(ln(n + 1) + 1) / (ln(n + 1) + 2); in [0.5, 1) for counts of 0 or more."""
    log_term = F.log(count.cast("double") + F.lit(1.0))
    return (log_term + F.lit(1.0)) / (log_term + F.lit(2.0))


def probability(k3: Column, k2: Column, n3: Column, n2: Column, n1: Column,
                c2: Column, c1: Column, c0: Column) -> Column:
    """The blended trigram, bigram and unigram estimate."""
    one = F.lit(1.0)
    tri = F.try_divide(k3 * n3.cast("double"), c2.cast("double"))
    bi = F.try_divide((one - k3) * k2 * n2.cast("double"), c1.cast("double"))
    uni = F.try_divide((one - k3) * (one - k2) * n1.cast("double"), c0.cast("double"))
    return tri + bi + uni


def in_unit_range(p: Column) -> Column:
    """True for 0 <= p <= 1; NULL and NaN are not in range."""
    return F.coalesce((p >= 0.0) & (p <= 1.0) & ~F.isnan(p), F.lit(False))


def rank_key(p: Column) -> Column:
    return F.round(p, RANK_DECIMALS)
