"""First-match rule ladders used for segments, scores and classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFM segment rules in match order: (max recency days, min orders, exact orders, segment).
# None means the bound is not checked; the first matching rule wins.
RFM_SEGMENT_RULES = (
    (30, 10, None, "Champions"),
    (30, 5, None, "Loyal Customers"),
    (90, 3, None, "Potential Loyalists"),
    (90, None, 1, "New Customers"),
    (180, None, None, "At Risk"),
    (365, None, None, "Cant Lose Them"),
)
RFM_DEFAULT_SEGMENT = "Lost"

# Score digit bounds for 5, 4, 3 and 2; anything else scores 1.
RECENCY_BOUNDS = (30, 60, 90, 180)          # recency at most this many days
FREQUENCY_BOUNDS = (20, 10, 5, 2)           # at least this many orders
MONETARY_BOUNDS = (5000, 2000, 1000, 500)   # at least this much net spend


def ladder(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """Chained CASE WHEN: the first true condition wins."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def rfm_segment(recency: Column, frequency: Column,
                rules: Sequence[tuple] = RFM_SEGMENT_RULES,
                default: str = RFM_DEFAULT_SEGMENT) -> Column:
    conds = []
    for max_r, min_f, exact_f, name in rules:
        cond = recency <= max_r
        if min_f is not None:
            cond = cond & (frequency >= min_f)
        if exact_f is not None:
            cond = cond & (frequency == exact_f)
        conds.append((cond, name))
    return ladder(conds, default)


def _digit_at_most(value: Column, bounds: Sequence[float]) -> Column:
    return ladder([(value <= b, str(5 - i)) for i, b in enumerate(bounds)], "1")


def _digit_at_least(value: Column, bounds: Sequence[float]) -> Column:
    return ladder([(value >= b, str(5 - i)) for i, b in enumerate(bounds)], "1")


def rfm_score(recency: Column, frequency: Column, monetary: Column,
              recency_bounds: Sequence[float] = RECENCY_BOUNDS,
              frequency_bounds: Sequence[float] = FREQUENCY_BOUNDS,
              monetary_bounds: Sequence[float] = MONETARY_BOUNDS) -> Column:
    """Three digits 1-5 for recency, frequency and monetary value."""
    m_bounds = [F.lit(b).cast("decimal(18,2)") for b in monetary_bounds]
    m_digit = ladder([(monetary >= b, str(5 - i)) for i, b in enumerate(m_bounds)], "1")
    return F.concat(_digit_at_most(recency, recency_bounds),
                    _digit_at_least(frequency, frequency_bounds),
                    m_digit)


def share_class(cumulative: Column, total: Column, cutoffs: Sequence[float] = (0.80, 0.95),
                labels: Sequence[str] = ("A", "B", "C")) -> Column:
    """Pareto class: cumulative <= cutoff * total, compared in exact decimals."""
    rules = []
    for cut, label in zip(cutoffs, labels):
        rules.append((cumulative.cast("decimal(38,4)") <=
                      total.cast("decimal(38,4)") * F.lit(str(cut)).cast("decimal(10,6)"), label))
    return ladder(rules, labels[len(cutoffs)])


def cv_class(n: Column, s: Column, q: Column, cutoffs: Sequence[float] = (0.25, 0.50),
             labels: Sequence[str] = ("X", "Y", "Z")) -> Column:
    """Demand-stability class from exact moments of monthly units.

    With n months, sum S and sum of squares Q, the population CV is
    sqrt(nQ - S^2) / S. CV <= c  <=>  nQ - S^2 <= c^2 S^2, which is compared in
    exact decimals. A non-positive mean gives CV 0, the first class.
    """
    var_n2 = n.cast("decimal(38,0)") * q.cast("decimal(38,0)") - s.cast("decimal(38,0)") * s.cast("decimal(38,0)")
    s2 = s.cast("decimal(38,0)") * s.cast("decimal(38,0)")
    rules = [(s <= 0, labels[0])]
    for cut, label in zip(cutoffs, labels):
        c2 = F.lit(str(cut * cut)).cast("decimal(20,10)")
        rules.append((var_n2.cast("decimal(38,0)") <= (s2 * c2), label))
    return ladder(rules, labels[len(cutoffs)])
