"""Running aggregates that can be computed over separate row ranges and then merged.

Each constructor takes a SQL expression over the input columns. Nulls are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Fold:
    """An associative aggregate defined by SQL templates.

    ``value`` is one row's contribution. It has the same type as the result, so the same templates
    apply to rows, slices and saved state. ``windowed`` aggregates ``{x}`` over an ordered
    ``{frame}``, and ``combined`` merges an ``{earlier}`` partial result with a ``{later}`` one.
    The optional ``grouped`` aggregates unsorted rows using their ``{position}``, which allows
    partial aggregation before a shuffle. ``reach``, if set, is the lookback in rows; rows beyond
    it are not passed to the aggregate.
    """

    value: str
    windowed: str
    combined: str
    grouped: str | None = None
    reach: int | None = None
    includes_row: bool = True

    def before(self) -> Fold:
        """Return a copy of this fold that excludes the current row."""
        return replace(self, includes_row=False)

    def over(self, column: str, window: str) -> str:
        """Return the SQL for the running aggregate of ``column`` over ``window``."""
        frame_end = "CURRENT ROW" if self.includes_row else "1 PRECEDING"
        frame = f"({window} ROWS BETWEEN {self.reach or 'UNBOUNDED'} PRECEDING AND {frame_end})"
        return self.windowed.format(x=column, frame=frame)


_NULL_SAFE_SUM_SQL = "coalesce({earlier} + {later}, {earlier}, {later})"


def total(expr: str) -> Fold:
    """Build a running integer sum."""
    return Fold(
        f"bigint({expr})", "sum({x}) OVER {frame}", _NULL_SAFE_SUM_SQL, "sum({x})"
    )


def row_count() -> Fold:
    """Build a running row count."""
    return total("1")


def ordered_sum(expr: str) -> Fold:
    """Build a running sum of doubles.

    Values are added in order so that ``before()`` reproduces the previous sum bit for bit.
    """
    return Fold(f"double({expr})", "sum({x}) OVER {frame}", _NULL_SAFE_SUM_SQL)


def maximum(expr: str) -> Fold:
    """Build a running maximum. Use a struct to keep other fields from the same row."""
    return Fold(
        expr, "max({x}) OVER {frame}", "greatest({earlier}, {later})", "max({x})"
    )


def lowest(expr: str) -> Fold:
    """Build a running minimum. Use a struct to keep other fields from the same row."""
    return Fold(expr, "min({x}) OVER {frame}", "least({earlier}, {later})", "min({x})")


def earliest(expr: str) -> Fold:
    """Build a fold that returns the first non-null value."""
    return Fold(
        expr,
        "first({x}, true) OVER {frame}",
        "coalesce({earlier}, {later})",
        "min_by({x}, {position}) FILTER (WHERE {x} IS NOT NULL)",
    )


def latest(expr: str) -> Fold:
    """Build a fold that returns the last non-null value."""
    return Fold(
        expr,
        "last({x}, true) OVER {frame}",
        "coalesce({later}, {earlier})",
        "max_by({x}, {position}) FILTER (WHERE {x} IS NOT NULL)",
    )


def previous(expr: str) -> Fold:
    """Build a fold that returns the last non-null value before the current row."""
    return latest(expr).before()


def last_n(expr: str, length: int) -> Fold:
    """Build a fold that collects the values of the last ``length`` rows, oldest first."""
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")

    def tail_sql(array_expr: str) -> str:
        return f"reverse(slice(reverse({array_expr}), 1, {length}))"

    return Fold(
        f"if(({expr}) IS NULL, array(), array({expr}))",
        tail_sql("flatten(collect_list({x}) OVER {frame})"),
        "coalesce(" + tail_sql("concat({earlier}, {later})") + ", {later})",
        tail_sql(
            "flatten(sort_array(collect_list(struct({position} AS at, {x} AS part))"
            " FILTER (WHERE {x} IS NOT NULL)).part)"
        ),
        reach=length,
    )
