"""Ordered running aggregates per key, with hot keys split across tasks.

Rows are shuffled once, by key and slice, and aggregated with a regular window function. For split
keys, each slice is also reduced to one summary row. A second, small window over the summaries
computes each slice's prefix aggregate, which is then merged with the slice's own running values.

For large inputs the partition count grows to keep task size bounded, regardless of the session's
shuffle partition setting.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct
from pyspark.sql.internal import InternalFunction

from gaugeflow.plans.folds import Fold
from gaugeflow.plans.slices import SLICE, Slices, quote_columns
from gaugeflow.schemas import schema_to_ddl
from gaugeflow.session import TASK_ROWS, defaults_applied, get_setting

_END = "_end"

# Past 128 keys, Spark falls back to sort-based aggregation to collect lists anyway, and the
# fallback stores an extra copy of each key.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


class Scanner(Protocol):
    """Interface for running aggregates: ``running`` in batch, ``MicroBatch.scan`` in streaming."""

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        /,
        **folds: Fold,
    ) -> DataFrame: ...


def running(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **folds: Fold
) -> DataFrame:
    """Add one running aggregate column per fold, partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be unique within a key. With no keys, the folds run over the whole input.

        running(readings, ["sensor_id"], ["seq"], n=row_count(), peak=maximum("temperature"))
    """
    return Scan(rows, keys, order, folds).per_row()


class Scan:
    """An ordered prefix scan. It can resume from ``start``, an earlier scan's ``per_key`` state.

    ``share`` caches the intermediate result used by both ``per_key`` and ``per_row``. This is
    normally the summaries, one per key and slice. If a fold has no ``grouped`` form, the windowed
    rows are cached instead and the summaries are extracted from them. Callers that would cache
    ``per_row`` anyway should set ``cache_rows``, which saves a pass over the input.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        folds: Mapping[str, Fold],
        share: Callable[[DataFrame], DataFrame] | None = None,
        cache_rows: bool = False,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._folds = dict(folds)
        self._rows, self._slice_key = rows, [*keys, SLICE]
        self._columns = quote_columns(
            [name for name in rows.columns if name not in folds]
        )
        self._slices = Slices.plan(
            rows, keys, order, get_setting(rows.sparkSession, TASK_ROWS)
        )
        value_exprs = self._each(lambda _, fold: fold.value)
        self._entries = self._slices.label(
            rows.selectExpr(*self._columns, *value_exprs)
        )
        self._share = share or (lambda df: df)
        self._folded_from: dict[DataFrame | None, DataFrame] = {}
        self._caches_ends = cache_rows and share is not None and not keys
        self._ends_from: dict[DataFrame | None, DataFrame] = {}
        self._summaries = None
        if not cache_rows and all(fold.grouped for fold in folds.values()):
            summaries = self._aggregate(self._in_reach(), self._slice_key, self._order)
            with defaults_applied(
                rows.sparkSession, _SORT_AGGREGATE_CONF if self.keeps_rows else {}
            ):
                self._summaries = self._share(summaries)

    @property
    def keeps_rows(self) -> bool:
        """Whether ``per_key`` stores values from each key's latest rows, not just totals."""
        return any(fold.reach for fold in self._folds.values())

    def key_schema(self) -> str:
        """Return the schema of ``per_key`` as a DDL string."""
        return schema_to_ddl(
            self._entries.select(*quote_columns([*self._keys, *self._folds]))
        )

    def keys(self) -> DataFrame:
        """Return the input keys, possibly with duplicates."""
        return (self._entries if self._summaries is None else self._summaries).select(
            *self._keys
        )

    def per_key(self, start: DataFrame | None = None) -> DataFrame:
        """Return each key's final aggregates over its ``start`` state and all its rows."""
        reduce = self._fold_sorted if self._summaries is None else self._aggregate
        return reduce(self._stretches(start), self._keys, [SLICE])

    def per_row(self, start: DataFrame | None = None) -> DataFrame:
        """Return the input rows with their running aggregates."""
        rows = self._folded(start).drop(_END)
        if start is not None:
            rows = rows.filter(col(self._order[0]).isNotNull())
        if not self._slices.cuts:
            return rows.drop(SLICE)

        join_condition = " AND ".join(
            f"{key} <=> _before.{key}" for key in quote_columns(self._slice_key)
        )
        merge_exprs = self._each(
            lambda name, fold: fold.combined.format(
                earlier=f"_before.{name}", later=name
            )
        )
        # Safe to broadcast: one row per slice of a split key, and Slices.plan caps the slice count.
        prefixes = broadcast(self._carried(start).selectExpr("struct(*) AS _before"))
        return rows.join(prefixes, expr(join_condition), "left").selectExpr(
            *self._columns, *merge_exprs
        )

    def _folded(self, start: DataFrame | None) -> DataFrame:
        """Compute running aggregates per slice. A slice's last row may also store its summary."""
        if start in self._folded_from:
            return self._folded_from[start]
        window = _window_spec_sql(self._slice_key, self._order)
        columns = [
            *self._columns,
            SLICE,
            *self._each(lambda name, fold: fold.over(name, window)),
        ]
        entries = self._slices.spread(self._headed(start), self._keys)
        if self._summaries is not None:
            return entries.selectExpr(*columns)

        row_values = f"struct({', '.join(quote_columns(self._folds))})"
        rows = entries.selectExpr(
            *columns,
            f"if(lead(false, 1, true) OVER ({window}), {row_values}, NULL) AS {_END}",
        )
        totals = self._each(
            lambda name, fold: (
                name
                if fold.includes_row
                else fold.combined.format(earlier=name, later=f"{_END}.{name}")
            )
        )
        summary = expr(f"if({_END} IS NULL, NULL, struct({', '.join(totals)}))")
        self._folded_from[start] = self._share(rows.withColumn(_END, summary))
        return self._folded_from[start]

    def _headed(self, start: DataFrame | None) -> DataFrame:
        """Union the entries with the ``start`` state.

        State rows have null order columns, so they sort first and no join is needed.
        """
        if start is None:
            return self._entries
        state_rows = start.withColumn(SLICE, lit(0))
        return self._entries.unionByName(state_rows, allowMissingColumns=True)

    def _stretches(self, start: DataFrame | None) -> DataFrame:
        """Return partial aggregates for each key's consecutive row ranges, indexed by slice ID."""
        if self._summaries is None:
            return self._ends(start)
        if start is None:
            return self._summaries
        return self._summaries.unionByName(start.withColumn(SLICE, lit(-1)))

    def _ends(self, start: DataFrame | None) -> DataFrame:
        """Extract each slice's summary from its last windowed row."""
        if start not in self._ends_from:
            last_rows = self._folded(start).filter(f"{_END} IS NOT NULL")
            summaries = last_rows.select(*self._slice_key, f"{_END}.*")
            # With no keys, Slices.plan caps the summary count and one task merges them anyway.
            self._ends_from[start] = (
                self._share(summaries).coalesce(1) if self._caches_ends else summaries
            )
        return self._ends_from[start]

    def _carried(self, start: DataFrame | None) -> DataFrame:
        """Compute the exclusive prefix aggregates for each slice of a split key."""
        window = _window_spec_sql(self._keys, [SLICE])
        prefix_exprs = self._each(lambda name, fold: fold.before().over(name, window))
        split_summaries = self._stretches(start).filter(self._slices.is_split)
        return split_summaries.selectExpr(
            *quote_columns(self._slice_key), *prefix_exprs
        )

    def _aggregate(
        self, entries: DataFrame, group_cols: list[str], order: list[str]
    ) -> DataFrame:
        """Reduce to one row per group, with partial aggregation before the shuffle."""
        return entries.groupBy(*group_cols).agg(*_aggregate_columns(self._folds, order))

    def _fold_sorted(
        self, entries: DataFrame, group_cols: list[str], order: list[str]
    ) -> DataFrame:
        """Reduce to one row per group, aggregating in exactly the same order as ``per_row``."""
        window = _window_spec_sql(group_cols, order)
        window_exprs = self._each(
            lambda name, fold: replace(fold, includes_row=True).over(name, window)
        )
        is_last = f"lead(false, 1, true) OVER ({window}) AS _is_last"
        windowed = entries.selectExpr(
            *quote_columns(group_cols), *window_exprs, is_last
        )
        return windowed.filter("_is_last").drop("_is_last")

    def _in_reach(self) -> DataFrame:
        """Return the entries, pre-aggregated per slice if any fold has a bounded lookback.

        Bounded folds would otherwise collect every row. A single aggregation, which starts
        map-side, keeps each slice's latest rows for those folds and reduces the others.
        """
        bounded = {name: fold for name, fold in self._folds.items() if fold.reach}
        if not bounded:
            return self._entries
        unbounded = {name: fold for name, fold in self._folds.items() if not fold.reach}
        value_exprs = (expr(fold.value).alias(name) for name, fold in bounded.items())
        lookback = max(fold.reach for fold in bounded.values())
        latest_rows = InternalFunction.collect_top_k(
            struct(*self._order, *value_exprs), lookback, False
        )
        # Aggregate the raw input rows, since the entries are much wider and cost more to sort.
        per_slice = (
            self._slices.label(self._rows)
            .groupBy(*self._slice_key)
            .agg(
                latest_rows.alias("_newest"),
                *_aggregate_columns(unbounded, self._order, of_rows=True),
            )
        )
        for name, fold in bounded.items():
            latest = f"_newest[0].`{name}`"
            older = f"slice(_newest.`{name}`, 2, {lookback})"
            merge_expr = fold.combined.format(earlier="_earlier", later="_later")
            merged = expr(
                f"aggregate({older}, {latest}, (_later, _earlier) -> {merge_expr})"
            )
            per_slice = per_slice.withColumn(name, merged)
        return per_slice.withColumns(
            {name: col("_newest")[0][name] for name in self._order}
        )

    def _each(self, build_sql: Callable[[str, Fold], str]) -> list[str]:
        """Build one aliased SQL expression per fold."""
        return [
            f"{build_sql(f'`{name}`', fold)} AS `{name}`"
            for name, fold in self._folds.items()
        ]


def _aggregate_columns(
    folds: Mapping[str, Fold], order: Sequence[str], of_rows: bool = False
) -> list[Column]:
    """Build aggregates over precomputed fold values, or over raw rows if ``of_rows`` is set."""
    # Ordering by a single column instead of a struct keeps the aggregation hash-based.
    sort_key = (
        f"`{order[0]}`"
        if len(order) == 1
        else f"struct({', '.join(quote_columns(order))})"
    )
    return [
        expr(
            fold.grouped.format(
                x=f"({fold.value})" if of_rows else f"`{name}`", position=sort_key
            )
        ).alias(name)
        for name, fold in folds.items()
    ]


def _window_spec_sql(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(quote_columns(partition_cols))} "
        if partition_cols
        else ""
    )
    return f"{partition_by}ORDER BY {', '.join(quote_columns(order))}"
