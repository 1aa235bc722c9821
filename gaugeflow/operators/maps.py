"""Per-key map state that rows read, write and clear in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnan, isnotnull

from gaugeflow.plans.folds import previous, total
from gaugeflow.plans.scan import Scanner, running

_ORDER_COLUMNS = ("event_id", "event_type", "value")


def compute_map_accesses(
    events: DataFrame,
    clear_event_type: str,
    *,
    scans: Callable[..., Scanner] = lambda name, epoch=None: running,
    share: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each event's previous map value and the map size before and after the event.

    Each user has a map from event type to value. An event of ``clear_event_type`` clears the map.
    Any other event upserts its value, or is dropped if the value is null or NaN.

    The map is never materialized. Each entry is tagged with an epoch (the number of preceding
    clears) and is treated as deleted in later epochs, so the cost of a clear does not depend on
    the map size.
    """
    is_clear = col("event_type") == clear_event_type
    valid_df = events.dropna(subset=["user_id", "event_type"]).filter(
        is_clear | (isnotnull("value") & ~isnan("value"))
    )
    flagged_df = valid_df.select("user_id", *_ORDER_COLUMNS, is_clear.alias("clears"))
    counted_df = scans("epochs")(
        flagged_df, ["user_id"], _ORDER_COLUMNS, epoch=total("clears")
    )
    epoch_df = share(counted_df.withColumn("epoch", expr("epoch - int(clears)")))

    prev_entry = previous("if(clears, NULL, struct(epoch, value))")
    lag_df = scans("entries")(
        epoch_df, ["user_id", "event_type"], _ORDER_COLUMNS, entry=prev_entry
    )
    lag_df = lag_df.withColumn(
        "previous_value", expr("if(entry.epoch = epoch, entry.value, NULL)")
    )
    is_insert = "NOT clears AND previous_value IS NULL"
    # Break ties on previous_value: the duplicate without one came first, and nulls sort first.
    order_by = [*_ORDER_COLUMNS, "previous_value"]
    lag_df = share(lag_df.drop("entry"))
    sizes_df = scans("sizes", epoch="epoch")(
        lag_df, ["user_id", "epoch"], order_by, size=total(is_insert)
    )
    return sizes_df.selectExpr(
        "event_id",
        "user_id",
        "event_type",
        "previous_value",
        f"int(size - int({is_insert})) AS size_before",
        "int(if(clears, 0, size)) AS size_after",
    )
