"""Sessionize offenses into episodes by address, based on the gap between event dates.

A late-arriving row can merge two episodes, which requires a retraction that session windows cannot emit. Episodes are
therefore stored as an append-only changelog: each batch appends its new episodes and retracts the ones they replace
by negating their counts. Existing rows are never rewritten, and only those for the batch's addresses are processed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blottermap.functions.parsing import clean_text
from blottermap.operators.marts import daily_totals
from blottermap.operators.staging import stage_offenses
from blottermap.storage.scratch import write_scratch_table
from blottermap.storage.warehouse import Change, Table, Warehouse
from blottermap.streaming.runner import start_stream

EPISODE_LOG = Table("address_episode_log")
EPISODE_KEY = ["address", "first_date", "last_date"]
MAX_GAP_DAYS = 7

# Maximum number of addresses to push down as an IN filter, which lets Parquet skip pages of the sorted changelog.
MAX_LISTED_ADDRESSES = 500


def track_address_episodes(
    offenses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the changelog used by ``read_current_episodes``."""
    staged = stage_offenses(offenses, keep=("address",))
    events = staged.select(
        clean_text(F.col("address")).alias("address"), "event_date", "offense_count"
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [
            EPISODE_LOG.append(
                compute_changelog(warehouse.read(EPISODE_LOG.name), batch_df)
            )
        ]

    warehouse.create_if_missing(EPISODE_LOG.name, build_daily_episodes(events).schema)
    return start_stream(events, warehouse, EPISODE_LOG.name, build_changes, every=every)


def read_current_episodes(warehouse: Warehouse) -> DataFrame:
    """Return one row per current episode, including those still open."""
    return _compute_net_changes(warehouse.read(EPISODE_LOG.name))


def compact_episodes(warehouse: Warehouse) -> None:
    """Compact the changelog to the current episodes, sorted by address. Run periodically while the stream is idle."""
    warehouse.commit(
        [EPISODE_LOG.replace(read_current_episodes(warehouse).orderBy("address"))]
    )


def compute_changelog(changelog: DataFrame, events: DataFrame) -> DataFrame:
    """Compute a batch's changelog entries. The changelog is shuffled only if the batch is too large to broadcast."""
    daily_episodes = write_scratch_table(build_daily_episodes(events), "days")
    addresses = [
        row.address
        for row in daily_episodes.select("address")
        .distinct()
        .take(MAX_LISTED_ADDRESSES + 1)
    ]
    if len(addresses) <= MAX_LISTED_ADDRESSES:
        existing = _compute_net_changes(
            changelog.filter(F.col("address").isin(addresses))
        )
    else:
        existing = _compute_net_changes(
            changelog.join(daily_episodes, "address", "left_semi")
        )
    retractions = existing.select(*EPISODE_KEY, -F.col("row_count"), -F.col("total"))
    return _compute_net_changes(
        merge_episodes(existing.union(daily_episodes)).union(retractions)
    ).sortWithinPartitions("address")


def build_daily_episodes(events: DataFrame) -> DataFrame:
    """Aggregate events into one episode per address and event date, limiting even hot keys to one row per day."""
    daily_df = daily_totals(events, "address")
    return daily_df.selectExpr(
        "address",
        "event_date as first_date",
        "event_date as last_date",
        "row_count",
        "total",
    )


def merge_episodes(episodes: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge each address's episodes that overlap or are at most ``max_gap_days`` apart. Merge order does not matter."""
    address_window = Window.partitionBy("address").orderBy("first_date", "last_date")
    prev_max_date = F.max("last_date").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.datediff("first_date", prev_max_date) <= max_gap_days
    return (
        episodes.withColumn(
            "start", F.when(is_within_gap, None).otherwise(F.col("first_date"))
        )
        .withColumn("first_date", F.max("start").over(address_window))
        .groupBy("address", "first_date")
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("row_count").alias("row_count"),
            F.sum("total").alias("total"),
        )
    )


def _compute_net_changes(changelog: DataFrame) -> DataFrame:
    net_totals = changelog.groupBy(EPISODE_KEY).agg(
        F.sum("row_count").alias("row_count"), F.sum("total").alias("total")
    )
    return net_totals.filter("row_count != 0")
