"""Approximate statistics for capacity planning, computed with fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestloom.frames import union_all
from nestloom.functions.timestamps import micros_between, utc_day
from nestloom.model import Collection, Source
from nestloom.operators.selection import only_ids, filter_links_by_ids
from nestloom.operators.skew import most_frequent, salted_join
from nestloom.workspace import materialize

# HyperLogLog with 2^15 registers has a standard error of about 0.6%.
HLL_PRECISION = 15


def estimate_daily_dirty_documents(
    source: Source, collection: Collection, change_events: DataFrame
) -> DataFrame:
    """Estimate the distinct ``documents`` affected per UTC ``feed_day``, and the cumulative ``documents_to_date``.

    Each linked entity's documents are sketched once and merged into every day on which the entity
    changed, so the links of a high-fanout entity are not duplicated for each day.
    """
    changes = materialize(
        change_events.select(
            "source_table", "id", utc_day("received_at").alias("feed_day")
        ).distinct()
    )
    root_ids = collection.root_ids(source)

    def get_changes(table: str) -> DataFrame:
        return changes.filter(F.col("source_table") == table)

    root_changes = only_ids(get_changes(collection.root), "id", root_ids)
    sketches = [
        root_changes.groupBy("feed_day").agg(
            F.hll_sketch_agg("id", HLL_PRECISION).alias("sketch")
        )
    ]
    for table, link in collection.links.items():
        links = source[link.table].select(link.entity_key, link.document_key)
        affected_links = filter_links_by_ids(
            filter_links_by_ids(links, link.entity_key, get_changes(table)),
            link.document_key,
            root_ids,
            like=links,
        )
        entity_sketches = affected_links.groupBy(
            F.col(link.entity_key).alias("id")
        ).agg(F.hll_sketch_agg(link.document_key, HLL_PRECISION).alias("sketch"))
        sketches.append(
            entity_sketches.join(get_changes(table), "id").select("feed_day", "sketch")
        )
    daily_sketches = (
        union_all(sketches)
        .groupBy("feed_day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return daily_sketches.select(
        "feed_day",
        F.hll_sketch_estimate("sketch").alias("documents"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(Window.orderBy("feed_day"))
        ).alias("documents_to_date"),
    )


def estimate_vocabulary_sizes(terms: DataFrame) -> DataFrame:
    """Count ``tokens`` exactly and estimate distinct ``terms`` per field. Field '*' is the collection-level rollup."""
    field_sketches = terms.groupBy("index_name", "field").agg(
        F.count("*").alias("tokens"),
        F.hll_sketch_agg("term", HLL_PRECISION).alias("sketch"),
    )
    return (
        field_sketches.withColumn("field", F.explode(F.array("field", F.lit("*"))))
        .groupBy("index_name", "field")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("terms"),
        )
    )


def find_hot_ids(change_events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all ids with at least ``min_share`` of their table's change events, and none with less than half of that.

    The frequent-items sketch has an error below a tenth of ``min_share``, so a midpoint threshold separates the two.
    """
    threshold = 0.75 * min_share
    top_ids = most_frequent(
        "id", math.ceil(2 / min_share), tracked=math.ceil(40 / min_share)
    )
    return (
        change_events.groupBy("source_table")
        .agg(top_ids.alias("top"), F.count("*").alias("table_notices"))
        .select("source_table", F.inline("top").alias("id", "notices"), "table_notices")
        .filter(F.col("notices") >= threshold * F.col("table_notices"))
    )


def estimate_delay_quantiles(
    change_events: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of change event delivery delay per table, with a rank error of at most 1/``accuracy``.

    The sketch stores doubles, which lose precision on centuries-long delays, so each estimate is joined
    back to an observed delay.
    """
    delays = (
        change_events.filter(F.col("modified").isNotNull())
        .select(
            "change_id",
            "source_table",
            micros_between("modified", "received_at").alias("delay"),
        )
        .withColumn("estimate", F.col("delay").cast("double"))
    )
    quantiles = F.percentile_approx(
        "estimate", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates = materialize(
        delays.distinct()
        .groupBy("source_table")
        .agg(
            F.count("*").alias("notices"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "source_table", "notices", F.explode("quantiles").alias("pct", "estimate")
        )
    )
    matched = salted_join(delays, estimates, ["estimate", "source_table"])
    return matched.groupBy("source_table", "pct", "notices").agg(
        F.min("delay").alias("delay_micros")
    )
