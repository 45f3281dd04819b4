"""A suffix array over many sequences by prefix doubling, with its longest common prefixes. Built-in functions only.

Doubling is due to Manber and Myers (1993). A sequence is a stretch of consecutive ``pos`` under one ``id``, and two
sequences of an id have an unused position between them. No suffix reaches beyond its sequence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestloom.frames import union_all, coalesce_if_tiny
from nestloom.llm.grouping import with_salted_group_aggregates, with_running_aggregate
from nestloom.operators.ordering import RunningAggregate
from nestloom.workspace import materialize

END_OF_SEQUENCE = -1


def rank_block(rank: str) -> Column:
    """Ranks in blocks of a million."""
    return F.shiftright(rank, 20)


def sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Add to each row the ``rank`` of the suffix that starts there: the first array slot that its text fills.

    Rows have ``id``, ``pos``, the ``size`` of their sequence, the number ``remaining`` from here to its end, and a
    ``symbol``. Symbols are the first ranks, so each must lie below the next by its number of rows or more.

    Ranks that tell the first ``step`` symbols apart, paired with those ``step`` places on, tell twice as many apart.
    ``split_at`` is the step that parted a suffix from the next smaller one, or 0 if their first symbols differ.
    A sequence drops out once it is shorter than the step, so late steps handle only the few long ones.
    """

    def with_later_ranks(ranked: DataFrame, step: int) -> DataFrame:
        later = F.lead("rank", step).over(Window.partitionBy("id").orderBy("pos"))
        paired = ranked.withColumn(
            "later", F.when(F.col("remaining") > step, later).otherwise(END_OF_SEQUENCE)
        )
        return coalesce_if_tiny(materialize(paired))

    step, finished = 1, []
    ranked = with_later_ranks(
        symbols.withColumns({"rank": F.col("symbol"), "split_at": F.lit(0)}), step
    )
    longest = ranked.agg(F.max("size")).first()[0] or 0
    while step < longest:
        finished.append(ranked.filter(F.col("size") < step))
        ranked = _refine_ranks(ranked.filter(F.col("size") >= step), step)
        step *= 2
        if step < longest:
            ranked = with_later_ranks(ranked, step)
    return coalesce_if_tiny(materialize(union_all([*finished, ranked]).drop("later")))


def distinct_suffixes(suffixes: DataFrame) -> DataFrame:
    """The earliest row of each rank, with ``lcp``: how many symbols its suffix shares with the next smaller one."""
    others = [name for name in suffixes.columns if name not in ("id", "pos", "rank")]
    earliest = F.min(F.struct("id", "pos", *others)).alias("earliest")
    grouped = suffixes.groupBy("rank").agg(earliest, F.count("*").alias("copies"))
    distinct = coalesce_if_tiny(
        materialize(grouped.select("rank", "earliest.*", "copies"))
    )
    return distinct.join(_compute_lcp(distinct, suffixes), "rank", "left").fillna(
        {"lcp": 0}
    )


def _refine_ranks(ranked: DataFrame, step: int) -> DataFrame:
    """Move each suffix past those of its rank that go on with something smaller. Only counts of pairs are sorted."""
    running = RunningAggregate("sum", F.col("pairs"), "before")
    counted = with_salted_group_aggregates(
        ranked,
        ["rank", "later"],
        ["id", "pos"],
        {"pairs": F.count("*")},
        lambda pairs: with_running_aggregate(
            pairs, ["rank"], rank_block("later"), ["later"], "smaller", running
        ),
    )
    changes = {
        "rank": F.col("rank") + F.coalesce("smaller", F.lit(0)),
        "split_at": F.when(F.col("smaller") > 0, step).otherwise(F.col("split_at")),
    }
    return counted.withColumns(changes).drop("pairs", "smaller")


def _compute_lcp(distinct: DataFrame, symbols: DataFrame) -> DataFrame:
    """``(rank, lcp)`` wherever neighbours in the array begin alike.

    Neighbours parted by a step first differ between that step and twice as far on. Pairs that lay the same two
    sequences side by side, a *diagonal*, share their comparisons: each is compared only up to where the next
    begins, and ends at the first difference after it. A long repeat so costs its length, and not the square.
    """
    smaller = distinct.select(
        (F.col("rank") + F.col("copies")).alias("rank"),
        F.col("id").alias("other_id"),
        F.col("pos").alias("other_pos"),
    )
    diagonal = ["id", "other_id", "shift"]
    pairs = distinct.filter(F.col("split_at") > 0).join(smaller, "rank")
    pairs = pairs.withColumn("shift", F.col("other_pos") - F.col("pos")).select(
        *diagonal, "pos", "rank", "split_at"
    )

    pos, step = F.col("pos"), F.col("split_at")
    stop = F.least(
        pos + 2 * step, F.lead("pos").over(Window.partitionBy(*diagonal).orderBy("pos"))
    )
    probes = pairs.withColumn("stop", stop).filter(F.col("stop") > pos + step)
    probes = probes.select(
        *diagonal, F.explode(F.sequence(pos + step, F.col("stop") - 1)).alias("pos")
    )
    own = symbols.select("id", "pos", "symbol")
    compared = probes.join(own, ["id", "pos"], "left").withColumn(
        "other_pos", pos + F.col("shift")
    )
    compared = compared.join(
        own.toDF("other_id", "other_pos", "other_symbol"),
        ["other_id", "other_pos"],
        "left",
    )
    differences = compared.filter(
        F.coalesce(F.col("symbol") != F.col("other_symbol"), F.lit(True))
    )

    backwards = (
        Window.partitionBy(*diagonal)
        .orderBy(F.desc("pos"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    along = union_all(
        [pairs, differences.select(*diagonal, "pos", pos.alias("differs_at"))]
    )
    measured = along.select(
        "rank", (F.min("differs_at").over(backwards) - pos).alias("lcp")
    )
    return measured.filter(F.col("rank").isNotNull())
