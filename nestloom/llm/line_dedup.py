"""Deleting later copies of repeated runs of lines, found with a suffix array. Built-in functions only.

This is the exact-substring method of Lee et al., "Deduplicating Training Data Makes Language Models
Better" (2022), with whole lines as the symbols.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestloom.frames import (
    repartition_small_file,
    union_all,
    coalesce_if_tiny,
    make_unique_name,
)
from nestloom.llm.grouping import with_salted_group_aggregates, with_running_aggregate
from nestloom.llm.rows import deduplicate_by_key
from nestloom.llm.suffix_array import distinct_suffixes, rank_block, sort_suffixes
from nestloom.operators.ordering import RunningAggregate
from nestloom.workspace import keeps_only_result, materialize

# Some twenty words: too long to recur by chance, and shorter than any passage of fifty.
MIN_CHARS = 100
# Two documents may share a shorter run by chance. In more, it is boilerplate.
MIN_BOILERPLATE_DOCUMENTS = 3
MAX_BROADCAST_RUNS = 500_000


@keeps_only_result
def repeated_runs(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_BOILERPLATE_DOCUMENTS,
) -> DataFrame:
    """The maximal stretches of lines that are later copies: ``(doc_id, first_line, n_lines)``, with lines from 0.

    A line is a later copy if it lies in a run of whole lines that also starts earlier: in a document with a smaller
    id, or higher up in its own. So that chance repeats and paragraph breaks stay, a run under ``min_chars`` must
    hold more than white space, and either occur in ``min_documents`` documents or be the whole text of both.

    Lines end at line feeds, are compared as they are, by a 128-bit hash, and count one more character than they
    have. A null text has no lines. Rows without an id are left out, rows that share an id count once, with the
    smallest text, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("string"))
    texts = deduplicate_by_key(texts, "id", "text")
    lines = coalesce_if_tiny(materialize(_find_repeated_lines(texts)))
    suffixes = sort_suffixes(_build_sequences(lines.drop("blank"), min_chars))
    distinct = coalesce_if_tiny(materialize(distinct_suffixes(suffixes)))

    # A suffix that equals an earlier one is a copy to its end. The others may still begin like an earlier one.
    equal = suffixes.filter("long_enough").join(distinct, ["id", "pos"], "left_anti")
    long = [
        equal.select("id", "pos", F.col("remaining").alias("depth")),
        _find_duplicate_prefixes(distinct),
    ]
    return _merge_spans(
        union_all(
            [
                *long,
                _find_duplicate_boilerplate(lines, min_documents),
                _find_duplicate_short_texts(texts, min_chars),
            ]
        )
    )


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    count_as: str = "lines_removed",
    min_documents: int = MIN_BOILERPLATE_DOCUMENTS,
) -> DataFrame:
    """The documents without their :func:`repeated_runs`, and with the number of lines lost in ``count_as``.

    A text that loses all its lines becomes empty, and a null text stays null. ``n_chars`` is brought up to date
    if there is such a column. A column named like ``count_as`` is replaced, and all others pass unchanged.

    Up to ``BROADCAST_RUNS`` runs are broadcast, so that no text moves. Beyond that, the texts are shuffled once.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    key, removed, lines = (
        make_unique_name(name, [*documents.columns, count_as])
        for name in ("key", "removed", "lines")
    )
    runs = repeated_runs(documents, min_chars, min_documents)
    cuts = runs.groupBy(F.col("doc_id").alias(key)).agg(
        F.collect_list(F.array("first_line", "n_lines")).alias(removed)
    )
    if runs.count() <= MAX_BROADCAST_RUNS:
        cuts = F.broadcast(cuts)

    is_cut = F.col(removed).isNotNull()
    places = F.flatten(
        F.transform(removed, lambda run: F.sequence(run[0], run[0] + run[1] - 1))
    )
    joined = documents.join(cuts, F.col("doc_id") == F.col(key), "left").withColumn(
        removed, places
    )
    joined = joined.withColumn(lines, F.when(is_cut, F.split("text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed))
    text = F.array_join(F.transform(kept, lambda place: F.col(lines)[place]), "\n")
    edited = joined.withColumn("text", F.when(is_cut, text).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        edited = edited.withColumn(
            "n_chars", F.when(is_cut, length).otherwise(F.col("n_chars"))
        )
    return edited.withColumn(
        count_as, F.when(is_cut, F.size(removed)).otherwise(0)
    ).drop(key, removed, lines)


def _find_repeated_lines(texts: DataFrame) -> DataFrame:
    """``(id, pos, chars, blank, symbol)`` of each line that occurs more than once. No repeat holds any other line."""
    lines = repartition_small_file(texts).select(
        "id", F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    facts = {
        "hash": F.xxhash64("line"),
        "check": F.xxhash64(F.lit(1), "line"),
        "chars": F.length("line") + 1,
    }
    hashed = coalesce_if_tiny(
        materialize(
            lines.withColumns(facts | {"blank": _is_blank("line")}).drop("line")
        )
    )

    def numbered(counted: DataFrame) -> DataFrame:
        repeated = counted.filter(F.col("copies") > 1)
        running = RunningAggregate("sum", F.col("copies"), "before")
        return with_running_aggregate(
            repeated, [], F.shiftright("hash", 50), ["hash", "check"], "symbol", running
        )

    named = with_salted_group_aggregates(
        hashed, ["hash", "check"], ["id", "pos"], {"copies": F.count("*")}, numbered
    )
    return named.select(
        "id", "pos", "chars", "blank", F.coalesce("symbol", F.lit(0)).alias("symbol")
    )


def _build_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Form sequences from unbroken stretches of repeated lines, and drop those too short to hold a run.

    The shortest run that starts at a line has ``fewest`` lines. A run of more than ``most`` is covered by
    that one and by runs that start on later lines.
    """
    in_document = Window.partitionBy("id").orderBy("pos")
    in_sequence = Window.partitionBy("id", "sequence")
    in_order = in_sequence.orderBy("offset")
    placed = lines.withColumns(
        {
            "sequence": F.col("pos") - F.row_number().over(in_document),
            "offset": F.sum("chars").over(in_document) - F.col("chars"),
        }
    )
    measured = placed.withColumns(
        {
            "size": F.count("*").over(in_sequence),
            "total": F.sum("chars").over(in_sequence),
            "remaining": F.max("pos").over(in_sequence) - F.col("pos") + 1,
            "long_enough": F.max(F.col("offset") + F.col("chars")).over(in_sequence)
            - F.col("offset")
            >= min_chars,
            "fewest": F.count("*")
            .over(in_order.rangeBetween(0, min_chars - 1))
            .cast("int"),
        }
    )
    bounded = measured.withColumn("most", 1 + F.lead("fewest", 1, 0).over(in_order))
    return bounded.filter(F.col("total") >= min_chars).drop(
        "chars", "sequence", "offset", "total"
    )


def _find_duplicate_prefixes(distinct: DataFrame) -> DataFrame:
    """``(id, pos, depth)`` for each suffix whose first ``depth`` lines also start at an earlier place.

    The suffixes that share those lines are one interval of the array, which opens where ``lcp`` is below the depth.
    """
    rows = distinct.filter("long_enough").select(
        "rank",
        "lcp",
        F.struct("id", "pos").alias("place"),
        F.explode(F.sequence("fewest", "most")).alias("depth"),
    )
    opening = F.when(F.col("lcp") < F.col("depth"), F.col("rank"))
    last_opening = RunningAggregate("max", opening, "before")
    rows = with_running_aggregate(
        rows, ["depth"], rank_block("rank"), ["rank"], "opened", last_opening
    )
    rows = coalesce_if_tiny(
        materialize(
            rows.select(
                "place", "depth", F.coalesce(opening, "opened").alias("interval")
            )
        )
    )
    rows = with_salted_group_aggregates(
        rows, ["depth", "interval"], ["place"], {"earliest": F.min("place")}
    )
    return rows.filter(F.col("place") != F.col("earliest")).select("place.*", "depth")


def _find_duplicate_boilerplate(lines: DataFrame, min_documents: int) -> DataFrame:
    """``(id, pos, depth)`` for each line in a later copy of a run, however short, that ``min_documents`` hold.

    Each part of such a copy is one too. So it is enough to count the shortest runs that hold a line and some
    text: the line itself or, if it is blank, the stretch up to the nearest text on either side.
    """
    runs = _label_runs_from_nonblank(lines, 1).union(
        _label_runs_from_nonblank(lines, -1).filter(F.col("distance") != 0)
    )
    runs = coalesce_if_tiny(materialize(runs))
    counted = with_salted_group_aggregates(
        runs,
        ["text_symbol", "distance", "shape"],
        ["place"],
        {"documents": F.count_distinct("place.id"), "earliest": F.min("place")},
        lambda groups: groups.filter(F.col("documents") >= min_documents),
    )
    return counted.filter(F.col("place") != F.col("earliest")).select(
        "place.*", F.lit(1).alias("depth")
    )


def _label_runs_from_nonblank(lines: DataFrame, direction: int) -> DataFrame:
    """Name the unbroken run that leads to each line from the nearest line of text, downwards (1) or upwards (-1)."""
    onwards = F.col("pos") * direction
    distance = F.col("pos") - F.col("text_pos")
    text_pos = F.last(F.when(~F.col("blank"), F.col("pos")), ignorenulls=True)
    in_run = Window.partitionBy("id", "text_pos").orderBy(onwards)
    runs = lines.withColumn(
        "text_pos", text_pos.over(Window.partitionBy("id").orderBy(onwards))
    ).select(
        F.struct("id", "pos").alias("place"),
        F.first("symbol").over(in_run).alias("text_symbol"),
        distance.alias("distance"),
        F.bit_xor(F.xxhash64("symbol", distance)).over(in_run).alias("shape"),
        (F.row_number().over(in_run) == F.abs(distance) + 1).alias("unbroken"),
    )
    return runs.filter("unbroken").drop("unbroken")


def _find_duplicate_short_texts(texts: DataFrame, min_chars: int) -> DataFrame:
    """``(id, pos, depth)`` for each text under ``min_chars`` that is, as a whole, the text of a smaller id."""
    short = texts.filter((F.length("text") + 1 < min_chars) & ~_is_blank("text"))
    grouped = with_salted_group_aggregates(
        coalesce_if_tiny(materialize(short)),
        ["text"],
        ["id"],
        {"earliest": F.min("id")},
    )
    copies = grouped.filter(F.col("id") != F.col("earliest"))
    return copies.select(
        "id", F.lit(0).alias("pos"), F.size(F.split("text", "\n")).alias("depth")
    )


def _is_blank(text: str) -> Column:
    return ~F.col(text).rlike(r"(?U)\S")


def _merge_spans(spans: DataFrame) -> DataFrame:
    end = F.col("pos") + F.col("depth")
    in_order = Window.partitionBy("id").orderBy("pos", "depth")
    touches = F.col("pos") <= F.max(end).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    opened = spans.withColumn("opening", F.when(touches, None).otherwise(F.col("pos")))
    runs = opened.withColumn("first_line", F.max("opening").over(in_order)).groupBy(
        "id", "first_line"
    )
    return runs.agg(
        (F.max(end) - F.col("first_line")).alias("n_lines")
    ).withColumnRenamed("id", "doc_id")
