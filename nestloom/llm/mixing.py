"""Mixing a corpus to target weights by iterative proportional fitting. Built-in functions only.

Raking is due to Deming and Stephan (1940), and its form with bounded weights to Deville and Särndal (1992).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.frames import union_all, coalesce_if_tiny
from nestloom.llm.grouping import with_salted_group_aggregates
from nestloom.llm.rows import deduplicate_by_key, uniform
from nestloom.operators.skew import salted_join
from nestloom.workspace import IterationState, keeps_only_result, materialize

BROADCAST_LEVELS = 200_000
# Factors are held below this, so that chasing a target that cannot be met does not overflow.
MAX_FACTOR = 1e12
CONTENT_WORD_BYTES = 6
RESULT_COLUMNS = ("doc_id", "n_tokens", "rate", "copies")


@dataclass(frozen=True)
class MarginalTarget:
    """The wanted shares of tokens for the values of one column.

    With ``weights``, shares are proportional to them among the values that have tokens, and unlisted values get
    nothing. Otherwise they are proportional to each value's tokens raised to ``exponent``: 1 keeps the
    corpus's own shares and 0 makes them equal. Null is a value like any other.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.column.lower() in RESULT_COLUMNS:
            raise ValueError(f"a margin's column cannot be one of {RESULT_COLUMNS}")
        if self.weights is not None and min(self.weights.values(), default=-1) < 0:
            raise ValueError(
                "weights must be given for some value, and none may be negative"
            )

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            wanted = F.pow(tokens, self.exponent)
        else:
            listed = (
                F.when(value.eqNullSafe(each), float(weight))
                for each, weight in self.weights.items()
            )
            wanted = F.coalesce(*listed, F.lit(0.0))
        return F.when(tokens > 0, wanted).otherwise(0.0)


def with_mixture_attributes(
    documents: DataFrame, columns: Sequence[str], topics: int = 8
) -> DataFrame:
    """``doc_id`` and ``columns``, with a ``topic`` and ``n_tokens`` from the text unless they are among those.

    Tokens are the words between white space. The topic, from 0 to ``topics - 1``, is a min-hash of the longer
    words, so the more vocabulary two texts share, the likelier they share it. It is null without such words.
    Rows without an id are left out, and rows that share an id count once, with the smallest text.
    """
    rows = deduplicate_by_key(
        documents.select("doc_id", "text", *columns), "doc_id", "text"
    )
    words = F.array_remove(
        F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\s+"), ""
    )
    worded = rows.select(
        F.struct("doc_id", *columns).alias("row"), words.alias("words")
    )
    hashes = F.transform(
        "words",
        lambda word: F.when(
            F.octet_length(word) >= CONTENT_WORD_BYTES, F.xxhash64(word)
        ),
    )
    topic = F.pmod(F.array_min(hashes), F.lit(topics)).cast("int")
    derived = {"topic": topic, "n_tokens": F.size("words").cast("long")}
    return worded.select(
        "row.*",
        *(value.alias(name) for name, value in derived.items() if name not in columns),
    )


@keeps_only_result
def mix(
    documents: DataFrame,
    margins: Sequence[MarginalTarget],
    token_share: float = 0.5,
    max_epochs: float = 1.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Draw ``token_share`` of the tokens so that, in expectation, they meet all ``margins`` at once.

    ``documents`` has ``doc_id``, ``n_tokens`` and the margins' columns. These come back with ``rate``, the
    document's calibrated chance of being drawn, and ``copies``, how often it was. No rate is above ``max_epochs``;
    what a scarce cell cannot supply is raked over to the others. Draws depend only on the id and ``seed``.

    Fitting ends when a sweep moves less than ``tolerance`` of the tokens. Targets that the corpus cannot meet
    are then approached, the later margins more closely; :func:`mixture_report` shows what was reached.

    A null or negative token count is 0, and such a document is drawn at the rate of its cell. Rows without an
    id are left out, rows that share an id count once, with the fewest tokens, and other columns are ignored.
    """
    columns = [margin.column for margin in margins]
    tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    values = [
        F.col(column).alias(f"value_{number}") for number, column in enumerate(columns)
    ]
    rows = deduplicate_by_key(
        materialize(documents.select("doc_id", tokens, *values)), "doc_id", "n_tokens"
    )
    names = rows.columns[2:]
    # Cells and levels are named in JSON, which is never null and so can be joined on.
    rows = rows.withColumn("cell", F.to_json(F.struct(*names)))

    cells = coalesce_if_tiny(
        materialize(rows.groupBy("cell", *names).agg(F.sum("n_tokens").alias("tokens")))
    )
    rates = _rake(
        cells, dict(zip(names, margins)), token_share, max_epochs, tolerance, max_sweeps
    )
    rate = F.col("rate")
    copies = F.floor(rate) + (uniform("doc_id", seed) < rate - F.floor(rate)).cast(
        "long"
    )
    values = (F.col(name).alias(column) for name, column in zip(names, columns))
    return salted_join(rows, rates, "cell").select(
        "doc_id", *values, "n_tokens", "rate", copies.alias("copies")
    )


def mixture_report(mixed: DataFrame, margins: Sequence[MarginalTarget]) -> DataFrame:
    """For each value of each margin, its tokens in the corpus, in expectation, and in the draw of :func:`mix`."""
    tokens = F.col("n_tokens")
    return union_all(
        mixed.groupBy(
            F.lit(margin.column).alias("margin"),
            F.col(margin.column).cast("string").alias("value"),
        ).agg(
            F.sum(tokens).alias("corpus_tokens"),
            F.sum(tokens * F.col("rate")).alias("expected_tokens"),
            F.sum(tokens * F.col("copies")).alias("drawn_tokens"),
        )
        for margin in margins
    )


def _rake(
    cells: DataFrame,
    margins: Mapping[str, MarginalTarget],
    share: float,
    max_rate: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """``(cell, rate)`` for a table of token counts by cell. ``margins`` are keyed by its value columns."""
    levels = {f"{value}_level": value for value in margins}
    cells = cells.withColumns(
        {level: F.to_json(F.struct(value)) for level, value in levels.items()}
    )
    count, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    budget = share * (total or 0)
    rate = F.least(F.col("factor"), F.lit(float(max_rate)))

    def with_level_value(
        table: DataFrame, level: str, name: str, aggregate: Column
    ) -> DataFrame:
        if count <= BROADCAST_LEVELS:
            return table.join(
                F.broadcast(table.groupBy(level).agg(aggregate.alias(name))), level
            )
        return with_salted_group_aggregates(table, [level], ["cell"], {name: aggregate})

    table = cells.withColumn("factor", F.lit(float(share)))
    for level, value in levels.items():
        weight = margins[value].weight(F.max(value), F.sum("tokens"))
        all_weights = (
            cells.groupBy(level)
            .agg(weight.alias("weight"))
            .agg(F.sum("weight"))
            .first()[0]
        )
        table = with_level_value(
            table, level, f"{level}_target", weight * (budget / (all_weights or 1.0))
        )

    state = IterationState()
    table = coalesce_if_tiny(state.advance(table))
    for _ in range(max_sweeps):
        table = table.withColumn("earlier_rate", rate)
        for level in levels:
            reached = F.sum(F.col("tokens") * rate)
            ratio = F.coalesce(
                F.try_divide(F.max(f"{level}_target"), reached), F.lit(1.0)
            )
            table = with_level_value(table, level, "ratio", ratio)
            factor = F.least(F.col("factor") * F.col("ratio"), F.lit(MAX_FACTOR))
            table = table.withColumn("factor", factor).drop("ratio")
        table = coalesce_if_tiny(state.advance(table))
        moved = table.agg(
            F.sum(F.col("tokens") * F.abs(rate - F.col("earlier_rate")))
        ).first()[0]
        if (moved or 0) <= tolerance * budget:
            break
    # Nine decimals hide the order in which tasks added their sums.
    return table.select("cell", F.round(rate, 9).alias("rate"))
