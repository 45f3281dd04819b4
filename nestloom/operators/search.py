"""Run a batch of search queries in a single pass over the documents.

``queries`` has one row per distinct ``search_text``, and ``texts`` has a ``text`` column
plus its key columns. Both are tokenized by the same analyzer and joined on ``term``.
Texts are analyzed map-side, so only counts and matches are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestloom.operators.analysis import analyze
from nestloom.operators.indexing import inverse_document_frequency
from nestloom.operators.ordering import top_n_per_group
from nestloom.operators.skew import salted_join
from nestloom.workspace import materialize

# Standard BM25 parameters: term frequency saturation (K1) and field length normalization (B).
K1 = 1.2
B = 0.75


def _analyze_searches(queries: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each query's terms with their ``offset`` from the first term, plus its ``tokens`` and ``terms`` counts."""
    query_window = Window.partitionBy("search_text")
    terms = analyze(
        queries.select("search_text", F.col("search_text").alias("text")), stop_words
    )
    return materialize(
        terms.select(
            "search_text",
            "term",
            (F.col("pos") - F.min("pos").over(query_window)).alias("offset"),
            F.count("*").over(query_window).alias("tokens"),
            F.size(F.collect_set("term").over(query_window)).alias("terms"),
        )
    )


def ranked_search(
    texts: DataFrame, queries: DataFrame, stop_words: DataFrame, max_hits: int = 10
) -> DataFrame:
    """Return each query's top documents as ``(search_text, id, hit_no, score)``, summing BM25 across fields."""
    query_terms = (
        _analyze_searches(queries, stop_words).select("search_text", "term").distinct()
    )
    query_vocabulary = query_terms.select(
        "term", F.col("term").alias("wanted")
    ).distinct()
    # Terms absent from every query only contribute to the field length, so they are grouped under null.
    frequencies = (
        salted_join(analyze(texts, stop_words), query_vocabulary, "term", "left")
        .groupBy("id", "field", F.col("wanted").alias("term"))
        .agg(F.count("*").alias("freq"))
    )
    field_window = Window.partitionBy("id", "field")
    frequencies = materialize(
        frequencies.withColumns(
            {
                "length": F.sum("freq").over(field_window),
                "first": F.row_number().over(field_window.orderBy("term")) == 1,
            }
        )
    )

    field_stats = (
        frequencies.filter("first")
        .groupBy("field")
        .agg(F.count("*").alias("documents"), F.avg("length").alias("mean"))
    )
    matches = frequencies.filter(F.col("term").isNotNull())
    term_stats = materialize(
        matches.groupBy("field", "term")
        .agg(F.count("*").alias("doc_freq"))
        .join(F.broadcast(field_stats), "field")
        .join(query_terms, "term")
    )
    freq = F.col("freq")
    saturation = (
        (K1 + 1) * freq / (freq + K1 * (1 - B + B * F.col("length") / F.col("mean")))
    )
    score = F.sum(
        inverse_document_frequency(F.col("documents"), F.col("doc_freq")) * saturation
    )
    scored = (
        salted_join(matches, term_stats, ["term", "field"])
        .groupBy("search_text", "id")
        .agg(score.alias("score"))
    )
    # Compare scores at nine decimal places so that floating-point summation order cannot break ties.
    top_hits = top_n_per_group(
        scored,
        ["search_text"],
        [F.round("score", 9).desc(), F.asc("id")],
        max_hits,
        "hit_no",
    )
    return top_hits.select("search_text", "id", "hit_no", "score")


def phrase_search(
    texts: DataFrame, queries: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return ``(search_text, id, field, matches, first_pos)`` for each field that contains a query phrase.

    Subtracting a term's query offset from its position gives a candidate start position. The phrase
    matches wherever all of its terms give the same start position.
    """
    term_hits = salted_join(
        analyze(texts, stop_words), _analyze_searches(queries, stop_words), "term"
    )
    starts = term_hits.groupBy(
        "search_text",
        "id",
        "field",
        "tokens",
        (F.col("pos") - F.col("offset")).alias("start"),
    )
    return (
        starts.count()
        .filter(F.col("count") == F.col("tokens"))
        .groupBy("search_text", "id", "field")
        .agg(
            F.count("*").cast("int").alias("matches"), F.min("start").alias("first_pos")
        )
    )


def match_all_terms(
    texts: DataFrame, queries: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return ``search_text`` and the key columns of each row in ``texts`` that contains every term of that query."""
    key_cols = ["search_text", *(name for name in texts.columns if name != "text")]
    term_hits = salted_join(
        analyze(texts, stop_words), _analyze_searches(queries, stop_words), "term"
    )
    match_counts = term_hits.groupBy(*key_cols, "terms").agg(
        F.size(F.collect_set("term")).alias("found")
    )
    return match_counts.filter(F.col("found") == F.col("terms")).select(*key_cols)
