"""English and Russian text analyzer that converts documents to a table of terms without a shuffle."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nestloom.frames import with_column_no_pushdown
from nestloom.functions.stemming import (
    porter_stemmer_steps,
    stem_russian,
    strip_possessive,
)
from nestloom.functions.tokens import lower_case, words
from nestloom.schema import (
    get_element_field,
    has_raw_subfield,
    is_array,
    is_nested,
    is_text,
    is_uuid,
)

Tokenizer = Callable[[Column], Column]


def _iter_leaf_fields(schema: StructType) -> Iterator[tuple[str, StructField, Column]]:
    """Yield the dotted path, field definition and values array of each scalar field, including those in arrays."""
    for field in schema:
        if is_nested(field):
            for subfield in get_element_field(field).dataType:
                yield f"{field.name}.{subfield.name}", subfield, F.col(
                    f"{field.name}.{subfield.name}"
                )
        else:
            yield field.name, field, (
                F.col(field.name) if is_array(field) else F.array(field.name)
            )


def _explode_field_values(
    documents: DataFrame, fields: dict[str, Column], value_col: str
) -> DataFrame:
    field_structs = (
        F.struct(F.lit(path).alias("field"), values.alias("values"))
        for path, values in fields.items()
    )
    fields_df = documents.select("id", F.inline(F.array(*field_structs)))
    return fields_df.select(
        "id", "field", F.posexplode("values").alias("ord", value_col)
    )


def extract_text_values(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return ``(id, field, ord, text)`` for each value of the schema's text fields. ``ord`` is its array index."""
    return _explode_field_values(
        documents,
        {
            path: values
            for path, field, values in _iter_leaf_fields(schema)
            if is_text(field)
        },
        "text",
    )


def unpivot_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given plain text columns into ``(id, field, text)`` rows."""
    return df.unpivot("id", list(columns), "field", "text")


def extract_keyword_values(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return ``(id, field, keyword)`` for the ids and ``.raw`` subfields used in exact-match lookups and sorting."""
    fields = {
        path if is_uuid(field) else f"{path}.raw": values
        for path, field, values in _iter_leaf_fields(schema)
        if is_uuid(field) or has_raw_subfield(field)
    }
    return _explode_field_values(documents, fields, "keyword").drop("ord")


def tokenize(df: DataFrame, tokenizer: Tokenizer = words) -> DataFrame:
    """Replace the ``text`` column with one row per token, holding its zero-based ``pos`` and lowercase ``term``."""
    tokens = df.select(
        "*", F.posexplode(tokenizer(F.col("text"))).alias("pos", "term")
    ).drop("text")
    return with_column_no_pushdown(tokens, "term", lower_case(F.col("term")))


def remove_stop_words(
    tokens: DataFrame, stop_words: DataFrame, language: str | None = None
) -> DataFrame:
    """Remove terms found in a ``(word, lang)`` table, optionally for one language. Positions are not renumbered."""
    selected_stop_words = (
        stop_words.filter(F.col("lang") == language) if language else stop_words
    )
    return tokens.join(
        selected_stop_words.select("word"), F.col("term") == F.col("word"), "left_anti"
    )


def stem_english(df: DataFrame, column: str = "term") -> DataFrame:
    """Replace a column of lowercase terms with their Porter stems."""
    *steps, last_step = porter_stemmer_steps(column)
    for step in steps:
        df = df.withColumn(column, step)
    return with_column_no_pushdown(df, column, last_step)


def analyze(
    df: DataFrame, stop_words: DataFrame, tokenizer: Tokenizer = words
) -> DataFrame:
    """Tokenize, then remove English stop words, stem, strip possessives, remove Russian stop words and stem again.

    The order matches the search collections' analyzer. The English stemmer removes the ``s`` of a
    possessive first, so "director's" becomes "director'".
    """
    term = F.col("term")
    tokens = remove_stop_words(tokenize(df, tokenizer), stop_words, "english")
    stemmed = stem_english(tokens).withColumn("term", strip_possessive(term))
    return with_column_no_pushdown(
        remove_stop_words(stemmed, stop_words, "russian"), "term", stem_russian(term)
    )


def vocabulary(tokens: DataFrame) -> DataFrame:
    """Return ``(term, occurrences)`` for each distinct term."""
    return tokens.groupBy("term").agg(F.count("*").alias("occurrences"))
