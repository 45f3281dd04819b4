"""JSON serialization of documents and bulk actions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestloom.schema import DOUBLE

# 17 significant digits are enough to round-trip any double.
MAX_DIGITS = 17


def document_to_json(schema: StructType) -> Column:
    """Serialize the row as a compact JSON object with every field of ``schema``, in schema order.

    Top-level doubles are written as the shortest plain decimal that round-trips, even where Java
    would use scientific notation or more digits.
    """
    json_str = F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"})
    for field in schema:
        if field.dataType == DOUBLE:
            key, number_str = F.lit(f'"{field.name}":'), F.col(field.name).cast(
                "string"
            )
            needs_reformat = number_str.contains("E") | (
                F.length(number_str) >= MAX_DIGITS
            )
            replacement_pair = number_str, _format_shortest_decimal(F.col(field.name))
            json_str = F.replace(
                json_str,
                *(
                    F.when(needs_reformat, F.concat(key, text)).otherwise("")
                    for text in replacement_pair
                ),
            )
    return json_str


def _format_shortest_decimal(number: Column) -> Column:
    formats = F.split(
        F.lit(" ".join(f"%.{precision}E" for precision in range(MAX_DIGITS + 1))), " "
    )
    rounded = F.transform(formats, lambda fmt: F.printf(fmt, number))
    # Java's formatter applies double rounding, so a trailing 5 may need to round down instead of up.
    candidates = F.transform(
        rounded, lambda text: F.array(F.regexp_replace(text, r"(\.\d*)5E", "$1E"), text)
    )
    return F.get(
        F.transform(
            F.filter(F.flatten(candidates), lambda text: text.cast("double") == number),
            _scientific_to_decimal,
        ),
        0,
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    """Expand scientific notation, e.g. ``-1.25E-04`` to ``-0.000125`` and ``1E+07`` to ``10000000.0``."""
    exponent = F.substring_index(scientific, "E", -1).try_cast("int")
    digits = F.translate(F.substring_index(scientific, "E", 1), "-.", "")
    padded = F.concat(
        F.repeat(F.lit("0"), -exponent), digits, F.repeat(F.lit("0"), exponent + 1)
    )
    decimal_pos = F.greatest(exponent, F.lit(0)) + 2
    unsigned = F.regexp_replace(
        F.overlay(padded, F.lit("."), decimal_pos, 0), r"(?<=\d)0+\z", ""
    )
    return F.concat(F.when(scientific.startswith("-"), "-").otherwise(""), unsigned)


def action_line(action: str, index_name: Column, document_id: Column) -> Column:
    """Build the bulk action line ``{"<action>":{"_index":"...","_id":"..."}}``."""
    metadata = F.struct(
        index_name.alias("_index"), document_id.cast("string").alias("_id")
    )
    return F.to_json(F.struct(metadata.alias(action)))
