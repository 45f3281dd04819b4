"""Build every collection and write it as bulk files for a search server."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.frames import union_all
from nestloom.model import Collection, Source
from nestloom.operators.validation import build_checked, is_valid
from nestloom.paths import Path
from nestloom.sinks.bulk_files import (
    ACTIONS_PER_FILE,
    serialize_documents,
    index_action,
)


def build_and_export(
    source: Source,
    collections: Sequence[Collection],
    output_dir: Path,
    max_records_per_file: int = ACTIONS_PER_FILE,
) -> Path:
    """Write all documents as text in a single pass and return the directory of the bulk files.

    Valid documents go to the ``kind=bulk`` partition. Invalid ones go to ``kind=rejects`` as JSON lines with the
    serialized document and its validation errors. Each file holds at most ``max_records_per_file`` documents.
    """

    def build_output_lines(collection: Collection) -> DataFrame:
        valid = is_valid(collection.faults)
        rejected_json = F.to_json(
            F.struct("id", F.col(collection.faults).alias("faults"), "document")
        )
        return serialize_documents(
            collection, build_checked(source, collection), collection.faults
        ).select(
            F.when(valid, "bulk").otherwise("rejects").alias("kind"),
            "index_name",
            F.when(valid, index_action()).otherwise(rejected_json).alias("lines"),
        )

    writer = union_all(map(build_output_lines, collections)).write.option(
        "maxRecordsPerFile", max_records_per_file
    )
    writer.partitionBy("kind", "index_name").text(str(output_dir))
    bulk_dir = output_dir / "kind=bulk"
    bulk_dir.make_folder()
    return bulk_dir
