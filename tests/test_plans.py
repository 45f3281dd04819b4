"""Check the physical plan properties that determine whether a job scales to large tables."""

import re
from types import SimpleNamespace

import pytest

from nestloom.catalogue import COLLECTIONS, PERSON_LINKS, MOVIES, open_catalogue
from nestloom.operators import graph
from nestloom.operators.analysis import analyze, extract_text_values
from nestloom.operators.bulk_items import classify_items
from nestloom.operators.indexing import extract_collection_texts
from nestloom.operators.ordering import last_per_group
from nestloom.operators.selection import only_ids
from nestloom.operators.validation import build_checked
from nestloom.queries import changes, documents, search
from nestloom.workspace import materialize, get_shared_folder
from tests.support import get_executed_plan, get_shuffle_row_counts


@pytest.fixture
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


def test_incremental_scan_pushes_down_watermarks_and_prunes_columns(
    spark, tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(changes.incremental_scan(spark, tables))
    assert (
        len(
            re.findall(
                r"PushedFilters: \[IsNotNull\(modified\), GreaterThan\(modified", plan
            )
        )
        == 3
    )
    assert plan.count("ReadSchema: struct<id:string,modified:timestamp>") == 3
    assert "Exchange" not in plan


def test_pagination_avoids_global_sort(spark, tables):
    plan = get_executed_plan(changes.oldest_changes(spark, tables))
    assert plan.count("TakeOrderedAndProject") == 3 and "rangepartitioning" not in plan


def test_last_per_group_applies_group_limit_before_shuffle(source):
    plan = get_executed_plan(
        last_per_group(source["change_feed"], ["id"], ["change_id"])
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_analysis_avoids_shuffle_and_stems_each_token_once(source):
    plan = get_executed_plan(
        analyze(
            extract_text_values(source["stored_movies"], MOVIES.schema),
            source["stop_words"],
        )
    )
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
    assert plan.count("$1Y") == 1


def test_analysis_codegen_stays_under_jit_method_size_limit(spark, source, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    terms_df = (
        analyze(
            extract_collection_texts({MOVIES: source["stored_movies"]}),
            source["stop_words"],
        )
        .groupBy("term")
        .count()
    )
    code = spark._jvm.PythonSQLUtils.explainString(
        terms_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_bulk_items_are_classified_without_shuffle_and_parsed_once(source):
    plan = get_executed_plan(
        classify_items(source["bulk_items"], COLLECTIONS).filter("reason IS NULL")
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("parseJson") == 2


def test_small_batch_does_not_shuffle_large_tables(spark, data_root, configure):
    source = open_catalogue(spark, str(data_root / "sf0.1"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    ids_df = materialize(source["film_work"].select("id").limit(20))
    movies_df = build_checked(source, MOVIES, ids_df)
    assert len(movies_df.collect()) == 20
    assert (
        max(get_shuffle_row_counts(movies_df))
        <= only_ids(source[PERSON_LINKS.table], "film_work_id", ids_df).count()
    )


def test_phrase_search_shuffles_only_aggregated_matches(spark, data_root):
    matches_df = search.phrase_search(spark, str(data_root / "sf0.1"))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", get_executed_plan(matches_df)
    )
    assert shuffle_inputs and all("HashAggregate" in node for node in shuffle_inputs)


def test_upsert_labelling_does_not_shuffle_existing_documents(spark, tables):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        documents.upsert_documents(spark, tables)
    )


@pytest.mark.parametrize(
    "job", [graph.components, graph.entity_rank, lambda g: graph.reach(g, g.entities)]
)
def test_graph_jobs_avoid_join_hints_and_clean_up_intermediate_tables(
    spark, source, monkeypatch, job
):
    credit_graph = graph.build_link_graph(source, MOVIES, "person")
    folder = get_shared_folder(spark) / "nestloom"
    monkeypatch.setattr(type(credit_graph.edges), "hint", None)
    initial_table_count = len(folder.children())
    assert job(credit_graph).count() > 0
    assert len(folder.children()) == initial_table_count + 1


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
