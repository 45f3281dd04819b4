"""Catalogue views for browsing: facets, stable pagination and filmographies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import PERSON_LINKS, ROLE_TO_LIST_FIELD
from nestloom.model import Collection, LinkTable, Source
from nestloom.operators.ordering import (
    RunningAggregate,
    add_row_numbers,
    page_number,
    with_running_aggregates,
)
from nestloom.operators.paging import PAGE_SIZE
from nestloom.operators.selection import read_by_ids, read_links
from nestloom.operators.skew import salted_join
from nestloom.schema import (
    INT,
    LONG,
    nested,
    number,
    build_schema,
    text,
    text_array_field,
    uuid,
)
from nestloom.workspace import materialize, run_concurrently

PERSON_FILM_LINK = LinkTable(
    PERSON_LINKS.table, document_key="person_id", entity_key="film_work_id"
)


def compute_genre_facets(movies: DataFrame) -> DataFrame:
    """Return the movie count and mean known length per genre and integer rating band.

    Movies without genres are grouped under an empty ``genre_id``.
    """
    movie_genres = movies.select(
        F.explode_outer("genre.id").alias("genre_id"),
        F.floor("imdb_rating").try_cast("int").alias("rating_band"),
        "length",
    )
    return (
        movie_genres.fillna({"genre_id": ""})
        .groupBy("genre_id", "rating_band")
        .agg(
            F.count("*").alias("movies"),
            F.avg(F.when(F.col("length") > 0, F.col("length"))).alias("mean_length"),
        )
    )


def paginate_by_title(movies: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each movie a ``list_no`` and ``page_no`` in exact title order.

    ``same_title`` is the number of movies with that title.
    """
    titles = movies.select("id", "title")
    duplicate_titles = titles.groupBy("title").count().filter(F.col("count") > 1)
    numbered, title_counts = run_concurrently(
        movies.sparkSession,
        lambda: add_row_numbers(titles, ["title", "id"], "list_no"),
        lambda: materialize(duplicate_titles),
    )
    return salted_join(numbered, title_counts, "title", "left").select(
        *numbered.columns,
        page_number(F.col("list_no"), page_size).alias("page_no"),
        F.coalesce("count", F.lit(1)).alias("same_title"),
    )


def build_filmographies(
    source: Source, ids: DataFrame | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build a paginated list of films and roles for each person with a non-null name.

    Pagination bounds document and task size for persons with many credits.
    """
    named_persons = (
        read_by_ids(source, "person", "id", ids)
        .filter(F.col("full_name").isNotNull())
        .select("id", "full_name")
    )
    credits = (
        read_links(source, PERSON_FILM_LINK, ids)
        .filter(F.col("role").isin(*ROLE_TO_LIST_FIELD))
        .dropna()
    )
    role_exprs = (
        F.when(F.bool_or(F.col("role") == role), role)
        for role in sorted(ROLE_TO_LIST_FIELD)
    )
    person_films = credits.groupBy("person_id", "film_work_id").agg(
        F.array_compact(F.array(*role_exprs)).alias("roles")
    )
    titles = (
        source["film_work"]
        .select("id", "title")
        .toDF("film_work_id", "title")
        .fillna({"title": ""})
    )
    films = salted_join(
        person_films, titles, "film_work_id", like=source[PERSON_LINKS.table]
    )
    films_with_counts = with_running_aggregates(
        films,
        ["person_id"],
        ["film_work_id"],
        earlier=RunningAggregate("sum", F.lit(1), "before"),
        films_count=RunningAggregate("sum", F.lit(1), "all"),
    )
    film_struct = F.struct(F.col("film_work_id").alias("id"), "title", "roles")
    pages = films_with_counts.groupBy(
        F.col("person_id").alias("id"),
        page_number(F.zeroifnull("earlier") + 1, page_size).alias("page_no"),
        "films_count",
    ).agg(F.sort_array(F.collect_list(film_struct)).alias("films"))
    return pages.join(named_persons.toDF("id", "name"), "id")


# All pages for a person share the same id, so an upsert replaces them together.
FILMOGRAPHIES = Collection(
    "filmographies",
    build_schema(
        uuid("id"),
        number("page_no", INT),
        text("name", raw=True),
        number("films_count", LONG),
        nested("films", uuid("id"), text("title"), text_array_field("roles")),
    ),
    build_filmographies,
    root="person",
    links={"film_work": PERSON_FILM_LINK},
    used_through=PERSON_LINKS,
)
