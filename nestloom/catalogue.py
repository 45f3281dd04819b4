"""Table schemas and document builders for the film catalogue's three search collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.model import Collection, LinkTable, SyncModel, Source, TrackedTable
from nestloom.operators.nesting import (
    count_links,
    select_distinct_ids,
    distinct_names,
    nest,
)
from nestloom.operators.selection import (
    join_entities,
    read_superset,
    read_by_ids,
    read_links_superset,
)
from nestloom.operators.skew import salted_join
from nestloom.schema import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    nested,
    number,
    build_schema,
    text,
    text_array_field,
    uuid,
)
from nestloom.sources.tables import TypedSource, open_source

SOURCE_SCHEMAS = {
    "film_work": build_schema(
        uuid("id"),
        title=STRING,
        description=STRING,
        rating=DOUBLE,
        length=INT,
        modified=TIMESTAMP,
    ),
    "person": build_schema(uuid("id"), full_name=STRING, modified=TIMESTAMP),
    "genre": build_schema(
        uuid("id"), name=STRING, description=STRING, modified=TIMESTAMP
    ),
    "person_film_work": build_schema(
        uuid("film_work_id"), uuid("person_id"), role=STRING
    ),
    "genre_film_work": build_schema(uuid("film_work_id"), uuid("genre_id")),
}

# The document schemas, with the field names and order that search clients expect.
MOVIE_SCHEMA = build_schema(
    uuid("id"),
    number("imdb_rating", DOUBLE, default=0),
    number("length", INT, default=0),
    nested("genre", uuid("id"), text("name")),
    text("title", raw=True),
    text("description"),
    text_array_field("director"),
    text_array_field("actors_names"),
    text_array_field("writers_names"),
    nested("actors", uuid("id"), text("name")),
    nested("writers", uuid("id"), text("name")),
    nested("directors", uuid("id"), text("name")),
)
GENRE_SCHEMA = build_schema(
    uuid("id"), text("name", raw=True), text("description"), number("films_count", INT)
)
PERSON_SCHEMA = build_schema(uuid("id"), text("name", raw=True))

# Source tables plus optional auxiliary tables: sync state, feeds, existing collections, blurbs and stop words.
TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "sync_marks": build_schema(source_table=STRING, last_modified=TIMESTAMP),
    "change_feed": build_schema(
        change_id=LONG,
        source_table=STRING,
        id=STRING,
        modified=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "bulk_items": build_schema(
        item_id=LONG,
        request_id=LONG,
        sent_at=TIMESTAMP,
        action_line=STRING,
        source_line=STRING,
    ),
    "stored_movies": MOVIE_SCHEMA,
    "stored_genres": GENRE_SCHEMA,
    "stored_persons": PERSON_SCHEMA,
    "film_blurbs": build_schema(
        blurb_id=LONG, film_work_id=STRING, lang=STRING, blurb=STRING
    ),
    "stop_words": build_schema(word=STRING, lang=STRING),
}

PERSON_LINKS = LinkTable(
    "person_film_work", document_key="film_work_id", entity_key="person_id"
)
GENRE_LINKS = LinkTable(
    "genre_film_work", document_key="film_work_id", entity_key="genre_id"
)

# Map each role displayed in a movie to its person list field, and each person list to its name list field.
ROLE_TO_LIST_FIELD = {"actor": "actors", "writer": "writers", "director": "directors"}
NAME_LIST_FIELDS = {
    "actors": "actors_names",
    "writers": "writers_names",
    "directors": "director",
}
PERSON_LIST_FIELDS = tuple(NAME_LIST_FIELDS)
NESTED_LIST_FIELDS = ("genre", *PERSON_LIST_FIELDS)


def read_displayed_credits(source: Source, ids: DataFrame | None = None) -> DataFrame:
    """Return ``(id, list_name, child_id)`` per credit in a displayed role. May include films outside ``ids``."""
    role_to_list = F.create_map(
        *(F.lit(name) for pair in ROLE_TO_LIST_FIELD.items() for name in pair)
    )
    credits_df = read_links_superset(source, PERSON_LINKS, ids).filter(
        F.col("role").isin(*ROLE_TO_LIST_FIELD)
    )
    return credits_df.select(
        "film_work_id", role_to_list[F.col("role")], "person_id"
    ).toDF("id", "list_name", "child_id")


def read_movie_persons(source: Source, ids: DataFrame | None = None) -> DataFrame:
    """Return displayed credits with ``child_name``. An unmatched person gets a null name, invalidating the movie."""
    return join_entities(
        read_displayed_credits(source, ids),
        source,
        PERSON_LINKS,
        "person",
        "full_name",
        ids,
    )


def read_movie_genres(source: Source, ids: DataFrame | None = None) -> DataFrame:
    """Return ``(id, list_name, child_id, child_name)`` per link to an existing genre, covering at least ``ids``."""
    links_df = read_links_superset(source, GENRE_LINKS, ids)
    children_df = links_df.select("film_work_id", F.lit("genre"), "genre_id").toDF(
        "id", "list_name", "child_id"
    )
    genres_df = source["genre"].select("id", "name").toDF("child_id", "child_name")
    return salted_join(
        children_df,
        genres_df,
        "child_id",
        like=source[GENRE_LINKS.table].select("genre_id").toDF("child_id"),
    )


def read_film_fields(source: Source, ids: DataFrame | None = None) -> DataFrame:
    return read_by_ids(source, "film_work", "id", ids).withColumnRenamed(
        "rating", "imdb_rating"
    )


def with_name_lists(movies_df: DataFrame) -> DataFrame:
    return movies_df.withColumns(
        {
            names_col: distinct_names(persons_col)
            for persons_col, names_col in NAME_LIST_FIELDS.items()
        }
    )


def build_movies(source: Source, ids: DataFrame | None = None) -> DataFrame:
    """Build one movie document per film.

    Credits and genre links are unioned and aggregated once. Joining both to the film first would
    fan out to one row per person and genre pair.
    """
    children_df = read_movie_persons(source, ids).unionByName(
        read_movie_genres(source, ids)
    )
    return with_name_lists(
        nest(read_film_fields(source, ids), children_df, NESTED_LIST_FIELDS)
    )


def build_genres(source: Source, ids: DataFrame | None = None) -> DataFrame:
    """Build one document per referenced genre. ``films_count`` is its number of link rows."""
    link_counts_df = count_links(
        read_superset(source, GENRE_LINKS.table, "genre_id", ids), "genre_id"
    )
    return read_by_ids(source, "genre", "id", ids).join(
        link_counts_df.withColumnRenamed("links", "films_count"), "id"
    )


def build_persons(source: Source, ids: DataFrame | None = None) -> DataFrame:
    """Build one document per person with a credit in any role."""
    credited_ids = select_distinct_ids(
        read_superset(source, PERSON_LINKS.table, "person_id", ids), "person_id"
    )
    persons_df = read_by_ids(source, "person", "id", ids).join(
        credited_ids, "id", "left_semi"
    )
    return persons_df.withColumnRenamed("full_name", "name")


MOVIES = Collection(
    "movies",
    MOVIE_SCHEMA,
    build_movies,
    "film_work",
    links={"genre": GENRE_LINKS, "person": PERSON_LINKS},
)
GENRES = Collection(
    "genres", GENRE_SCHEMA, build_genres, "genre", used_through=GENRE_LINKS
)
PERSONS = Collection(
    "persons", PERSON_SCHEMA, build_persons, "person", used_through=PERSON_LINKS
)
COLLECTIONS = (MOVIES, GENRES, PERSONS)

CATALOGUE = SyncModel(
    COLLECTIONS,
    (TrackedTable("genre"), TrackedTable("person"), TrackedTable("film_work")),
)


def open_catalogue(spark: SparkSession, location: str, **jdbc_options) -> TypedSource:
    """Open the catalogue tables from a Parquet directory or a JDBC URL."""
    return open_source(spark, location, TABLE_SCHEMAS, **jdbc_options)
