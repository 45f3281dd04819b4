"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.text`.

The stemmers follow the published algorithms step by step on the unreversed word. They share only
the suffix lists with the Spark expressions.
"""

from collections.abc import Iterable, Mapping

from nestloom.functions import stemming
from nestloom.queries.sync_sql import CYCLE, written_documents_sql


def _vowel_consonant_pattern(word: str) -> str:
    """Return SQL that maps each vowel in the word to V and each consonant to C."""
    y_marked = rf"regexp_replace({word}, '(^|[aeiouy])y', '\1Y', 'g')"
    return f"regexp_replace(regexp_replace({y_marked}, '[^aeiouy]', 'C', 'g'), '[aeiouy]', 'V', 'g')"


def _porter_measure(word: str) -> str:
    return f"len(regexp_extract_all({_vowel_consonant_pattern(word)}, 'VC'))"


def _is_short_stem(word: str) -> str:
    return f"({_porter_measure(word)} = 1 AND ends_with({_vowel_consonant_pattern(word)}, 'CVC') AND right({word}, 1) NOT IN ('w', 'x', 'y'))"


def _split_suffix(suffixes: Iterable[str]) -> list[str]:
    return [
        f"regexp_extract(w, '({'|'.join(suffixes)})$') AS tail",
        "left(w, len(w) - len(tail)) AS head",
    ]


def _replace_suffix(rules: Mapping[str, str], condition: str) -> list[str]:
    when_clauses = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in rules.items())
    return [
        *_split_suffix(rules),
        f"if({condition}, head || CASE tail {when_clauses} ELSE '' END, w) AS w",
    ]


def _stemming_sql(terms_table: str, steps: Iterable[str]) -> str:
    """Return SQL for ``(term, w)``, where ``w`` is the stem. Each step reassigns ``w``, ``head`` or ``tail``."""
    query = (
        f"SELECT DISTINCT term, term AS w, '' AS head, '' AS tail FROM {terms_table}"
    )
    for step in steps:
        query = f"SELECT DISTINCT * REPLACE ({step}) FROM ({query})"
    return f"SELECT term, w FROM ({query})"


_PORTER_STEPS = [
    *_replace_suffix(stemming.PORTER_STEP_1A, "true"),
    *_split_suffix(["eed", "ed", "ing"]),
    f"""CASE WHEN tail = 'eed' THEN if({_porter_measure("head")} > 0, head || 'ee', w)
             WHEN tail = '' OR NOT contains({_vowel_consonant_pattern("head")}, 'V') THEN w
             WHEN right(head, 2) IN ('at', 'bl', 'iz') THEN head || 'e'
             WHEN head[-1] = head[-2] AND ends_with({_vowel_consonant_pattern("head")}, 'C')
                  THEN if(head[-1] IN ('l', 's', 'z'), head, left(head, -1))
             WHEN {_is_short_stem("head")} THEN head || 'e' ELSE head END AS w""",
    *_replace_suffix({"y": "i"}, f"contains({_vowel_consonant_pattern('head')}, 'V')"),
    *_replace_suffix(stemming.PORTER_STEP_2, f"{_porter_measure('head')} > 0"),
    *_replace_suffix(stemming.PORTER_STEP_3, f"{_porter_measure('head')} > 0"),
    *_replace_suffix(
        dict.fromkeys([*stemming.PORTER_STEP_4.split(), "ion"], ""),
        f"{_porter_measure('head')} > 1 AND (tail <> 'ion' OR head[-1] IN ('s', 't'))",
    ),
    *_replace_suffix(
        {"e": ""}, f"{_porter_measure('head')} > 0 AND NOT {_is_short_stem('head')}"
    ),
    *_replace_suffix({"ll": "l"}, f"{_porter_measure('w')} > 1"),
    "if(len(term) > 2, w, term) AS w",
]


def _cut(word: str, suffixes: str, suffixes_after_a: str = "") -> str:
    """Return SQL that strips the longest suffix in either group. ``suffixes_after_a`` must follow Cyrillic a or ya."""
    after_a_pattern = (
        f"|([ая])(?:{suffixes_after_a.replace(' ', '|')})" if suffixes_after_a else "()"
    )
    return rf"regexp_replace({word}, '(?:{suffixes.replace(' ', '|')}{after_a_pattern})$', '\1')"


# ``head`` is the prefix up to and including the first vowel; no step may modify it.
_SNOWBALL_STEPS = [
    "regexp_extract(w, '^[^аеиоуыэюя]*[аеиоуыэюя]?') AS head",
    "w[len(head) + 1:] AS w",
    f"{_cut('w', stemming.REFLEXIVE)} AS tail",
    f"""coalesce(nullif({_cut("w", stemming.GERUND_2, stemming.GERUND_1)}, w),
        {_cut(f"nullif({_cut('tail', stemming.ADJECTIVE)}, tail)", stemming.PARTICIPLE_2, stemming.PARTICIPLE_1)},
        nullif({_cut("tail", stemming.VERB_2, stemming.VERB_1)}, tail), {_cut("tail", stemming.NOUN)}) AS w""",
    f"{_cut('w', 'и')} AS w",
    f"{_cut('w', stemming.DERIVATIONAL)} AS tail",
    "if(regexp_matches(head || tail, '([аеиоуыэюя][^аеиоуыэюя].*){2}'), tail, w) AS w",
    f"{_cut('w', stemming.SUPERLATIVE)} AS tail",
    "head || if(ends_with(w, 'ь'), left(w, -1), regexp_replace(tail, 'нн$', 'н')) AS w",
]

WITHOUT_POSSESSIVE = "regexp_replace({}, '[''’]s$', '')"

TOKENS = r"""
split_texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(text, '[\p{L}\p{N}_]+(?:[''’.][\p{L}\p{N}_]+)*') AS found FROM texts
),
tokens AS (
    SELECT * EXCLUDE (found), unnest(range(len(found)))::INT AS pos, lower(unnest(found)) AS term FROM split_texts
)
"""

TERMS = f"""
{TOKENS},
english AS (
    SELECT term AS token, {WITHOUT_POSSESSIVE.format("w")} AS term FROM ({_stemming_sql("tokens", _PORTER_STEPS)})
    WHERE token NOT IN (SELECT word FROM stop_words WHERE lang = 'english')
),
russian AS (
    SELECT token, w FROM english JOIN ({_stemming_sql("english", _SNOWBALL_STEPS)}) USING (term)
    WHERE term NOT IN (SELECT word FROM stop_words WHERE lang = 'russian')
),
terms AS (SELECT t.* REPLACE (w AS term) FROM tokens t JOIN russian ON token = t.term)
"""


def collection_texts_sql(prefix: str) -> str:
    """Return SQL for ``(index_name, id, field, ord, text)`` from the three collection tables named with ``prefix``."""
    fields = [
        *(("movies", field, f"[{field}]") for field in ("title", "description")),
        *(
            ("movies", field, field)
            for field in ("director", "actors_names", "writers_names")
        ),
        *(
            ("movies", f"{field}.name", f"[e.name FOR e IN {field}]")
            for field in ("genre", "actors", "writers", "directors")
        ),
        ("genres", "name", "[name]"),
        ("genres", "description", "[description]"),
        ("persons", "name", "[name]"),
    ]
    return " UNION ALL ".join(
        f"""SELECT '{index_name}' AS index_name, id, '{field}' AS field, unnest(range(len({values_expr})))::INT AS ord,
            unnest({values_expr}) AS text FROM {prefix}_{index_name}"""
        for index_name, field, values_expr in fields
    )


FILM_TOKENS = f"""
texts AS (
    SELECT id, unnest(['title', 'description']) AS field, unnest([title, description]) AS text FROM film_work
),
{TOKENS},
vocabulary AS (SELECT term, count(*) AS occurrences FROM tokens GROUP BY term)
"""

STORED_TERMS = f"texts AS ({collection_texts_sql('stored')}), {TERMS}"

NESTED_DOCUMENTS_SQL = " UNION ALL ".join(
    f"""SELECT id, '{name}' AS list_name, unnest(range(len({name})))::INT AS ord,
        unnest({name}).id AS child_id, unnest({name}).name AS child_name FROM stored_movies"""
    for name in ("genre", "actors", "writers", "directors")
)

TOKENIZE_SQL = f"WITH {FILM_TOKENS} SELECT * FROM tokens"
REMOVE_STOPWORDS_SQL = f"WITH {FILM_TOKENS} SELECT * FROM tokens WHERE term NOT IN (SELECT word FROM stop_words)"

STEM_ENGLISH_SQL = f"""
WITH {FILM_TOKENS}
SELECT term, w AS stem, occurrences FROM vocabulary JOIN ({_stemming_sql("vocabulary", _PORTER_STEPS)}) USING (term)
"""

STEM_RUSSIAN_SQL = f"""
WITH {FILM_TOKENS}
SELECT term, w AS stem, occurrences FROM vocabulary JOIN ({_stemming_sql("vocabulary", _SNOWBALL_STEPS)}) USING (term)
"""

STRIP_POSSESSIVE_SQL = f"""
WITH {FILM_TOKENS} SELECT term, {WITHOUT_POSSESSIVE.format("term")} AS stripped, occurrences FROM vocabulary
"""

ANALYZE_DOCUMENTS_SQL = f"WITH {STORED_TERMS} SELECT * FROM terms"

KEYWORD_FIELDS_SQL = f"""
SELECT 'movies' AS index_name, id, unnest(['id', 'title.raw']) AS field, unnest([id, title]) AS keyword
FROM stored_movies
UNION ALL SELECT 'movies', id, list_name || '.id', child_id FROM ({NESTED_DOCUMENTS_SQL})
UNION ALL SELECT 'genres', id, unnest(['id', 'name.raw']), unnest([id, name]) FROM stored_genres
UNION ALL SELECT 'persons', id, unnest(['id', 'name.raw']), unnest([id, name]) FROM stored_persons
"""

INVERTED_INDEX_SQL = f"""
WITH {STORED_TERMS}
SELECT index_name, field, term, id, count(*)::INT AS term_freq,
       list({{'ord': ord, 'pos': pos}} ORDER BY ord, pos) AS positions
FROM terms GROUP BY ALL
"""

TERM_STATISTICS_SQL = f"""
WITH {STORED_TERMS},
sizes AS (SELECT index_name, field, count(DISTINCT id) AS n FROM terms GROUP BY ALL)
SELECT index_name, field, term, count(DISTINCT id) AS doc_freq, count(*) AS total_freq,
       ln(1 + (any_value(n) - doc_freq + 0.5) / (doc_freq + 0.5)) AS idf
FROM terms JOIN sizes USING (index_name, field) GROUP BY index_name, field, term
"""

TERM_INDEX_UPDATE_SQL = f"""
WITH {CYCLE},
texts AS (SELECT 'old' AS side, * FROM ({collection_texts_sql("stored")}) UNION ALL SELECT 'new', * FROM ({collection_texts_sql("valid")})),
{TERMS}
SELECT index_name, field, term, id,
       (count(*) FILTER (side = 'old'))::INT AS old_freq, (count(*) FILTER (side = 'new'))::INT AS new_freq
FROM terms SEMI JOIN ({written_documents_sql("FROM changed")}) USING (index_name, id)
GROUP BY ALL HAVING old_freq <> new_freq
"""
