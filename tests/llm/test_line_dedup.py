import os
import random
from collections import Counter

import pytest

from nestloom.llm.line_dedup import remove_repeated_lines, repeated_runs
from nestloom.llm.suffix_array import distinct_suffixes, sort_suffixes
from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_rows

SCHEMA = "doc_id long, text string"


def brute_force_dedup(texts: dict[int, str], min_chars: int) -> list[tuple]:
    def is_boilerplate(run: tuple) -> bool:
        joined = "\n".join(run)
        return (
            bool(joined.strip())
            and sum(f"\n{joined}\n" in f"\n{text}\n" for text in texts.values()) >= 3
        )

    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        if text.strip() and any(
            other_id < doc_id and texts[other_id] == text for other_id in texts
        ):
            removed.update(range(len(lines)))
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if run in seen and (
                    sum(len(line) + 1 for line in run) >= min_chars
                    or is_boilerplate(run)
                ):
                    removed.update(range(start, stop))
                seen.add(run)
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return result


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(5)
    sequences = [rng.choices("abc", k=rng.randint(1, 14)) for _ in range(25)]
    sequences += [
        list("a" * 16),
        list("ab" * 8),
        list("ab" * 7 + "c"),
        sequences[0],
        sequences[1][1:] + ["a"],
    ]
    counts = Counter(letter for seq in sequences for letter in seq)
    symbols = {
        letter: sum(count for other, count in counts.items() if other < letter)
        for letter in counts
    }
    # Each document id holds two sequences, starting at positions 0 and 20.
    positions = [
        (n // 2, n % 2 * 20 + offset, seq, offset)
        for n, seq in enumerate(sequences)
        for offset in range(len(seq))
    ]
    input_rows = [
        (doc_id, pos, len(seq), len(seq) - offset, symbols[seq[offset]])
        for doc_id, pos, seq, offset in positions
    ]
    suffixes = sort_suffixes(
        frame(
            spark, input_rows, "id long, pos int, size long, remaining int, symbol long"
        )
    )

    sorted_suffixes = sorted(seq[offset:] for *_, seq, offset in positions)
    expected = [
        (doc_id, pos, sorted_suffixes.index(seq[offset:]))
        for doc_id, pos, seq, offset in positions
    ]
    assert sorted(collect_rows(suffixes.select("id", "pos", "rank"))) == expected
    expected_lcp = {
        rank: len(
            os.path.commonprefix([sorted_suffixes[rank - 1], sorted_suffixes[rank]])
        )
        for *_, rank in expected
    }
    assert (
        dict(collect_rows(distinct_suffixes(suffixes).select("rank", "lcp")))
        == expected_lcp
    )


@pytest.mark.parametrize("min_chars", [5, 14])
def test_random_texts_match_brute_force_without_python_udfs(
    spark, many_partitions, written_plans, min_chars
):
    rng = random.Random(min_chars)
    lines = ["", "a", "b", "cc", "dddd", "e" * 8, "f" * 20]

    def make_text() -> str:
        sampled_lines = rng.choices([*lines, None], k=rng.randint(1, 14))
        return "\n".join(
            str(rng.random()) if line is None else line for line in sampled_lines
        )

    texts = [make_text() for _ in range(150)]
    texts = dict(
        zip(rng.sample(range(-500, 500), 180), texts + rng.choices(texts, k=30))
    )
    result = remove_repeated_lines(frame(spark, texts.items(), SCHEMA), min_chars)
    assert sorted(collect_rows(result)) == brute_force_dedup(texts, min_chars)
    assert not any(
        operator in plan
        for plan in written_plans
        for operator in ("Python", "Pandas", "InArrow", "Cartesian")
    )


def test_repeated_runs_are_maximal_and_exclude_first_occurrence(spark):
    line1 = "1" * 49
    line2 = "2" * 49
    line3 = "3" * 48
    texts = {
        1: [line1, line2, "x", line3],
        2: ["new", line1, line2, "x", "y", line1, line3],
        3: [line1, line3],
        4: [line1, line2],
    }
    documents = frame(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()], SCHEMA
    )
    assert collect_rows(repeated_runs(documents)) == [
        (2, 1, 3),
        (2, 5, 2),
        (3, 0, 2),
        (4, 0, 2),
    ]


def test_removes_short_boilerplate_and_duplicate_documents_but_keeps_incidental_repeats(
    spark,
):
    # Each case pairs a synthetic input text with its expected output, or None if it should be unchanged.
    cases = [("page\n\nShare this\nend", None)]
    cases += [
        (f"page {n}\n\nbody {n}\nShare this", f"page {n}\n\nbody {n}")
        for n in range(60)
    ]
    cases += [
        ("a\nHome\n\nHelp", None),
        ("b\nHome\n\nHelp", "b"),
        ("Home\n\nHelp\nc", "c"),
    ]
    cases += [("a short\nnote", None), ("a short\nnote", "")]
    cases += [("d\nYes.\nYes.\nYes.", None), ("e\nYes.", None)]
    cases += [
        (f"{'1' * 98}\nf\n{'2' * 99}", None),
        (f"{'1' * 98}\ng\n{'2' * 99}", f"{'1' * 98}\ng"),
    ]
    result = remove_repeated_lines(
        frame(spark, [(n, text) for n, (text, _) in enumerate(cases)], SCHEMA)
    )
    expected = {
        n: text if expected_text is None else expected_text
        for n, (text, expected_text) in enumerate(cases)
    }
    assert dict(collect_rows(result.select("doc_id", "text"))) == expected


def test_handles_edge_case_rows(spark):
    long_line = "é" * 1_000_000
    repetitive_text = "again and again\n" * 3000 + "end"
    input_rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, long_line),
        (4, long_line),
        (5, f"{long_line}\nrest"),
        (6, long_line),
        (7, repetitive_text),
    ]
    documents = frame(
        spark,
        [(*row, -1) for row in [*input_rows, (None, long_line)]],
        f"{SCHEMA}, n_chars long",
    )
    result = remove_repeated_lines(with_conflicting_columns(documents))
    assert result.columns == [
        *with_conflicting_columns(documents).columns,
        "lines_removed",
    ]
    assert collect_rows(result.select("lines", "removed", "key").distinct()) == [
        ("extra",) * 3
    ]
    assert collect_rows(result.select(*documents.columns, "lines_removed")) == [
        (1, None, -1, 0),
        (2, "", -1, 0),
        (3, "", -1, 0),
        (4, long_line, -1, 0),
        (5, "rest", 4, 1),
        (6, "", 0, 1),
        (7, "again and again\nend", 19, 2999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(frame(spark, [], SCHEMA))) == []
