import random

import pytest
import regex

from nestloom.functions import tokens
from nestloom.operators import search
from nestloom.operators.analysis import analyze, tokenize
from tests.support import frame, collect_rows

ACUTE = "\N{COMBINING ACUTE ACCENT}"
JOINER = "\N{ZERO WIDTH JOINER}"
KEYCAP_ONE = "1\N{VARIATION SELECTOR-16}\N{COMBINING ENCLOSING KEYCAP}"
BREAK_CLASSES = """
ALetter Hebrew_Letter Numeric Katakana ExtendNumLet MidLetter MidNum MidNumLet Single_Quote Double_Quote
"""


@pytest.fixture
def stop_words(spark):
    words = [
        ("the", "english"),
        ("of", "english"),
        ("in", "english"),
        ("an", "english"),
        ("и", "russian"),
    ]
    return frame(spark, words, "word string, lang string")


def split(spark, tokenizer, texts) -> dict[str, tuple]:
    df = frame(spark, zip(texts), "text string")
    return dict(collect_rows(df.withColumn("found", tokenizer(df.text))))


def test_tokenize_returns_words_and_positions(spark):
    texts = frame(
        spark,
        [("The Director's Sci-Fi films: 3.14 a..b İ ΟΔΟΣ",), ("",), (None,), ("?!",)],
        "text string",
    )
    expected = [
        "the",
        "director's",
        "sci",
        "fi",
        "films",
        "3.14",
        "a",
        "b",
        "İ".lower(),
        "οδος",
    ]
    assert collect_rows(tokenize(texts)) == list(enumerate(expected))


def test_words_have_no_length_limit(spark):
    word = "a." * 200_000 + "b"
    assert split(spark, tokens.words, [word])[word] == (word,)


def test_word_boundaries_of_special_scripts_and_emoji(spark):
    expected = {
        "1,000.5 a,b 3:4 c:d": ("1,000.5", "a", "b", "3", "4", "c:d"),
        "山の灯 カタカナ 한국어 ภาษาไทย": (
            "山",
            "の",
            "灯",
            "カタカナ",
            "한국어",
            "ภาษาไทย",
        ),
        f"cafe{ACUTE}s ___ _a_ R.K.V. v1.x": (
            f"cafe{ACUTE}s",
            "_a_",
            "R.K.V",
            "v1",
            "x",
        ),
        f"🎬🎬 👩{JOINER}🚀 👍🏽 🇫🇷🇩🇪 {KEYCAP_ONE}": (
            "🎬",
            "🎬",
            f"👩{JOINER}🚀",
            "👍🏽",
            "🇫🇷",
            "🇩🇪",
            KEYCAP_ONE,
        ),
        "x" * 600: ("x" * 255, "x" * 255, "x" * 90),
        "x" * 254 + ".yz": ("x" * 254, "yz"),
    }
    assert split(spark, tokens.word_boundary_tokens, expected) == expected


def test_token_types(spark):
    expected = {
        "a1": "alphanum",
        "1a": "alphanum",
        "1,000": "num",
        "山": "ideographic",
        "の": "hiragana",
    }
    expected |= {
        "カナ": "katakana",
        "한국": "hangul",
        "ไทย": "southeast_asian",
        "🎬": "emoji",
        KEYCAP_ONE: "emoji",
    }
    assert split(spark, tokens.token_type, expected) == expected


def tokenize_uax29(text: str) -> tuple[str, ...]:
    """Tokenize text by applying the UAX #29 rules at each character boundary, using Unicode Word_Break classes."""
    clusters = regex.findall(r"(?s).[\p{WB=Extend}\p{WB=Format}]*", text)
    break_classes = [
        next(
            (
                k
                for k in BREAK_CLASSES.split()
                if regex.match(rf"\p{{WB={k}}}", cluster)
            ),
            "",
        )
        for cluster in clusters
    ]
    letters = {"ALetter", "Hebrew_Letter"}
    mid_punctuation = {"MidNumLet", "Single_Quote"}
    word_classes = letters | {"Numeric", "Katakana"}

    def is_word_internal_punctuation(left: str, middle: str, right: str) -> bool:
        return (
            ({left, right} <= letters and middle in mid_punctuation | {"MidLetter"})
            or (left == right == "Numeric" and middle in mid_punctuation | {"MidNum"})
            or (left == right == "Hebrew_Letter" and middle == "Double_Quote")
        )

    segments = []
    padded_classes = ["", "", *break_classes, ""]
    for i, cluster in enumerate(clusters):
        before, left, right, after = padded_classes[i : i + 4]
        continues_segment = (
            {left, right} <= letters | {"Numeric", "ExtendNumLet"}
            or {left, right} <= {"Katakana", "ExtendNumLet"}
            or (left, right) == ("Hebrew_Letter", "Single_Quote")
            or is_word_internal_punctuation(before, left, right)
            or is_word_internal_punctuation(left, right, after)
        )
        if not continues_segment:
            segments.append([])
        segments[-1].append((cluster, right))
    return tuple(
        "".join(cluster for cluster, _ in segment)
        for segment in segments
        if word_classes & {break_class for _, break_class in segment}
    )


def test_word_boundaries_follow_unicode_rules(spark):
    rng = random.Random(2)
    alphabet = f"aaéжёא11カ_'’.,;:\" -!{ACUTE}\N{SOFT HYPHEN}"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(6000)}
    assert split(spark, tokens.word_boundary_tokens, texts) == {
        text: tokenize_uax29(text) for text in texts
    }


def test_analyzer_filter_order(spark, stop_words):
    texts = frame(
        spark,
        enumerate(["The running dogs", "Война и мир", "Director's"]),
        "id int, text string",
    )
    expected = [
        (0, 1, "run"),
        (0, 2, "dog"),
        (1, 0, "войн"),
        (1, 2, "мир"),
        (2, 0, "director'"),
    ]
    assert collect_rows(analyze(texts, stop_words)) == expected


def test_phrase_search_handles_gaps_and_repeated_words(spark, stop_words):
    rows = [
        ("a", "t", "Secrets in an island"),
        ("b", "t", "secret island"),
        ("c", "t", "oh very very very old"),
    ]
    queries = frame(
        spark,
        zip(["secret of the island", "very very", "of the"]),
        "search_text string",
    )
    matches = search.phrase_search(
        frame(spark, rows, "id string, field string, text string"), queries, stop_words
    )
    assert collect_rows(matches) == [
        ("secret of the island", "a", "t", 1, 0),
        ("very very", "c", "t", 2, 1),
    ]


def test_all_terms_must_match_in_same_text(spark, stop_words):
    names = frame(
        spark, enumerate(["LEE,  Ann", "Ann Ann", "Bo Lee"]), "id int, text string"
    )
    matches = search.match_all_terms(
        names, frame(spark, [("ann lee ann",)], "search_text string"), stop_words
    )
    assert collect_rows(matches) == [("ann lee ann", 0)]
