"""Test the stemming expressions against pure-Python reference implementations of the published algorithms."""

import random

from pyspark.sql import functions as F

from nestloom.functions import stemming
from nestloom.operators.analysis import stem_english
from tests.support import frame, collect_rows

# Examples from Porter's paper and from the Snowball sample vocabulary, as word:stem.
ENGLISH_PAIRS = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss
fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
digitizer:digit vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis
hopefulness:hope callousness:callous triplicate:triplic formative:form electrical:electr goodness:good revival:reviv
allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens irritant:irrit
replacement:replac adjustment:adjust dependent:depend adoption:adopt communism:commun activate:activ effective:effect
bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll generalizations:gener
oscillators:oscil possibly:possibl archaeology:archaeolog as:as is:is director's:director'
"""
RUSSIAN_PAIRS = """
вагон:вагон вагонов:вагон важная:важн важнейшие:важн важнейшими:важн важничал:важнича важности:важност вазах:ваз
валялась:валя валяются:валя вами:вам павловной:павловн падает:пада падающего:пада падении:паден пакостей:пакост
пальто:пальт войны:войн фильмы:фильм красивая:красив странный:стран вероятность:вероятн прочитавшись:прочита
ёлки:ёлки тёмный:тёмны films:films
"""


def shape(word: str) -> str:
    cv_pattern = ""
    for letter in word:
        cv_pattern += (
            "V"
            if letter in "aeiou" or (letter == "y" and cv_pattern.endswith("C"))
            else "C"
        )
    return cv_pattern


def measure(word: str) -> int:
    return shape(word).count("VC")


def is_short(word: str) -> bool:
    return measure(word) == 1 and shape(word).endswith("CVC") and word[-1] not in "wxy"


def split_longest_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max(
        (candidate for candidate in suffixes if word.endswith(candidate)),
        key=len,
        default="",
    )
    return word.removesuffix(suffix), suffix


def porter_stem(word: str) -> str:
    if len(word) <= 2:
        return word
    stem, suffix = split_longest_suffix(word, stemming.PORTER_STEP_1A)
    word = stem + stemming.PORTER_STEP_1A.get(suffix, "")
    stem, suffix = split_longest_suffix(word, ["eed", "ed", "ing"])
    if suffix == "eed":
        word = stem + "ee" if measure(stem) else word
    elif suffix and "V" in shape(stem):
        ends_with_double_consonant = stem[-2:] == stem[-1] * 2 and shape(stem).endswith(
            "C"
        )
        if ends_with_double_consonant:
            word = stem if stem[-1] in "lsz" else stem[:-1]
        else:
            word = (
                stem + "e"
                if stem.endswith(("at", "bl", "iz")) or is_short(stem)
                else stem
            )
    if word.endswith("y") and "V" in shape(word[:-1]):
        word = word[:-1] + "i"
    for rules in (stemming.PORTER_STEP_2, stemming.PORTER_STEP_3):
        stem, suffix = split_longest_suffix(word, rules)
        word = stem + rules[suffix] if suffix and measure(stem) else word
    stem, suffix = split_longest_suffix(word, [*stemming.PORTER_STEP_4.split(), "ion"])
    if measure(stem) > 1 and (suffix != "ion" or stem[-1] in "st"):
        word = stem
    if word.endswith("e") and measure(word) and not is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def snowball_stem(word: str) -> str:
    cv_pattern = "".join(
        "V" if letter in stemming.RUSSIAN_VOWELS else "C" for letter in word
    )
    if "V" not in cv_pattern:
        return word
    prefix, rv_region = (
        word[: cv_pattern.index("V") + 1],
        word[cv_pattern.index("V") + 1 :],
    )

    def strip_suffix(suffixes: str, suffixes_after_a: str = "") -> bool:
        nonlocal rv_region
        stem, suffix = split_longest_suffix(
            rv_region, f"{suffixes} {suffixes_after_a}".split()
        )
        if not suffix or (
            suffix in suffixes_after_a.split() and not stem.endswith(("а", "я"))
        ):
            return False
        rv_region = stem
        return True

    if not strip_suffix(stemming.GERUND_2, stemming.GERUND_1):
        strip_suffix(stemming.REFLEXIVE)
        if strip_suffix(stemming.ADJECTIVE):
            strip_suffix(stemming.PARTICIPLE_2, stemming.PARTICIPLE_1)
        elif not strip_suffix(stemming.VERB_2, stemming.VERB_1):
            strip_suffix(stemming.NOUN)
    strip_suffix("и")
    stem, _ = split_longest_suffix(rv_region, stemming.DERIVATIONAL.split())
    if cv_pattern[: len(prefix + stem)].count("VC") >= 2:
        rv_region = stem
    if not strip_suffix("ь"):
        strip_suffix(stemming.SUPERLATIVE)
        rv_region = rv_region[:-1] if rv_region.endswith("нн") else rv_region
    return prefix + rv_region


def generate_words(alphabet: str, suffixes: list[str]) -> list[str]:
    """Generate short random stems with up to three suffixes to cover every rule and its conditions."""
    rng = random.Random(1)
    words = (
        "".join(
            rng.choices(alphabet, k=rng.randint(0, 6))
            + rng.choices(suffixes, k=rng.randint(0, 3))
        )
        for _ in range(60_000)
    )
    return sorted(set(words) - {""})


def collect_english_stems(spark, words) -> dict[str, str]:
    return dict(
        collect_rows(
            stem_english(frame(spark, zip(words, words), "word string, term string"))
        )
    )


def collect_russian_stems(spark, words) -> dict[str, str]:
    return dict(
        collect_rows(
            frame(spark, zip(words), "word string").select(
                "word", stemming.stem_russian(F.col("word"))
            )
        )
    )


def test_english_stems_match_published_examples(spark):
    expected = dict(pair.split(":") for pair in ENGLISH_PAIRS.split())
    assert collect_english_stems(spark, expected) == expected


def test_russian_stems_match_published_examples(spark):
    expected = dict(pair.split(":") for pair in RUSSIAN_PAIRS.split())
    assert collect_russian_stems(spark, expected) == expected


def test_english_stems_match_reference_on_random_words(spark):
    rule_suffixes = [
        *stemming.PORTER_STEP_1A,
        *stemming.PORTER_STEP_2,
        *stemming.PORTER_STEP_3,
    ]
    suffixes = [
        *rule_suffixes,
        *stemming.PORTER_STEP_4.split(),
        *"eed ed ing y e ll at bl iz sion tion".split() * 3,
    ]
    words = generate_words("aeiouyyybltszwx'é7𐐨", suffixes)
    assert collect_english_stems(spark, words) == {
        word: porter_stem(word) for word in words
    }


def test_russian_stems_match_reference_on_random_words(spark):
    suffix_classes = "GERUND_1 GERUND_2 ADJECTIVE PARTICIPLE_1 PARTICIPLE_2 REFLEXIVE VERB_1 VERB_2 NOUN"
    suffixes = " ".join(
        getattr(stemming, name) for name in suffix_classes.split()
    ).split()
    words = generate_words(
        "аеияёнвстx", suffixes + "ейш ейше ост ость нн а я".split() * 8
    )
    assert collect_russian_stems(spark, words) == {
        word: snowball_stem(word) for word in words
    }


def test_stems_very_long_words(spark):
    english = "ab" * 100_000 + "ational"
    russian = "ба" * 100_000 + "нейшими"
    assert collect_english_stems(spark, [english])[english] == porter_stem(english)
    assert collect_russian_stems(spark, [russian])[russian] == snowball_stem(russian)


def test_possessive_is_stripped_once(spark):
    expected = {
        "director's": "director",
        "it’s": "it",
        "a's's": "a's",
        "don't": "don't",
        "dogs": "dogs",
    }
    terms = frame(spark, zip(expected), "term string")
    assert (
        dict(collect_rows(terms.select("term", stemming.strip_possessive(terms.term))))
        == expected
    )
