"""English and Russian stemmers for lowercase terms, implemented with built-in string expressions.

Patterns are matched against the reversed term. Each suffix becomes a prefix, which matches or fails
immediately, and conditions on the stem become lookaheads. This is cheap enough to run on every
token, so text analysis needs neither Python workers nor a join with a vocabulary table.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# The suffix rules of M. F. Porter, "An algorithm for suffix stripping" (1980), with the author's
# later changes to step 2 (bli, logi).
PORTER_STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
PORTER_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
PORTER_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
PORTER_STEP_4 = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize"
)

# Suffix classes of the Snowball Russian algorithm. Group 1 suffixes must follow а or я.
GERUND_1 = "в вши вшись"
GERUND_2 = "ив ивши ившись ыв ывши ывшись"
ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE_1 = "ем нн вш ющ щ"
PARTICIPLE_2 = "ивш ывш ующ"
REFLEXIVE = "ся сь"
VERB_1 = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
VERB_2 = "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю"
NOUN = "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"
SUPERLATIVE = "ейш ейше"
DERIVATIONAL = "ост ость"

ENGLISH_VOWELS = "aeiouy"
RUSSIAN_VOWELS = "аеиоуыэюя"


def porter_stemmer_steps(column: str) -> list[Column]:
    """Return the Porter stemmer steps as expressions to assign to ``column`` in order.

    Terms of one or two characters are left unchanged. Any non-vowel character counts as a consonant.
    """
    word = F.col(column)
    has_vowel = _has_vowel(ENGLISH_VOWELS)
    measure_1 = _min_measure_pattern(ENGLISH_VOWELS, 1)
    measure_2 = _min_measure_pattern(ENGLISH_VOWELS, 2)
    one_short_syllable = r"[^aeiouywxY][aeiouy][^aeiouy]++\z"
    inflection = f"(?!{_suffix_pattern('eed')}){_suffix_pattern('ed ing')}{has_vowel}"
    doubled_consonant = r"([^aeiouylsz])(?=\1)|Y(?=y)"

    def build_step(suffixes: Iterable[str], replacements: Mapping[str, str]) -> Column:
        # Most words have none of a step's suffixes, so a cheap pre-check skips the regexes.
        min_length = min(map(len, suffixes))
        suffix_tails = " ".join(sorted({suffix[-min_length:] for suffix in suffixes}))
        may_match = F.contains(
            F.lit(suffix_tails), F.substring(word, -min_length, min_length)
        )
        return F.when(may_match, _replace_suffixes(word, replacements)).otherwise(word)

    # Until the last step, Y marks a consonant y, and a trailing Z sentinel prevents stemming of short terms.
    marked = F.when(F.length(word) <= 2, F.concat(word, F.lit("Z")))
    return [
        marked.when(
            word.contains("y"), F.regexp_replace(word, r"(\A|[aeiouy])y", "$1Y")
        ).otherwise(word),
        build_step(PORTER_STEP_1A, _longest_suffix_replacements(PORTER_STEP_1A, "")),
        build_step(
            ["ed", "ing"],
            {
                f"{inflection}(?={_suffix_pattern('at bl iz')}|{one_short_syllable})": "e",
                f"d(?=ee{measure_1})|{inflection}(?:{doubled_consonant})?": "",
            },
        ),
        build_step(["y", "Y"], {f"[yY]{has_vowel}": "i"}),
        build_step(
            PORTER_STEP_2, _longest_suffix_replacements(PORTER_STEP_2, measure_1)
        ),
        build_step(
            PORTER_STEP_3, _longest_suffix_replacements(PORTER_STEP_3, measure_1)
        ),
        build_step(
            [*PORTER_STEP_4.split(), "ion"],
            {
                f"(?>{_suffix_pattern(PORTER_STEP_4)}|{_suffix_pattern('ion')}(?=[st])){measure_2}": ""
            },
        ),
        build_step(
            ["e", "ll"],
            {f"(?:e{measure_1}(?!{one_short_syllable}))?(?:l(?=l){measure_2})?": ""},
        ),
        F.replace(F.replace(word, F.lit("Y"), F.lit("y")), F.lit("Z")),
    ]


def strip_possessive(term: Column) -> Column:
    """Remove a trailing ``'s`` written with a straight or curly apostrophe."""
    return F.when(
        term.endswith("'s") | term.endswith("’s"), F.left(term, F.length(term) - 2)
    ).otherwise(term)


def stem_russian(term: Column) -> Column:
    """Return the Snowball Russian stem, using the variant that treats ё as a distinct, non-vowel letter.

    Each step only strips a suffix, so the whole algorithm fits in a single regex.
    """
    after_vowel = _has_vowel(RUSSIAN_VOWELS)

    def strip_pattern(suffixes: str, group_1_suffixes: str = "") -> str:
        group_1_branch = (
            f"|{_suffix_pattern(group_1_suffixes)}(?=[ая]{after_vowel})"
            if group_1_suffixes
            else ""
        )
        return f"(?>{_suffix_pattern(suffixes)}{after_vowel}{group_1_branch})"

    adjectival = (
        f"{strip_pattern(ADJECTIVE)}{strip_pattern(PARTICIPLE_2, PARTICIPLE_1)}?"
    )
    inflection = f"{strip_pattern(GERUND_2, GERUND_1)}|{strip_pattern(REFLEXIVE)}?(?:{adjectival}|{strip_pattern(VERB_2, VERB_1)}|{strip_pattern(NOUN)})?"
    derivation = (
        f"{strip_pattern(DERIVATIONAL)}{_min_measure_pattern(RUSSIAN_VOWELS, 2)}"
    )
    doubled_n = f"(?:н(?=н{after_vowel}))"
    final_step = (
        f"{strip_pattern(SUPERLATIVE)}{doubled_n}?|{doubled_n}|{strip_pattern('ь')}"
    )
    stem = _replace_suffixes(
        term,
        {
            f"(?:{inflection}){strip_pattern('и')}?(?:{derivation})?(?:{final_step})?": ""
        },
    )
    return F.when(F.substring(term, -1, 1).between("а", "я"), stem).otherwise(term)


def _suffix_pattern(suffixes: str) -> str:
    """Build a regex that matches the longest of the space-separated suffixes in a reversed word."""
    return (
        "(?:"
        + "|".join(
            suffix[::-1] for suffix in sorted(suffixes.split(), key=len, reverse=True)
        )
        + ")"
    )


def _has_vowel(vowels: str) -> str:
    return f"(?=[^{vowels}]*+[{vowels}])"


def _min_measure_pattern(vowels: str, min_measure: int) -> str:
    """Build a lookahead requiring at least ``min_measure`` vowel-consonant sequences in the stem."""
    return f"(?=[{vowels}]*+" + f"[^{vowels}]++[{vowels}]++" * min_measure + ")"


def _replace_suffixes(word: Column, replacements: Mapping[str, str]) -> Column:
    """Apply each regex replacement to the end of the word, in order."""
    reversed_word = F.reverse(word)
    for pattern, replacement in replacements.items():
        reversed_word = F.regexp_replace(
            reversed_word, rf"\A(?:{pattern})", replacement[::-1]
        )
    return F.reverse(reversed_word)


def _longest_suffix_replacements(
    rules: Mapping[str, str], condition: str
) -> dict[str, str]:
    """Build replacements that apply the rule for the longest matching suffix if the stem meets ``condition``.

    Rules that append the same letters share a pattern. Removal-only rules run last, because their
    output could match another suffix.
    """
    patterns = defaultdict(list)
    for suffix, replacement in rules.items():
        prefix = commonprefix([suffix, replacement])
        no_longer_suffix = "".join(
            f"(?!{_suffix_pattern(other)})"
            for other in rules
            if other != suffix and other.endswith(suffix)
        )
        removed, added = suffix.removeprefix(prefix), replacement.removeprefix(prefix)
        patterns[added].append(
            f"{no_longer_suffix}{_suffix_pattern(removed)}(?={_suffix_pattern(prefix)}{condition})"
        )
    return {
        "|".join(patterns[added]): added
        for added in sorted(patterns, key=len, reverse=True)
    }
