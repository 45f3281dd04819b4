"""Regex-based word and Unicode word boundary tokenizers.

All repetitions in the patterns are possessive. Java matches possessive quantifiers iteratively,
which avoids backtracking and stack overflows on arbitrarily long tokens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"

MAX_TOKEN_LENGTH = 255

# Character classes for the Unicode word boundary rules (UAX #29) and emoji (UTS #51).
# Java regular expressions have no built-in equivalents.
EXTEND = r"[\p{M}\p{Cf}\uFF9E\uFF9F\x{1F3FB}-\x{1F3FF}&&[^\u200B]]"
IDEOGRAPH = r"\p{IsHan}"
HIRAGANA = r"\p{IsHiragana}"
KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70]"
HANGUL = r"\p{IsHangul}"
HEBREW = r"[\u05D0-\u05F2\uFB1D\uFB1F-\uFB28\uFB2A-\uFB4F]"
SOUTHEAST_ASIAN = (
    r"[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}"
    r"&&[\p{L}\p{M}]]"
)
LETTER = rf"[a-zA-Zа-яА-Я[\p{{IsAlphabetic}}&&[^{EXTEND}{IDEOGRAPH}{HIRAGANA}{KATAKANA}{SOUTHEAST_ASIAN}]]]"
DIGIT = r"[\p{Nd}\u066B]"
CONNECTOR = r"[\p{Pc}\u202F]"
MID_NUM_LETTER = r"'.\u2018\u2019\u2024\uFE52\uFF07\uFF0E"
MID_LETTER = rf"[{MID_NUM_LETTER}:\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A]"
MID_NUM = rf"[{MID_NUM_LETTER},;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B]"
REGIONAL_INDICATOR = r"[\x{1F1E6}-\x{1F1FF}]"
PICTOGRAPH = (
    r"[\u00A9\u00AE\u203C\u2049\u2122\u2139\u2194-\u2199\u21A9\u21AA\u231A\u231B\u2328\u2388\u23CF\u23E9-\u23F3"
    r"\u23F8-\u23FA\u24C2\u25AA\u25AB\u25B6\u25C0\u25FB-\u25FE\u2600-\u2605\u2607-\u2612\u2614-\u2685\u2690-\u2705"
    r"\u2708-\u2712\u2714\u2716\u271D\u2721\u2728\u2733\u2734\u2744\u2747\u274C\u274E\u2753-\u2755\u2757\u2763-\u2767"
    r"\u2795-\u2797\u27A1\u27B0\u27BF\u2934\u2935\u2B05-\u2B07\u2B1B\u2B1C\u2B50\u2B55\u3030\u303D\u3297\u3299"
    r"\x{1F000}-\x{1F0FF}\x{1F170}\x{1F171}\x{1F17E}\x{1F17F}\x{1F18E}\x{1F191}-\x{1F19A}\x{1F201}\x{1F202}\x{1F21A}"
    r"\x{1F22F}\x{1F232}-\x{1F23A}\x{1F250}-\x{1F53D}\x{1F546}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F7E0}-\x{1F7FF}"
    r"\x{1F90C}-\x{1F93A}\x{1F93C}-\x{1F945}\x{1F947}-\x{1FAFF}]"
)

_MARKS = f"{EXTEND}*+"
_ALPHANUMERIC = (
    rf'{HEBREW}{_MARKS}"{_MARKS}(?={HEBREW})'
    rf"|{LETTER}{_MARKS}(?:{MID_LETTER}{_MARKS}(?={LETTER}))?+"
    rf"|{DIGIT}{_MARKS}(?:{MID_NUM}{_MARKS}(?={DIGIT}))?+"
)
_WORD_PART = f"(?:(?:{_ALPHANUMERIC})++|(?:{KATAKANA}{_MARKS})++)"
_CONNECTOR_WITH_MARKS = f"(?:{CONNECTOR}{_MARKS})"
_FINAL_QUOTE = f"(?:'(?<={HEBREW}{EXTEND}{{0,8}}'){_MARKS})"
_BOUNDED_WORD = f"(?<!{CONNECTOR}){_CONNECTOR_WITH_MARKS}*+{_WORD_PART}(?:{_CONNECTOR_WITH_MARKS}++{_WORD_PART}?+)*+{_FINAL_QUOTE}?"
_KEYCAP = r"[0-9#*]\uFE0F?\u20E3"
_EMOJI = rf"(?:{REGIONAL_INDICATOR}{_MARKS}){{2}}|{PICTOGRAPH}{_MARKS}(?:(?<=\u200D){PICTOGRAPH}{_MARKS})*+"
_UNSPACED = f"[{IDEOGRAPH}{HIRAGANA}]{_MARKS}|(?:{SOUTHEAST_ASIAN}{_MARKS})++"
# Fast path: spaces, punctuation and simple words make up most text, so check them before the general rules.
_SIMPLE_WORD = r"[a-zA-Zа-яА-Я]++(?=[.,!?]?(?: |\z))"
_BOUNDED_TOKEN = (
    rf"(?![ .,!?])(?:{_SIMPLE_WORD}|{_KEYCAP}|{_BOUNDED_WORD}|{_UNSPACED}|{_EMOJI})"
)
_MID_WORD_PUNCTUATION = f"[{MID_LETTER}{MID_NUM}]"
_TOKEN_CHUNK = rf"(?!{_MID_WORD_PUNCTUATION}).{{1,{MAX_TOKEN_LENGTH}}}(?:\z|(?<!{_MID_WORD_PUNCTUATION}))"


def words(text: Column) -> Column:
    """Extract runs of letters, numbers and underscores, optionally joined by single apostrophes or full stops."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_boundary_tokens(text: Column) -> Column:
    """Tokenize text on Unicode word boundaries, matching a search server's standard tokenizer.

    Unlike :func:`words`, this keeps ``1,000`` and combining accents intact, emits one token per
    ideograph or emoji sequence, and splits long words into chunks of ``MAX_TOKEN_LENGTH`` characters.
    The server lowercases per character, which matters for İ and Σ, so those two are lowercased here.
    """

    def split_long_token(token: Column) -> Column:
        is_too_long = F.length(token) > MAX_TOKEN_LENGTH
        return F.when(
            is_too_long, F.regexp_extract_all(token, F.lit(_TOKEN_CHUNK), 0)
        ).otherwise(F.array(token))

    text = F.replace(F.replace(text, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ"))
    return F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(_BOUNDED_TOKEN), 0), split_long_token
        )
    )


def token_type(token: Column) -> Column:
    """Return the type of a token produced by :func:`word_boundary_tokens`."""
    return (
        F.when(token.rlike(r"\A[a-zA-Zа-яА-Я]"), "alphanum")
        .when(token.rlike(rf"\A(?:{_KEYCAP}|{_EMOJI})\z"), "emoji")
        .when(token.rlike(rf"\A{IDEOGRAPH}"), "ideographic")
        .when(token.rlike(rf"\A{HIRAGANA}"), "hiragana")
        .when(token.rlike(rf"\A{SOUTHEAST_ASIAN}"), "southeast_asian")
        .when(token.rlike(rf"\A(?:{KATAKANA}{_MARKS})++\z"), "katakana")
        .when(token.rlike(rf"\A(?:{HANGUL}{_MARKS})++\z"), "hangul")
        .when(token.rlike(f"{LETTER}|{KATAKANA}"), "alphanum")
        .otherwise("num")
    )


def lower_case(token: Column) -> Column:
    """Lowercase a token. Non-ASCII text needs an explicit collation, or Spark would use each executor's locale."""
    unicode_lower = F.lower(F.collate(token, "UNICODE")).cast("binary").cast("string")
    return F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        unicode_lower
    )
