"""Unicode word segmentation (UAX #29), as performed by a search engine's standard analyzer.

Unlike ``simple_words``, this does not split 1,000 or accented letters, emits one token per emoji and
per Han or Hiragana character, and keeps runs of Katakana and of scripts like Thai together.
The rules form a single Java regex, so segmentation runs in the JVM. Rule numbers refer to the standard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TERM_CHARS = 255

# The Word_Break classes of UAX #29, table 3, built from the character properties that Java supports.
_EXTEND = r"[\p{M}\p{Cf}\uFF9E\uFF9F\x{1F3FB}-\x{1F3FF}&&[^\u200B]]"
_KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70]"
_HEBREW = r"[\u05D0-\u05F2\uFB1D-\uFB4F&&\p{Lo}]"
_IDEOGRAPH = r"[\p{IsHan}\p{IsHiragana}\p{IsIdeographic}]"
_SOUTHEAST_ASIAN = (
    r"[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}"
    r"\p{IsTai_Tham}\p{IsTai_Viet}\p{IsAhom}&&\p{L}]"
)
_LETTER = (
    rf"[a-z[\p{{IsAlphabetic}}&&[^{_IDEOGRAPH}{_KATAKANA}{_SOUTHEAST_ASIAN}{_EXTEND}]]]"
)
_NUMERIC = r"[\p{Nd}\u066B]"
_MID_NUM_LET = r".'\u2018\u2019\u2024\uFE52\uFF07\uFF0E"
_MID_LETTER = rf"[{_MID_NUM_LET}:\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A]"
_MID_NUMBER = rf"[{_MID_NUM_LET},;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B]"
_CONNECTOR = r"[\p{Pc}\u202F]"
_REGIONAL_INDICATOR = r"[\x{1F1E6}-\x{1F1FF}]"
_PICTOGRAPH = (
    r"[\u00A9\u00AE\u203C\u2049\u2122\u2194-\u2199\u21A9\u21AA\u231A\u231B\u2328\u23CF\u23E9-\u23FA"
    r"\u25AA\u25AB\u25B6\u25C0\u25FB-\u25FE\u2600-\u2767\u2795-\u2797\u27A1\u27B0\u27BF\u2934\u2935"
    r"\u2B05-\u2B07\u2B1B\u2B1C\u2B50\u2B55\u3030\u303D\u3297\u3299"
    r"\x{1F000}-\x{1F1E5}\x{1F201}-\x{1F3FA}\x{1F400}-\x{1FAFF}]"
)

# WB4: marks, format characters and joiners attach to the preceding character.
_TRAILING_EXTEND = rf"(?:(?=[^\x00-\x7F]){_EXTEND})*+"
_ALPHANUMERIC = (
    rf'(?:{_HEBREW}{_TRAILING_EXTEND}(?:\'{_TRAILING_EXTEND}|"{_TRAILING_EXTEND}(?={_HEBREW}))'  # WB7a to WB7c
    rf"|{_LETTER}{_TRAILING_EXTEND}(?:{_MID_LETTER}{_TRAILING_EXTEND}(?={_LETTER}))?"  # WB5 to WB7, WB9
    rf"|{_NUMERIC}{_TRAILING_EXTEND}(?:{_MID_NUMBER}{_TRAILING_EXTEND}(?={_NUMERIC}))?)++"  # WB8, WB10 to WB12
)
_WORD_SEGMENT = rf"(?:{_ALPHANUMERIC}|(?:{_KATAKANA}{_TRAILING_EXTEND})++)"  # WB13
_CONNECTORS = rf"(?:{_CONNECTOR}{_TRAILING_EXTEND})++"
_WORD = rf"(?:(?<!{_CONNECTOR}){_CONNECTORS})?{_WORD_SEGMENT}(?:{_CONNECTORS}{_WORD_SEGMENT}?)*+"  # WB13a, WB13b
_NON_ASCII_TERM = (
    rf"{_IDEOGRAPH}{_TRAILING_EXTEND}|(?:{_SOUTHEAST_ASIAN}{_TRAILING_EXTEND})++"
    rf"|{_PICTOGRAPH}{_TRAILING_EXTEND}(?:(?<=\u200D){_PICTOGRAPH}{_TRAILING_EXTEND})*+"  # WB3c
    rf"|{_REGIONAL_INDICATOR}{_TRAILING_EXTEND}{_REGIONAL_INDICATOR}{_TRAILING_EXTEND}"  # WB15, WB16
)
_KEYCAP = r"[#*]\uFE0F?\u20E3"
# Fast paths that bypass the slow classes above: characters that cannot start a token, and plain ASCII words.
_INVALID_START = r"[\x00-\x22\x24-\x29\x2B-\x2F\x3A-\x40]"
_PLAIN_WORD = r"[a-z0-9]++(?=[.,!?:;]?(?:\s|\z))"
_TERM = rf"(?!{_INVALID_START})(?:{_PLAIN_WORD}|{_WORD}|{_KEYCAP}|(?=[^\x00-\x7F])(?:{_NON_ASCII_TERM}))"


def unicode_words(text: Column, max_chars: int = MAX_TERM_CHARS) -> Column:
    """Tokenize text into lower-case terms, in order. Terms longer than ``max_chars`` are split, not truncated."""
    words = F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)
    return F.regexp_extract_all(
        F.array_join(words, " "), F.lit(f"[^ ]{{1,{max_chars}}}"), 0
    )
