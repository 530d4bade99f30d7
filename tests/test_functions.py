"""Tests for the column functions and the taxonomy against hard-coded expected values."""

import base64
import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pictopic.functions import files, numbers, text, times
from pictopic.functions.unicode_words import unicode_words
from pictopic.schemas import BINARY, DOUBLE, INT, STRING, TIMESTAMP
from pictopic.taxonomy import DEFAULT_TAXONOMY, Community, Taxonomy, category_name
from tests.helpers import TAXONOMY, assert_evaluates_to, evaluate, utc


def test_asset_filename_takes_extension_from_url_path_only(spark):
    cases = {
        "https://h.example/a.b.PNG?w=1.5#x.y": "x.PNG",
        "https://h.example/a.b/gallery/abc": "x.abc",
        "https://h.example/": "x.",
        "https://h.example": "x.",
        "https://h.example?next=/a.png": "x.",
        "https://h.example/two words.jp%20g ": "x.jp%20g ",
        "relative.gif": "x.gif",
        "": "x.",
        None: None,
    }
    assert_evaluates_to(
        spark, lambda url: files.asset_filename(F.lit("x"), url), STRING, cases
    )


def test_image_format_is_detected_from_magic_bytes(spark):
    cases = {
        b"\x89PNG\r\n\x1a\n": "png",
        b"\x89PNG\r\n\x1a": None,
        b"\xff\xd8\xff": "jpeg",
        b"II*\0": "tiff",
        b"MM\0*": "tiff",
        b"BMX": "bmp",
        b"RIFF\n\0\r\xffWEBP": "webp",
        b"RIFF1234WAVE": None,
        b" BM": None,
        b"GIF89a": None,
        b"": None,
        None: None,
    }
    assert_evaluates_to(spark, files.image_format, BINARY, cases)


def test_base64_has_no_line_breaks_and_round_trips(spark):
    contents = [bytes(range(255 - length, 255)) for length in (0, 1, 2, 57, 120, 255)]
    assert evaluate(spark, files.encode_base64, BINARY, contents) == [
        base64.b64encode(c).decode() for c in contents
    ]
    assert (
        evaluate(
            spark,
            lambda c: files.decode_base64(files.encode_base64(c)),
            BINARY,
            contents,
        )
        == contents
    )


def test_only_padded_standard_base64_is_decoded(spark):
    invalid_cases = dict.fromkeys(
        ["YQ", "Y Q=", "Y===", "YQ==YQ==", "-_-_", "data:,YQ==", "éé", None]
    )
    assert_evaluates_to(
        spark,
        files.decode_base64,
        STRING,
        {"YW\r\nJj\n": b"abc", "": b"", **invalid_cases},
    )


def test_percent_draw_depends_on_key_and_seed(spark):
    assert evaluate(spark, numbers.percent_draw, STRING, ["7", "7"]) == [7, 7]
    assert evaluate(
        spark, lambda key: numbers.percent_draw(key, seed=1), STRING, ["7"]
    ) != [7]


def test_epoch_to_timestamp_truncates_to_seconds_and_returns_null_out_of_range(spark):
    cases = {
        1726662896.789: "2024-09-18T12:34:56.000+0000",
        -1.5: "1969-12-31T23:59:59.000+0000",
        times.MIN_EPOCH_SECONDS - 0.5: "0001-01-01T00:00:00.000+0000",
        times.MAX_EPOCH_SECONDS + 0.5: "9999-12-31T23:59:59.000+0000",
        **dict.fromkeys(
            [
                times.MIN_EPOCH_SECONDS - 1.0,
                times.MAX_EPOCH_SECONDS + 1.0,
                1e17,
                1e300,
                math.nan,
                -math.inf,
                None,
            ]
        ),
    }
    assert_evaluates_to(
        spark,
        lambda epoch: times.format_timestamp(times.epoch_to_timestamp(epoch)),
        DOUBLE,
        cases,
    )


def test_parse_timestamp_accepts_exactly_two_formats(spark):
    invalid_inputs = [
        "",
        "2023-09-18",
        "2023-09-18T12:34:56Z",
        "2023-09-18T12:34:56.789+02:00",
        "2023-09-18T12:34:56.789Z\n",
        "2023-02-29T00:00:00.000Z",
        "2023-09-18T24:00:00.000Z",
        "2023-09-18T12:34:60.000Z",
        "2023-09-18T12:34:56.789+0060",
        "0001-01-01T00:00:00.000+0100",
        "+5",
        "1.5",
        "١٢",
        "9" * 30,
        None,
    ]
    valid_cases = {
        "2023-09-18T12:34:56.789+0200": utc(2023, 9, 18, 10, 34, 56, 789_000),
        "2024-02-29T23:00:00.000-0130": utc(2024, 3, 1, 0, 30),
        "1582-10-10T00:00:00.000Z": utc(1582, 10, 10),
        "-001": utc(1969, 12, 31, 23, 59, 59, 999_000),
    }
    assert_evaluates_to(
        spark,
        times.parse_timestamp,
        STRING,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_day_week_and_bucket_boundaries_use_utc(spark):
    timestamps = [
        utc(2024, 8, 4, 23, 59, 59),
        utc(2024, 8, 5),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    days, weeks = (
        evaluate(spark, truncate, TIMESTAMP, timestamps)
        for truncate in (times.utc_day, times.utc_week)
    )
    assert days == [date(2024, 8, 4), date(2024, 8, 5), date(1969, 12, 31)]
    assert weeks == [date(2024, 7, 29), date(2024, 8, 5), date(1969, 12, 29)]
    hours = evaluate(
        spark, lambda ts: times.bucket_start(ts, times.HOUR), TIMESTAMP, timestamps
    )
    assert hours == [utc(2024, 8, 4, 23), utc(2024, 8, 5), utc(1969, 12, 31, 23)]


def test_simple_words(spark):
    cases = {
        "The U.S. can't stop e-mail_spam": [
            "the",
            "u.s",
            "can't",
            "stop",
            "e",
            "mail_spam",
        ],
        "3.5 1,000 Éé! a..b 'c’d'": ["3.5", "1", "000", "éé", "a", "b", "c’d"],
        "a." * 50_000: ["a." * 49_999 + "a"],
        "?!": [],
        None: None,
    }
    assert_evaluates_to(spark, text.simple_words, STRING, cases)


def test_unicode_words(spark):
    family_emoji = "\U0001f468\u200d\U0001f469\u200d\U0001f467"
    flag_emoji = "\U0001f1ee\U0001f1f9"
    cases = {
        "The U.S. can't stop e-mail_spam": [
            "the",
            "u.s",
            "can't",
            "stop",
            "e",
            "mail_spam",
        ],
        "1,000.5 a.1 b:c 2:3 x2 ___ _y": [
            "1,000.5",
            "a",
            "1",
            "b:c",
            "2",
            "3",
            "x2",
            "_y",
        ],
        "Café हिन्दी": ["café", "हिन्दी"],
        "東京のタワー 한국": ["東", "京", "の", "タワー", "한국"],
        "ภาษาไทยok": ["ภาษาไทย", "ok"],
        f"lol\U0001f602\U0001f602{family_emoji}{flag_emoji}{flag_emoji}": [
            "lol",
            "\U0001f602",
            "\U0001f602",
            family_emoji,
            flag_emoji,
            flag_emoji,
        ],
        "\U0001f44d\U0001f3fd ❤\ufe0f #": ["\U0001f44d\U0001f3fd", "❤\ufe0f"],
        "x" * 60_000: ["x" * 255] * 235 + ["x" * 75],
        "": [],
        None: None,
    }
    assert_evaluates_to(spark, unicode_words, STRING, cases)


def test_keyword_length_limit_counts_code_points(spark):
    max_length_keyword = "\U0001f600" * 256
    assert_evaluates_to(
        spark,
        text.keyword_value,
        STRING,
        {max_length_keyword: max_length_keyword, "x" * 257: None, "": "", None: None},
    )


def test_run_lengths(spark):
    results = evaluate(
        spark, text.run_lengths, ArrayType(STRING), [["a", "a", "b", "c", "c", "c"], []]
    )
    assert [[tuple(run.values()) for run in runs] for runs in results] == [
        [("a", 2), ("b", 1), ("c", 3)],
        [],
    ]


def test_communities_match_exactly_and_default_to_other(spark):
    cases = {
        "Nbamemes": 0,
        "tvmemes": 1,
        "PoliticalMemes": 2,
        "nbamemes": 3,
        "Nbamemes ": 3,
        None: 3,
    }
    assert_evaluates_to(spark, DEFAULT_TAXONOMY.label, STRING, cases)
    assert_evaluates_to(
        spark, TAXONOMY.is_listed, STRING, {"hoops": True, "Hoops": False, None: False}
    )
    assert_evaluates_to(
        spark, Taxonomy(()).category, STRING, {"goals": "oth", None: "oth"}
    )
    assert len(DEFAULT_TAXONOMY.communities) == 19


def test_unknown_labels_map_to_other(spark):
    cases = {0: "sport", 1: "ent", 2: "pol", 3: "oth", 9: "oth", -1: "oth", None: "oth"}
    assert_evaluates_to(spark, category_name, INT, cases)


@pytest.mark.parametrize("name, expected", [("aces", "aces"), ("zebras", "hoops")])
def test_last_listed_community_breaks_ties_by_name(name, expected):
    tied_taxonomy = Taxonomy((*TAXONOMY.communities, Community(name, 5, 0, "sport")))
    assert set(tied_taxonomy.last_listed()) == {expected, "films", "Votes", "cats"}
