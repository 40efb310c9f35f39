"""Test column expressions on known examples and edge cases."""

import json
import math
import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from sluicebox.functions import text
from sluicebox.functions.draws import uniform
from sluicebox.functions.numbers import damped_zscore, finite_number
from sluicebox.functions.payloads import (
    decode_error_reason,
    decode_json_object,
    encode_json_object,
)
from sluicebox.functions.times import utc_date, utc_hour
from sluicebox.functions.vectors import is_usable, vector_status
from sluicebox.plans.messages.exploration import FEATURE_EXTRACTORS
from tests.helpers import frame, collect_rows


def apply(spark, function, data_type, values) -> list:
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in collect_rows(df.select(function(col("value")).alias("result")))
    ]


def assert_cases(spark, function, data_type, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, function, data_type, cases))) == cases


def test_text_feature_extractors(spark):
    cases = {
        "WIN 100!!! Call now.": [20, 8, 2, 0.4, 2, 3 / 13],
        "École £5": [8, 3, 1, 0.2, 0, 1 / 6],
        "?!?": [3, 3, 1, 0, 1.5, 0],
        "": [0, 0, 0, 0, 0, 0],
        "a-b--c.\u00a0🙂 . \n": [13, 7, 2, 0, 2.5, 0],
        "٣²": [2, 1, 1, 0, 0, 0.5],
    }
    assert_cases(
        spark,
        lambda value: array(
            *[extractor(value) for extractor in FEATURE_EXTRACTORS.values()]
        ),
        "string",
        cases,
    )


def test_words_excludes_hyphenated_tokens(spark):
    cases = {
        "e-mail it's £50": ["it", "s", "50"],
        "a--b c- -d x-y-z": ["a", "b", "c", "d"],
        "cafe\u0301s 𝐀-b 山川": ["cafe", "s", "山川"],
        "...": [],
    }
    assert_cases(spark, text.words, "string", cases)


def test_regexes_handle_very_long_input(spark):
    hyphenated = "a-" * 300_000 + "a"
    dots = "." * 300_000 + "x"
    assert apply(spark, text.word_count, "string", [hyphenated]) == [1]
    assert apply(spark, text.words, "string", [hyphenated + " end"]) == [["end"]]
    assert apply(spark, text.sentence_count, "string", [dots]) == [1]


def test_character_ngrams_count_code_points(spark):
    cases = {"a🙂\nb": ["a🙂", "🙂\n", "\nb"], "a": [], "": []}
    assert_cases(spark, lambda value: text.character_ngrams(value, 2), "string", cases)


def test_blank_text(spark):
    cases = {
        None: True,
        "": True,
        " \t\n\u00a0\u2003": True,
        " 0 ": False,
        "\u200b": False,
    }
    assert_cases(spark, text.is_blank, "string", cases)


def test_finite_number_parses_only_finite_decimal_strings(spark):
    valid_cases = {
        " 6.5 ": 6.5,
        "+6.2": 6.2,
        ".5": 0.5,
        "5.": 5.0,
        "1E1": 10.0,
        "-999": -999.0,
    }
    invalid_inputs = [
        None,
        "",
        "NaN",
        "-Infinity",
        "6,8",
        "1d",
        "0x1p1",
        "1e999",
        "1e",
        ".",
        "6.5\n",
        "٣",
        "1 2",
    ]
    assert_cases(
        spark, finite_number, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_damped_zscore(spark):
    cases = [
        (4, 1.0, 2.0),
        (0, 1.0, 2.0),
        (9, 9.0, 0.0),
        (99, None, None),
        (None, 2.0, 2.0),
        (-5, None, None),
    ]
    df = frame(spark, "value bigint, mean double, deviation double", cases)
    scores = [
        row[0]
        for row in df.select(damped_zscore(df.value, df.mean, df.deviation)).collect()
    ]
    assert scores == pytest.approx([math.log10(2.5), 0, 1, 2, 0, 0])


def test_time_buckets_use_utc(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 30, 0, 1, UTC),
    ]
    assert apply(spark, utc_date, "timestamp", timestamps) == [
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]
    expected_hours = [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]
    assert apply(spark, utc_hour, "timestamp", timestamps) == expected_hours


def test_vector_validation(spark):
    vectors = [
        None,
        [],
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
        [0.0, -0.0],
        [0.0, 1e-40],
    ]
    statuses = ["missing", "missing", "invalid", "invalid", "invalid", "zero", "ok"]
    assert apply(spark, vector_status, "array<float>", vectors) == statuses
    assert apply(spark, is_usable, "array<float>", vectors) == [False] * 5 + [True] * 2


def test_samples_are_uniform_independent_and_deterministic_per_key(spark):
    def draw_samples(num_partitions: int) -> np.ndarray:
        df = spark.range(0, 20_000, 1, num_partitions)
        columns = [
            uniform("a", 1, "id"),
            uniform("b", 1, "id"),
            uniform("a", 2, "id"),
            col("id") / 20_000,
        ]
        return np.array(df.select(*columns).collect())

    samples = draw_samples(1)
    assert np.array_equal(samples, draw_samples(7))
    assert 0 <= samples.min() and samples.max() < 1
    assert np.abs(samples.mean(axis=0) - 0.5).max() < 0.01
    assert np.abs(np.corrcoef(samples.T) - np.eye(4)).max() < 0.03


def test_decoding_reads_top_level_keys_exactly(spark):
    cases = {
        b' {"ph": " 6 ", "x": [1]}\n': " 6 ",
        b'{"ph": 6.25}': "6.25",
        b'{"x": 1,"ph" :0.000010 }': "0.000010",
        b'{"ph": -1E400}': "-1E400",
        b'{"ph": ",\\"ph\\":1"}': ',"ph":1',
        b'{"ph": true}': "true",
        b'{"ph": {"ph": 6.5}}': '{"ph":6.5}',
        b'{"ph": [1.10, 1e2, 12345678901234567890.123]}': "[1.10,1e2,12345678901234567890.123]",
        b'{"x": [{}], "ph": [ {"a ]\\"": "\\\\"},\n[] ], "y": ":1"}': '[{"a ]\\"":"\\\\"},[]]',
        b'{"x": "[", "p\\u0068": 1.10}': "1.10",
        b'{"ph": "1", "ph": "2"}': "2",
        b'{"ph": "1", "ph": null}': None,
        b'{"PH": "1", "probe": {"ph": "2"}}': None,
        b'{"p\\u0068": "\\u00b5"}': "µ",
        b"{}": None,
    }
    assert_cases(
        spark,
        lambda payload: decode_json_object(payload, ["ph"])["ph"],
        "binary",
        cases,
    )
    assert_cases(
        spark,
        lambda payload: decode_json_object(payload, ["ph"]).isNull(),
        "binary",
        dict.fromkeys(cases, False),
    )


def test_decoding_requires_single_valid_json_object(spark):
    # Synthetic malformed payloads.
    invalid_payloads = [
        b" ",
        b"null",
        b"6.5",
        b'"ping"',
        b"[]",
        b'[{"ph": "1"}]',
        b'{"ph": "1"',
        b"\xef\xbb\xbf{}",
    ]
    invalid_payloads += [
        b'{"ph": "1"} x',
        b"{}{}",
        b"{},{}",
        b'{}],"items":[{}',
        b"{}]}",
    ]
    invalid_payloads += [
        b"{'ph': '1'}",
        b'{"ph": NaN}',
        b'{"ph": 01}',
        b'{"ph": "1",}',
        b'{"ph": "a\tb"}',
        b'{"x": "\\q"}',
    ]
    invalid_payloads += [
        b'{"ph": [1 2]}',
        b'{"ph": [1,]}',
        b'{"ph": [}}',
        b"{[]: 1}",
        b"{1: 2}",
        b'{"x": [], "y": 1}]}',
    ]
    cases = {
        None: "no_payload",
        b"": "no_payload",
        b'{"unit": "\xb5S"}': "bad_encoding",
        b"{}": None,
    }
    cases |= dict.fromkeys(invalid_payloads, "not_json_object")
    assert_cases(
        spark,
        lambda payload: decode_error_reason(
            payload, decode_json_object(payload, ["ph"])
        ),
        "binary",
        cases,
    )


def test_decoding_accepts_same_payloads_as_strict_parser(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(
                json.loads(payload.decode(), parse_constant=reject_constant), dict
            )
        except ValueError:
            return False

    # Fuzz the decoder by mutating a valid payload at random offsets.
    rng, payloads = random.Random(0), []
    for _ in range(5000):
        payload = bytearray(
            '{"x": [1, {"ph": null}], "ph": -6.5e1, "unit": "µ\\n", "ph": 10}'.encode()
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            payload[offset : offset + rng.randrange(3)] = rng.choices(
                b'{}[]",:\\ 0e.-\t\f/', k=rng.randrange(2)
            )
        payloads.append(bytes(payload))
    decoded_flags = apply(
        spark,
        lambda payload: decode_json_object(payload, ["ph"]).isNotNull(),
        "binary",
        payloads,
    )
    assert [
        payload
        for payload, is_decoded in zip(payloads, decoded_flags)
        if is_decoded != is_json_object(payload)
    ] == []
    assert 500 < sum(decoded_flags) < 4500


def test_encoding_preserves_key_order_nulls_and_special_characters(spark):
    df = frame(spark, "a string, b string", [('"\\\n\u00a0🙂', None)])
    encoded = df.select(encode_json_object({"Second": "b", "First": "a"})).first()[0]
    assert list(json.loads(encoded).items()) == [
        ("Second", None),
        ("First", '"\\\n\u00a0🙂'),
    ]
