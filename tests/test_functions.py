"""Unit tests for column expressions, with a focus on edge cases and boundary values."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.support import create_df, collect_dicts
from threadlake.functions.flags import parse_flag_column
from threadlake.functions.json import (
    JsonValue,
    is_json,
    is_json_object,
    members,
    parse,
    top_level_keys,
    type_at,
)
from threadlake.functions.text import has_text, preview, strip, words
from threadlake.functions.time import to_instant, utc_day, utc_hour, utc_week


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(spark, {"value": data_type}, [(value,) for value in values])
    return [
        row["out"]
        for row in collect_dicts(df.select(expression(col("value")).alias("out")))
    ]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def parse_json_field(text, data_type="string"):
    wrapped = concat(lit('{"v": '), text, lit("}"))
    return JsonValue(wrapped, parse(wrapped, {"v": data_type}))["v"]


def reference_json_type(text):
    """Return the Python type of the parsed text, or None if it is not standard JSON."""
    try:
        return type(json.loads(text, parse_constant=int))
    except (TypeError, ValueError):
        return None


def test_json_validation_matches_standard_parser(spark):
    # Synthetic inputs, deliberately corrupted to fuzz the validators.
    valid_texts = [
        '{"a": [1, -2.5e3, {"b": null}], "a": "x\\n\\"y"}',
        " [true, 0] ",
        '"s"',
        "10",
        "null",
    ]
    texts = [
        None,
        "",
        " ",
        "{'a': 1}",
        "NaN",
        '{"a": NaN}',
        "-Infinity",
        "01",
        '"a\tb"',
        "{} {}",
    ]
    texts += ["{},{}", "1,2", "1]", "1],[2", '{},{"_seal":"1"}]', "{}\f", "\ufeff{}"]
    texts += ["/**/{}", "{}//", '1,"a":2', '1],"a":[2', "1}", "]"]
    texts += ['{"_seal": [1]}', '{"_seal": nul, "a": 1}', '{"_seal": [nul], "a": 1}']
    rng = random.Random(0)
    for _ in range(3000):
        text = rng.choice(valid_texts)
        offset = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ \n1ex'])
        num_removed = rng.randrange(3)
        texts.append(text[:offset] + inserted + text[offset + num_removed :])
    texts += valid_texts
    assert_expression_results(
        spark, is_json, {text: reference_json_type(text) is not None for text in texts}
    )
    assert_expression_results(
        spark,
        is_json_object,
        {text: reference_json_type(text) is dict for text in texts},
    )


def test_is_json_handles_deep_nesting(spark):
    deep_object = '{"a":' * 20_000 + "1" + "}" * 20_000
    deep_array = "[" * 5000 + "]" * 5000
    texts = [deep_object, deep_object[:-1], deep_array, deep_array + "]", "9" * 2000]
    assert evaluate_expression(spark, is_json, texts) == [
        True,
        False,
        True,
        False,
        True,
    ]


def test_parses_siblings_of_deeply_nested_value(spark):
    deep_object = '{"[\\"": ' * 3000 + "[]" + "}" * 3000
    [parsed_members] = evaluate_expression(
        spark, members, [f'{{"a": {deep_object}, "b": "}}", "c": [1]}}']
    )
    assert [member["value"] for member in parsed_members] == [deep_object, "}", "[1]"]
    assert evaluate_expression(
        spark, top_level_keys, [f'{{"a": {deep_object}, "b": 1}}']
    ) == [["a", "b"]]


def test_preserves_number_formatting(spark):
    rng = random.Random(0)
    texts = [
        "1.00",
        "1e0",
        "12345678.5",
        "1e400",
        "0.1234567890123456789",
        "-0.0001",
        "2E-3",
    ]
    numbers = [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9) for _ in range(2000)]
    texts += [f"{number:.{rng.randint(1, 12)}f}" for number in numbers]
    assert_expression_results(
        spark,
        lambda text: parse_json_field(text).read("string"),
        {text: text for text in texts},
    )
    parsed_arrays = evaluate_expression(
        spark,
        lambda text: parse_json_field(text, "array<string>").parsed,
        ['[{"n":1e400}]'],
    )
    assert parsed_arrays == [['{"n":1e400}']]


def test_truthiness_uses_parsed_value(spark):
    texts = [
        "null",
        "false",
        "0",
        "-0",
        "0.00",
        "-0.0",
        "0e5",
        '""',
        "[ ]",
        "{ }",
        "true",
        "0.1",
    ]
    texts += [
        '"false"',
        '"0"',
        '"[]"',
        '"{}"',
        '"null"',
        '" "',
        "[0]",
        '{"a": null}',
        "-1",
    ]
    cases = {text: bool(json.loads(text)) for text in texts}
    assert_expression_results(
        spark, lambda text: parse_json_field(text).truthy(), cases
    )


def test_string_fields_cast_scalars_and_reject_containers(spark):
    cases = {
        "1.0": "1.0",
        "7": "7",
        "true": "true",
        '"[1]"': "[1]",
        '"{}"': "{}",
        '""': "",
    }
    assert_expression_results(
        spark,
        lambda text: parse_json_field(text).read("string"),
        cases | {"[1]": None, "{}": None},
    )


def test_integer_fields_reject_other_types_and_overflow(spark):
    cases = {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        '"1"': None,
        "1.5": None,
        "true": None,
    }
    assert_expression_results(
        spark, lambda text: parse_json_field(text, "bigint").read("bigint"), cases
    )


def test_objects_skips_non_objects_and_preserves_positions(spark):
    def get_object_positions(text):
        return parse_json_field(text, "array<string>").objects()["position"]

    assert_expression_results(
        spark,
        get_object_positions,
        {'[1, {}, "{}", null, [{}], {"a": 1}]': [1, 5], "{}": [], "null": []},
    )


def test_members_reports_types_and_keeps_last_duplicate_key(spark):
    [parsed_members] = evaluate_expression(
        spark, members, ['{"a": 1, "b\\"": "1", "a": [2], "c": null}']
    )
    assert [tuple(member.values()) for member in parsed_members] == [
        ('b"', "1", "string"),
        ("a", "[2]", "array"),
        ("c", None, None),
    ]


def test_type_at_returns_json_type_for_key(spark):
    cases = {
        '{"v": ""}': "string",
        '{"v": -1}': "number",
        '{"v": false}': "boolean",
        "{}": None,
    }
    assert_expression_results(spark, lambda text: type_at(text, "v"), cases)


@pytest.mark.parametrize(
    ("kind", "deleted", "kept"),
    [
        (
            "string",
            ["TRUE", "1", "t", "Yes"],
            ["y", "2", "1.0", " true", "true\n", "", None],
        ),
        ("double", [1.0, 2.0, -1.0], [0.0, 0.5, -0.9, float("nan"), None]),
        ("bigint", [1, -(2**63)], [0, None]),
        ("boolean", [True], [False, None]),
    ],
)
def test_deleted_flag_depends_on_column_type(spark, kind, deleted, kept):
    df = create_df(spark, {"is_deleted": kind}, [(value,) for value in deleted + kept])
    flags = [row[0] for row in df.select(parse_flag_column(df)).collect()]
    assert flags == [True] * len(deleted) + [False] * len(kept)


def test_no_rows_are_deleted_when_flag_column_is_missing(spark):
    df = spark.range(3)
    assert df.filter(parse_flag_column(df)).isEmpty()


def test_handles_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        strip,
        {" \ta  b\u3000\n": "a  b", " \x85": "", "\u200b": "\u200b", None: None},
    )
    assert_expression_results(
        spark, has_text, {"": False, " \t": False, None: False, " x": True}
    )


def test_preview_counts_code_points(spark):
    assert_expression_results(
        spark, preview, {"a\nb\r": "a b\r", "\U0001f642" * 121: "\U0001f642" * 120}
    )


def test_words_splits_on_non_letters_before_lowercasing(spark):
    cases = {
        "It's 2nd_ÉTÉ": ["it", "s", "nd", "été"],
        "İx": ["İx".lower()],
        "1": [],
        None: [],
    }
    assert_expression_results(spark, words, cases)


def test_timestamp_parsing_applies_utc_offsets(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    noon_inputs = [
        "2025-03-09T12:00:00Z",
        "2025-03-09T14:00:00.000+02:00",
        "2025-03-09T12:00:00",
    ]
    noon_inputs += ["2025-03-09T12:00Z", "2025-03-09T14:00+02:00", "2025-03-09 12:00"]
    assert_expression_results(spark, to_instant, {"2025-03-09": noon.replace(hour=0)})
    invalid_inputs = ["2025", "now", "2025-02-30T00:00:00Z", "", None]
    assert_expression_results(
        spark,
        to_instant,
        dict.fromkeys(noon_inputs, noon) | dict.fromkeys(invalid_inputs),
    )


def test_time_truncation_uses_utc_before_and_after_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    post_epoch = datetime(2025, 3, 10, tzinfo=UTC)
    assert_expression_results(
        spark,
        utc_day,
        {pre_epoch: date(1969, 12, 31), post_epoch: date(2025, 3, 10)},
        "timestamp",
    )
    assert_expression_results(
        spark,
        utc_week,
        {pre_epoch: date(1969, 12, 29), post_epoch: date(2025, 3, 10)},
        "timestamp",
    )
    assert_expression_results(
        spark,
        utc_hour,
        {pre_epoch: pre_epoch.replace(minute=0), None: None},
        "timestamp",
    )
