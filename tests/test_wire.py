"""Tests for decoding and auditing raw JSON lines. Inputs are synthetic and mostly malformed."""

import json
import math

import pytest

from tests.messages import make_df, land, message, collect_sorted_rows
from ticksieve.functions.json_lines import get_line_error
from ticksieve.operators.trades import select_channel
from ticksieve.operators.wire_audit import profile_schema_drift, find_malformed_lines
from ticksieve.sources.wire import WIRE_FIELDS, read_landed

FIELD_TYPES = {key: sql_type for key, (sql_type, _) in WIRE_FIELDS.items()}


def decode_test_lines(spark, landing_dir, lines) -> list[dict]:
    land(landing_dir, lines)
    rows = read_landed(spark, str(landing_dir)).select(*WIRE_FIELDS).collect()
    return [
        {key: row[key] for key in WIRE_FIELDS if row[key] is not None} for row in rows
    ]


def make_lines_df(spark, lines: list[str]):
    rows = [(index, index, line) for index, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, batch_no int, raw_line string")


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    cases = {
        '{"ev": "XT", "extra": {"p": 1}, "p": 100}': {"ev": "XT", "p": 100.0},
        '{"ev": "XT", "p": "1.5", "s": 2e-1}': {"ev": "XT", "s": 0.2},
        '{"P": 1.5, "i": 77, "c": 3}': {"i": "77"},
        '{"t": 5.5, "x": 3000000000, "r": 9}': {"r": 9},
    }
    assert decode_test_lines(spark, tmp_path, cases) == list(cases.values())


def test_quoted_nan_is_parsed_as_double(spark, tmp_path):
    assert math.isnan(decode_test_lines(spark, tmp_path, ['{"p": "NaN"}'])[0]["p"])


# Each case is (raw line, expected (trade ID, price) pairs, expected audit error).
EDGE_CASE_LINES = [
    ('{"i": "a", "p": "Infinity"}', [("a", "Infinity")], None),
    ('{"i": "b", "p": "+INF"}', [("b", "Infinity")], None),
    ('{"i": "c", "p": "-Infinity"}', [("c", "-Infinity")], None),
    ('{"i": "d", "p": NaN}', [("d", "NaN")], None),
    ('{"i": "e", "p": +Infinity}', [("e", "Infinity")], None),
    ('{"i": "f", "p": -INF}', [("f", "-Infinity")], None),
    ('{"i": "ff", "p": "INF"}', [("ff", None)], "wrong_type"),
    ('{"i": "g", "p": 1} junk', [("g", "1.0")], "not_json"),
    ('{"i": "h", "p": 1}{"i": "lost", "p": 2}', [("h", "1.0")], "not_json"),
    ('{"i": "j",\r"p": 1}', [("j", "1.0")], None),
    ('{"i": "k", "p": 1}\r', [("k", "1.0")], None),
    ("\r", [], None),
]


def test_arrays_are_exploded_and_blank_lines_are_skipped(spark, tmp_path):
    lines = ['[{"i": "a", "p": "bad"}, {"i": "b"}]', "", "  ", "[]", "link down"]
    assert decode_test_lines(spark, tmp_path, lines) == [{"i": "a"}, {"i": "b"}, {}]


def test_truncated_line_yields_one_null_row(spark, tmp_path):
    line = json.dumps([message(0), message(1)])
    truncated_lines = [
        line[start:end] for start in (0, 1) for end in range(2, line.index("}") + 1)
    ]
    assert decode_test_lines(spark, tmp_path, truncated_lines) == [{}] * len(
        truncated_lines
    )


def test_keep_corrupt_populates_corrupt_record_column(spark, tmp_path):
    land(tmp_path, [message(), "link down"])
    messages_df = read_landed(spark, str(tmp_path), keep_corrupt=True)
    assert collect_sorted_rows(messages_df, "ev", "_corrupt_record") == [
        (None, "link down"),
        ("XT", None),
    ]


def test_batch_no_is_parsed_from_directory_name(spark, tmp_path):
    land(tmp_path / "upload=12", [message(0)])
    land(tmp_path / "other", [message(1, batch_no=3)])
    messages_df = read_landed(spark, str(tmp_path))
    assert collect_sorted_rows(messages_df, "i", "batch_no") == [
        ("at0", 12),
        ("at1", None),
    ]


def test_select_channel_splits_on_first_dot(spark):
    messages_df = make_df(
        spark, [message(0, pair="A.B"), message(1), message(2, pair="A.B", ev="xt")]
    )
    assert collect_sorted_rows(select_channel(messages_df, "XT.A.B"), "i") == [("at0",)]
    with pytest.raises(ValueError):
        select_channel(messages_df, "XT")


@pytest.mark.parametrize(
    ("line", "problem"),
    [
        (" \t", None),
        ("[]", None),
        ('{"ev": 5, "p": "NaN", "s": 1e999, "c": [null, -2147483648], "t": -0}', None),
        ('{"p": 1} and more', "not_json"),
        ('{"p": NaN, "s": "-INF", "i": +INF, "NaN \\" Infinity": 1}', None),
        ('{"p": -NaN}', "not_json"),
        ('{"p": nan}', "not_json"),
        ('{"t": NaN}', "wrong_type"),
        ("Infinity", "not_message"),
        ("[" * 100_000, "not_json"),
        ('{"extra": ' + '[{"a": ' * 50_000 + '"]"' + "}]" * 50_000 + "}", None),
        ('{"extra": ' + "[" * 50_000 + "1 2" + "]" * 50_000 + "}", "not_json"),
        ('{"c": ' + "[" * 50_000 + "]" * 50_000 + "}", "wrong_type"),
        ("null", "not_message"),
        ("[{}, []]", "not_message"),
        ('{"t": 1.0}', "wrong_type"),
        ('{"r": 1e3}', "wrong_type"),
        ('{"t": 9223372036854775808}', "wrong_type"),
        ('{"t": ' + "9" * 5_000 + "}", "wrong_type"),
        ('{"x": true}', "wrong_type"),
        ('{"s": "infinity"}', "wrong_type"),
        ('[{}, {"c": [2147483648]}]', "wrong_type"),
    ],
    ids=lambda value: str(value)[:30],
)
def test_get_line_error_classifies_lines(line, problem):
    assert get_line_error(line, FIELD_TYPES) == problem


def test_detects_malformed_lines_that_resemble_valid_ones(spark):
    valid_line = json.dumps(message())
    replacements = [
        ('"x": 1', '"x": 2147483648'),
        ("100.0", "0100.0"),
        ("at0", "a\t0"),
        ("}", "}}"),
    ]
    lines = [valid_line, *(valid_line.replace(old, new) for old, new in replacements)]
    actual = collect_sorted_rows(
        find_malformed_lines(make_lines_df(spark, lines)), "line_id", "problem"
    )
    assert actual == [
        (1, "wrong_type"),
        (2, "not_json"),
        (3, "not_json"),
        (4, "not_json"),
    ]


def test_duplicate_key_is_counted_once_using_last_value(spark):
    lines = ['{"p": 1, "\\u0070": "x"}', '[{"p": "y", "P": {"q": 1}}, 3]', '{"p": 1']
    assert collect_sorted_rows(
        profile_schema_drift(make_lines_df(spark, lines)), "*"
    ) == [
        ("P", "object", 1, 1, 1, False),
        ("p", "string", 2, 0, 1, True),
    ]
