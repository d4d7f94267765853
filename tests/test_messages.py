"""Tests for encoding, exporting and decoding pings. All payloads are synthetic, many deliberately invalid."""

import json
import math
import sys
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import awkward
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from support import assert_same_rows, list_data_files, make_df, collect_rows, select

from cabtrace import schemas
from cabtrace.functions.clock import MinuteOfWeek
from cabtrace.operators import events
from cabtrace.plans import export
from cabtrace.queries import steps
from cabtrace.sources.files import Location
from cabtrace.sources.messages import KafkaTopic, MessageFolder, kafka_to_topic_records

RUN_LAUNCHED_AT = datetime(2025, 6, 6, 22, 3, 17)
VALID_MESSAGE = (
    '{"vendor_id": 1, "timestamp": 1749247380170.956, "lat": 40.75, "lon": -73.98, "day_of_week": 6, '
    '"fare_amount": 10.0, "tip_amount": 2.5, "total_profit": 12.5}'
)
INTEGER_FIELDS = ("vendor_id", "day_of_week")


def make_ping(**overrides) -> dict:
    time_fields = {
        "day_of_week": 6,
        "hour": 22,
        "minute": 3,
        "second": 0,
        "microsecond": 0,
    }
    return {
        "vendor_id": 1,
        "timestamp": datetime(2020, 1, 1),
        "lat": 1.5,
        "lon": 2.5,
        **time_fields,
        **overrides,
    }


def read_published_messages(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for name in sorted(list_data_files(folder))
        for line in (folder / name).read_text().splitlines()
    ]


def verdict(payload: str | None) -> dict:
    """Return the expected decoding result, applying the validation rules with Python's JSON parser."""

    def reject_constant(token: str):
        raise ValueError(token)

    def is_finite_number(value) -> bool:
        return type(value) in (int, float) and abs(value) <= sys.float_info.max

    try:
        fields = json.loads(payload, parse_constant=reject_constant)
    except (ValueError, TypeError):
        fields = None
    if not isinstance(fields, dict):
        return {"reason": "malformed"}
    message = {name: fields.get(name) for name in schemas.MESSAGE.names}
    if not (
        is_finite_number(message["timestamp"])
        and 0 <= message["timestamp"] < events.EVENT_TIME_LIMIT_MS
    ):
        return {"reason": "bad_time"}
    for name, value in message.items():
        is_valid = (
            type(value) is int and -(2**31) <= value < 2**31
            if name in INTEGER_FIELDS
            else is_finite_number(value)
        )
        if value is not None and not is_valid:
            return {"reason": "bad_field"}
    double_fields = {
        name: float(value)
        for name, value in message.items()
        if name not in INTEGER_FIELDS and value
    }
    return {
        **message,
        **double_fields,
        "timestamp": math.floor(message["timestamp"]),
        "reason": None,
    }


def assert_decodes_like_python(spark, payloads: list[str | None]) -> None:
    records = make_df(
        spark,
        [{"n": n, "value": payload} for n, payload in enumerate(payloads)],
        "n int, value string",
    )
    for payload, row in zip(
        payloads, collect_rows(events.decode(records), "n"), strict=True
    ):
        expected = verdict(payload)
        assert {name: row[name] for name in expected} == expected, payload


def test_decode_matches_reference_on_edge_cases(spark):
    edge_cases = [
        VALID_MESSAGE,
        VALID_MESSAGE + "\n",
        VALID_MESSAGE + VALID_MESSAGE,
        VALID_MESSAGE.replace("2.5,", "null,").replace("12.5", "null").replace(" ", ""),
        VALID_MESSAGE.replace("40.75", "1e999"),
        VALID_MESSAGE.replace("40.75", "1e-999"),
        VALID_MESSAGE.replace("40.75", "9" * 400),
        VALID_MESSAGE.replace("40.75", "40."),
        VALID_MESSAGE.replace(": 1,", ": 2147483647,"),
        VALID_MESSAGE.replace(": 1,", ": -0,"),
        VALID_MESSAGE.replace("1749247380170.956", "null"),
        '{"timestamp": "x", "timestamp": 2}',
        '{"timestamp": 2, "timestamp": "2"}',
        '{"timestamp": 2, "lat": 1, "lat": null}',
        '{"timestamp": 2, "lat": {"a": 1, "a": 2}}',
        '{"timestamp": 2, "extra": {"a": 1, "a": 2}, "_mismatch": "x", "_seal": "x"}',
        '{"l\\u0061t": 3, "timestamp": 2}',
        '{"timestamp": 2, "note": "\\q"}',
        '{"timestamp": 2},{"_seal": 1}]',
        '{"timestamp": 2} // comment',
    ]
    assert_decodes_like_python(
        spark, awkward.INVALID_MESSAGES + awkward.EDGE_CASE_MESSAGES + edge_cases
    )


_EDITS = st.tuples(
    st.integers(0, len(VALID_MESSAGE)),
    st.integers(0, 4),
    st.text('{}[]",:.-+e019 nulx\\', max_size=3),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_EDITS, min_size=300, max_size=300, unique=True))
def test_decode_matches_reference_on_fuzzed_messages(spark, edits):
    assert_decodes_like_python(
        spark,
        [
            VALID_MESSAGE[:start] + replacement + VALID_MESSAGE[start + length :]
            for start, length, replacement in edits
        ],
    )


def test_encoding_round_trips_all_pings(spark, awkward_dir):
    messages = steps.encode_events(spark, awkward_dir)
    assert all(
        list(json.loads(row.value)) == schemas.MESSAGE.names
        for row in messages.collect()
    )
    assert_same_rows(
        events.decode_published_messages(messages).drop("value"),
        select(awkward_dir, "SELECT * FROM moved_pings"),
    )


def test_minute_export_is_sorted_and_writes_explicit_nulls(spark, tmp_path):
    pings = [
        make_ping(second=second % 60, microsecond=second)
        for second in range(500, 0, -7)
    ]
    pings += [
        make_ping(second=59, microsecond=1_000_000, lat=math.nan),
        make_ping(minute=4),
        make_ping(day_of_week=5),
    ]
    export.export_minute(
        make_df(spark, pings, schemas.PING),
        RUN_LAUNCHED_AT,
        MessageFolder(str(tmp_path)),
    )
    messages = read_published_messages(tmp_path)
    timestamps = [message["timestamp"] for message in messages]
    assert len(timestamps) == len(pings) - 2 and timestamps == sorted(timestamps)
    assert messages[-1] == dict.fromkeys(schemas.MESSAGE.names) | {
        "vendor_id": 1,
        "timestamp": 1_749_247_440_000,
        "lon": 2.5,
        "day_of_week": 6,
    }


def test_minute_export_appends_and_handles_empty_minutes(spark, tmp_path):
    pings = make_df(spark, [make_ping()], schemas.PING)
    folder = MessageFolder(str(tmp_path))
    for launched_at in (
        RUN_LAUNCHED_AT + timedelta(minutes=1),
        RUN_LAUNCHED_AT,
        RUN_LAUNCHED_AT,
    ):
        export.export_minute(pings, launched_at, folder)
    assert len(read_published_messages(tmp_path)) == 2


def test_minute_of_week_uses_utc_and_rejects_invalid_day():
    assert MinuteOfWeek.at(datetime(2025, 6, 2, 0, 0)) == MinuteOfWeek(2, 0, 0)
    assert MinuteOfWeek.at(
        datetime.fromisoformat("2025-06-01T00:30+01:00")
    ) == MinuteOfWeek(7, 23, 30)
    with pytest.raises(ValueError):
        MinuteOfWeek(0, 0, 0)


def test_scheduled_minutes_are_exported_exactly_once_despite_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    pings = make_df(
        spark, [make_ping(), make_ping(), make_ping(minute=4, second=5)], schemas.PING
    )

    def run_exports(*launch_times: datetime) -> list[tuple]:
        runs = make_df(
            spark, [{"launched_at": ts} for ts in launch_times], schemas.EXPORT_RUN
        )
        report = collect_rows(
            export.export_scheduled_minutes(runs, pings, str(tmp_path)), "minute_start"
        )
        return [
            (row["minute_start"].minute, row["launches"], row["messages"])
            for row in report
        ]

    def fail_publish(*_):
        raise ConnectionError("stopped")

    exporter = export.IdempotentMinuteExporter(spark, str(tmp_path))
    next_minute = RUN_LAUNCHED_AT + timedelta(minutes=1)
    assert run_exports(RUN_LAUNCHED_AT) == [(3, 1, 2)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "publish_as", fail_publish)
        run_exports(RUN_LAUNCHED_AT, next_minute)
    assert (
        exporter.completed_minutes().count() == 1
        and exporter.transport.read(spark).count() == 2
    )

    for _ in range(2):
        assert run_exports(
            RUN_LAUNCHED_AT,
            RUN_LAUNCHED_AT,
            next_minute,
            next_minute + timedelta(minutes=1),
        ) == [(3, 2, 2), (4, 1, 1), (5, 1, 0)]
    assert exporter.transport.read(spark).count() == 3


def test_week_export_rerun_overwrites_only_its_own_partition(spark, tmp_path):
    folder = str(tmp_path)
    first_week = date(2025, 6, 1)
    second_week = date(2025, 6, 8)
    pings = make_df(
        spark,
        [
            make_ping(),
            make_ping(day_of_week=7, hour=23, minute=59, second=59, microsecond=10**6),
        ],
        schemas.PING,
    )
    for week in (first_week, second_week):
        export.export_week(pings, week, folder)
    report = collect_rows(
        export.export_week(pings.filter("hour = 23"), first_week, folder)
    )
    assert [row["hour_start"] for row in report] == [datetime(2025, 6, 8, tzinfo=UTC)]
    assert sorted(str(Path(name).parent) for name in list_data_files(tmp_path)) == [
        "week=2025-06-01/date=2025-06-08/hour=0",
        "week=2025-06-08/date=2025-06-13/hour=22",
        "week=2025-06-08/date=2025-06-15/hour=0",
    ]


def test_week_export_fails_on_undecodable_messages_or_non_sunday_start(spark, tmp_path):
    pings = make_df(spark, [make_ping()], schemas.PING)
    with pytest.raises(export.IncompleteExportError):
        export.export_week(pings, date(2100, 1, 3), str(tmp_path))
    with pytest.raises(ValueError, match="Sunday"):
        export.export_week(pings, date(2025, 6, 2), str(tmp_path))


def test_kafka_is_read_from_earliest_offset_and_mapped_to_topic_records(spark):
    topic = KafkaTopic("broker:9092", "positions")
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert (
        topic.write_options()["topic"]
        == topic.read_options()["subscribe"]
        == "positions"
    )
    source_df = make_df(
        spark,
        [
            {
                "value": "Süd".encode(),
                "partition": 2,
                "offset": 7,
                "timestamp": RUN_LAUNCHED_AT,
            }
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    expected = {
        "partition_id": 2,
        "message_offset": 7,
        "sent_at": RUN_LAUNCHED_AT,
        "value": "Süd",
    }
    assert_same_rows(
        kafka_to_topic_records(source_df),
        make_df(spark, [expected], schemas.TOPIC_RECORD),
    )
