"""Tests for the store adapters with mocked client libraries: the requests sent and which errors reject a record."""

import re
import sys
from unittest.mock import MagicMock, call

import pytest

from sluicebox.sources.stores import (
    RecordRejectedError,
    dynamodb_client,
    influxdb_client,
    scan_dynamodb,
    scan_influxdb,
)


class ServiceError(Exception):
    """Fake service error that exposes its code through the attributes used by botocore and influxdb_client."""

    def __init__(self, code):
        super().__init__(code)
        self.status = code
        self.response = {"Error": {"Code": code}}


@pytest.fixture
def library(monkeypatch):
    mock_module = MagicMock(ClientError=ServiceError, ApiException=ServiceError)
    module_names = [
        "boto3",
        "botocore.exceptions",
        "influxdb_client",
        "influxdb_client.client.write_api",
    ]
    for name in [*module_names, "influxdb_client.rest"]:
        monkeypatch.setitem(sys.modules, name, mock_module)
    return mock_module


def test_dynamodb_client_writes_items_with_batch_writer(library):
    put_item = library.resource().Table().batch_writer().__enter__().put_item
    put_item.side_effect = [
        None,
        None,
        ServiceError("ValidationException"),
        ServiceError("ThrottlingException"),
    ]
    with dynamodb_client("samples") as send:
        send([{"id": "a"}, {"id": "b"}])
        assert put_item.call_args_list == [
            call(Item={"id": "a"}),
            call(Item={"id": "b"}),
        ]
        with pytest.raises(RecordRejectedError):
            send([{"id": "c"}])
        with pytest.raises(ServiceError):
            send([{"id": "d"}])


def test_influxdb_client_writes_lines_in_one_call(library):
    write = (
        library.InfluxDBClient.from_env_properties()
        .__enter__()
        .write_api()
        .__enter__()
        .write
    )
    write.side_effect = [None, ServiceError(422), ServiceError(503)]
    with influxdb_client("samples") as send:
        send([{"line": "m ph=1.0 1"}, {"line": "m ph=2.0 2"}])
        write.assert_called_once_with("samples", record=["m ph=1.0 1", "m ph=2.0 2"])
        with pytest.raises(RecordRejectedError):
            send([{"line": "m"}])
        with pytest.raises(ServiceError):
            send([{"line": "m"}])


def test_scan_dynamodb_paginates_segment(library):
    scan = library.resource().Table().scan
    scan.side_effect = [
        {"Items": [{"id": "a"}], "LastEvaluatedKey": {"id": "a"}},
        {"Items": [{"id": "b"}]},
    ]
    assert list(scan_dynamodb("samples", 1, 4, region_name="nowhere")) == [
        {"id": "a"},
        {"id": "b"},
    ]
    scan.assert_called_with(
        Segment=1, TotalSegments=4, ConsistentRead=True, ExclusiveStartKey={"id": "a"}
    )
    library.resource.assert_called_with("dynamodb", region_name="nowhere")


@pytest.mark.parametrize(
    "times", [[], [5], [10**18, 10**18 + 1, 10**18 + 7, 2 * 10**18]]
)
def test_scan_influxdb_segments_cover_each_point_exactly_once(library, times):
    def fake_query_stream(query: str) -> list:
        start, stop = map(int, re.findall(r"time\(v: (\d+)\)", query))
        points = [{"nanoseconds": time} for time in times if start <= time < stop]
        if "pivot" in query:
            return [MagicMock(values=point) for point in points]
        return points[:1] if "first()" in query else points[-1:]

    library.InfluxDBClient.from_config_file().__enter__().query_api().query_stream = (
        fake_query_stream
    )
    segments = (
        scan_influxdb("samples", "m", segment, 3, config_file="client.ini")
        for segment in range(3)
    )
    assert [point["nanoseconds"] for points in segments for point in points] == times
