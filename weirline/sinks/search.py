"""Elasticsearch and OpenSearch index sink, using the REST API."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.schemas import STRING, make_schema
from weirline.sinks.remote import send_partitions

DOCUMENTS_SCHEMA = make_schema(index_name=STRING, document_id=STRING, document=STRING)

_DOCUMENTS_PER_REQUEST = 1000
_READ_TASKS = 8
_TIMEOUT_SECONDS = 60
_SCROLL_KEEP_ALIVE = "2m"


def post(url: str, body: str, content_type: str = "application/json") -> dict:
    """Send a POST request and return the parsed JSON response."""
    request = urllib.request.Request(url, body.encode(), {"Content-Type": content_type})
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)


class SearchIndexSink:
    """A sink for ``DOCUMENTS_SCHEMA`` rows. Each batch must have at most one row per document id.

    Documents are overwritten by id, so replaying a batch creates no duplicates.
    """

    def __init__(
        self, spark: SparkSession, url: str, name: str, send: Callable[..., dict] = post
    ):
        self._spark = spark
        self._url = url.rstrip("/")
        self._name = name
        self._send = send

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Index the documents with bulk requests. A rejected document fails the batch."""
        bulk_url = f"{self._url}/{self._name}/_bulk"
        send = self._send

        def bulk_index(_: None, entries: list[tuple]) -> None:
            body = "".join(f"{action}\n{document}\n" for action, document in entries)
            response = send(bulk_url, body, "application/x-ndjson")
            if response["errors"]:
                failed_item = next(
                    item for item in response["items"] if "error" in item["index"]
                )
                raise OSError(f"the index refused a document: {failed_item}")

        action = F.expr(
            "to_json(named_struct('index', named_struct('_id', document_id)))"
        )
        entries_df = rows.select(action.alias("action"), "document")
        send_partitions(entries_df, nullcontext, bulk_index, _DOCUMENTS_PER_REQUEST)

    def read(self) -> DataFrame:
        """Read all documents in the index in parallel, using a sliced scroll."""
        url = self._url
        name = self._name
        send = self._send
        send(f"{url}/{name}/_refresh", "")

        def scroll_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slice_id in (
                slice_id for batch in batches for slice_id in batch["id"].to_pylist()
            ):
                query = {
                    "slice": {"id": slice_id, "max": _READ_TASKS},
                    "size": _DOCUMENTS_PER_REQUEST,
                }
                page = send(
                    f"{url}/{name}/_search?scroll={_SCROLL_KEEP_ALIVE}",
                    json.dumps(query),
                )
                while hits := page["hits"]["hits"]:
                    yield pa.RecordBatch.from_pylist([_hit_to_row(hit) for hit in hits])
                    query = {
                        "scroll": _SCROLL_KEEP_ALIVE,
                        "scroll_id": page["_scroll_id"],
                    }
                    page = send(f"{url}/_search/scroll", json.dumps(query))

        slices_df = self._spark.range(_READ_TASKS, numPartitions=_READ_TASKS)
        documents_df = slices_df.mapInArrow(
            scroll_slices, "document_id STRING, document STRING"
        )
        return documents_df.select(F.lit(name).alias("index_name"), "*")


def _hit_to_row(hit: dict) -> dict[str, str]:
    document = json.dumps(hit["_source"], separators=(",", ":"), ensure_ascii=False)
    return {"document_id": hit["_id"], "document": document}
