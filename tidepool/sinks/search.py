"""Bulk indexing into a search index.

Each row becomes one index action: the target index (lower-cased, as index
names must be), an optional document id, and a JSON source document.  Actions
are sent from the executors in bulk requests of at most ``max_actions``; the
last partial request of every task is flushed at its end.  Without an id a
re-run adds the documents again (at-least-once); with an id it overwrites.

Transports are pluggable: ``HttpBulkTransport`` posts newline-delimited JSON
to ``<host>/_bulk``; ``FolderBulkTransport`` writes the request bodies to files on
shared storage, for a loader beside the index or to be read back with
:func:`sent_actions` and :func:`index_content`.
"""

from __future__ import annotations

import json
import urllib.request
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlparse

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def index_actions(df: DataFrame, index: str, source: Column, id_col: Column | None = None,
                  doc_type: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Describe one index action per row: ``index``, ``id`` (or null), ``doc_type`` and ``source``."""
    return df.select(
        *keep,
        F.lit(index.lower()).alias("index"),
        (id_col.cast("string") if id_col is not None else F.lit(None).cast("string")).alias("id"),
        F.lit(doc_type).cast("string").alias("doc_type"),
        source.alias("source"),
    )


def one_field_document(value: Column | str, field: str = "data") -> Column:
    """``{"<field>": value}`` as JSON text."""
    v = F.col(value) if isinstance(value, str) else value
    return F.to_json(F.create_map(F.lit(field), v))


def bulk_body(actions: Sequence[tuple[str, str | None, str | None, str]]) -> str:
    """The newline-delimited request body for ``(index, id, doc_type, source)`` actions."""
    lines = []
    for index, doc_id, doc_type, source in actions:
        meta = {"_index": index}
        if doc_type:
            meta["_type"] = doc_type
        if doc_id is not None:
            meta["_id"] = doc_id
        lines.append(json.dumps({"index": meta}, ensure_ascii=False))
        lines.append(source)
    return "\n".join(lines) + "\n"


class HttpBulkTransport:
    """Posts bulk bodies to the first host of ``hosts`` (e.g. ``http://host:9200``)."""

    def __init__(self, hosts: Sequence[str], timeout: float = 30.0):
        self.hosts = list(hosts)
        self.timeout = timeout

    def open(self) -> None:
        return None

    def send(self, body: str) -> None:
        req = urllib.request.Request(
            f"{self.hosts[0].rstrip('/')}/_bulk",
            data=body.encode("utf-8"),
            headers={"Content-Type": "application/x-ndjson"},
            method="POST",
        )
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            payload = json.loads(resp.read().decode("utf-8"))
        if payload.get("errors"):
            raise RuntimeError("bulk request had failed actions")

    def close(self) -> None:
        return None

    def abort(self) -> None:
        return None


class FolderBulkTransport:
    """Writes the bulk bodies of each task to one file in ``folder``, on storage that all executors share.

    A blank line ends each request.  The file appears when the task is done, under
    the number of its partition, so a task that runs again replaces its own file.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self) -> None:
        parsed = urlparse(self.folder)
        local = parsed.scheme in ("", "file")
        self.store, root = (fs.LocalFileSystem(), parsed.path) if local else fs.FileSystem.from_uri(self.folder)
        self.store.create_dir(root, recursive=True)
        task = TaskContext.get()
        self.attempt, self.path = f"{root}/_{uuid.uuid4().hex}", f"{root}/bulk-{task.partitionId() if task else 0:06d}.ndjson"
        self.out = self.store.open_output_stream(self.attempt)

    def send(self, body: str) -> None:
        self.out.write(f"{body}\n".encode())

    def close(self) -> None:
        self.out.close()
        self.store.move(self.attempt, self.path)

    def abort(self) -> None:
        self.out.close()
        self.store.delete_file(self.attempt)


def sent_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The actions in the requests below ``folder``: ``index``, ``id``, ``doc_type``, ``source`` and ``request_actions``, the size of their request."""
    requests = spark.read.option("lineSep", "\n\n").option("recursiveFileLookup", "true").text(folder)
    lines = F.split(F.rtrim(F.col("value"), F.lit("\n")), "\n")
    actions = requests.withColumn("lines", lines).withColumn("request_actions", F.expr("size(lines) div 2")).select(
        "lines", "request_actions", F.explode(F.sequence(F.lit(0), F.col("request_actions") - 1)).alias("i"))
    meta = F.from_json(F.get("lines", F.col("i") * 2), "index struct<_index: string, _id: string, _type: string>")["index"]
    return actions.select(meta["_index"].alias("index"), meta["_id"].alias("id"), meta["_type"].alias("doc_type"),
                          F.get("lines", F.col("i") * 2 + 1).alias("source"), "request_actions")


def index_content(spark: SparkSession, folder: str) -> DataFrame:
    """``index``, ``id`` and ``source`` of the documents that an index holds after all requests below ``folder``.

    For actions with an id that always sends the same document, so copies replace each other.
    """
    return sent_actions(spark, folder).dropDuplicates(["index", "id"]).select("index", "id", "source")


def send_bulk(actions: DataFrame, transport, max_actions: int = 100) -> DataFrame:
    """Send ``actions`` (from ``index_actions``) in bulk requests; returns one row per request.

    One transport client per task; requests hold at most ``max_actions``;
    the partial last request of a task is flushed.  The returned DataFrame
    (``actions long``) is lazy: count or collect it to run the sends.
    """
    if max_actions < 1:
        raise ValueError("max_actions must be positive")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport.open()
        pending: list[tuple] = []
        sent: list[int] = []
        try:
            for pdf in batches:
                for row in zip(pdf["index"], pdf["id"], pdf["doc_type"], pdf["source"]):
                    pending.append(tuple(None if (isinstance(x, float) and x != x) else x for x in row))
                    if len(pending) == max_actions:
                        transport.send(bulk_body(pending))
                        sent.append(len(pending))
                        pending = []
            if pending:
                transport.send(bulk_body(pending))
                sent.append(len(pending))
        except BaseException:
            transport.abort()
            raise
        transport.close()
        yield pd.DataFrame({"actions": pd.Series(sent, dtype="int64")})

    return actions.select("index", "id", "doc_type", "source").mapInPandas(run, "actions long")
