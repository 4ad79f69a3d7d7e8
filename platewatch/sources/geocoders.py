"""Geocoder implementations. Jobs accept any object that implements the ``Geocoder`` protocol."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from platewatch.schemas import GEOCODER_RESPONSE_SCHEMA
from platewatch.session import ship_package
from platewatch.sources import web


class Geocoder(Protocol):
    """Maps a DataFrame of address queries to a DataFrame of raw responses."""

    def lookup(self, queries_df: DataFrame) -> DataFrame:
        """Return at most one response (``http_status``, ``body``) per distinct ``address_query``."""


@dataclass(frozen=True)
class RecordedGeocoder:
    """Replays responses from a table with one recorded response per query."""

    replies: DataFrame

    def lookup(self, queries_df: DataFrame) -> DataFrame:
        return self.replies.join(queries_df, "address_query", "left_semi")


@dataclass(frozen=True)
class HttpGeocoder:
    """Calls ``URL?address=...&key=...`` from executors, up to ``connections`` requests at a time."""

    url: str
    key: str = field(repr=False)
    connections: int = 8

    def lookup(self, queries_df: DataFrame) -> DataFrame:
        ship_package(queries_df.sparkSession)
        partitioned_df = queries_df.repartition(self.connections, "address_query")
        return partitioned_df.mapInArrow(self._answer, GEOCODER_RESPONSE_SCHEMA)

    def ask(self, query: str) -> web.Reply:
        """Geocode a single query, URL-encoding characters such as ``&`` and ``#``."""
        return web.get(
            f"{self.url}?address={quote(query, safe='+')}&key={quote(self.key, '')}"
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = batch["address_query"].to_pylist()
            responses = [self.ask(query) for query in queries]
            statuses = [r.status for r in responses]
            bodies = [r.body for r in responses]
            yield pa.record_batch(
                [queries, statuses, bodies], to_arrow_schema(GEOCODER_RESPONSE_SCHEMA)
            )
