"""Ways to reach the feed service. The feed source uses one in each of its tasks."""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date, datetime
from functools import cached_property
from urllib.parse import urlencode

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

from platewatch.schemas import RECORD_KINDS
from platewatch.sources import web
from platewatch.sources.web import Reply

# The status given to a page with fewer records than the service counted: HTTP's Partial Content.
STATUS_INCOMPLETE = 206
# The most records in a page of an archive, and in a row group that ``write_archive`` makes.
ARCHIVE_PAGE_SIZE = 2000


class FeedError(RuntimeError):
    """The feed service could not say what it has."""


class Transport(ABC):
    """Built from the source's options, which include ``feed``, ``as_of`` and ``app_token``."""

    def __init__(self, options: Mapping[str, str]):
        self.options = options

    @abstractmethod
    def pages(self, day: date) -> list:
        """A small, picklable handle for each page of the records dated ``day``."""

    @abstractmethod
    def fetch(self, day: date, page) -> Reply:
        """One page. Fetching it again, as a retried task does, must be harmless."""


class HttpTransport(Transport):
    """An open-data endpoint that filters and pages by query parameters.

    Options: ``url``; optionally ``page_size`` and ``fields_header``, the name of the response
    header that declares the fields.
    """

    def pages(self, day: date) -> list[range]:
        """The numbers, from 0, of the records that each page must have."""
        reply = self._get(day, {"$select": "count(*) as records"})
        if reply.status != 200:
            raise FeedError(
                f"Counting the records of {day} failed with status {reply.status}"
            )
        try:
            records = range(int(json.loads(reply.body)[0]["records"]))
        except (ValueError, LookupError, TypeError) as error:
            raise FeedError(
                f"The count of the records of {day} cannot be read"
            ) from error
        size = int(self.options.get("page_size", 10_000))
        return [records[first : first + size] for first in records[::size]]

    def fetch(self, day: date, page: range) -> Reply:
        """A page that is short, as when the service caps their size, is ``INCOMPLETE``."""
        reply = self._get(
            day, {"$order": ":id", "$limit": len(page), "$offset": page.start}
        )
        try:
            is_short = len(json.loads(reply.body)) < len(page)
        except (ValueError, TypeError):
            return reply  # Such a page counts as broken as it is.
        return reply._replace(status=STATUS_INCOMPLETE) if is_short else reply

    def _get(self, day: date, parameters: dict) -> Reply:
        query = urlencode({"$where": f"date_trunc_ymd(date) = '{day}'", **parameters})
        token = self.options.get("app_token")
        headers = {"X-App-Token": token} if token else {}
        return web.get(
            f"{self.options['url']}?{query}", headers, self.options.get("fields_header")
        )


class ArchiveTransport(Transport):
    """Serves the records that ``feed_service.write_archive`` saved, without a network.

    Options: ``archive``, the archive's folder, and ``newest_only``. If that is "true", only the
    newest extract at or before ``as_of`` is served, which replays the service as it stood then.
    A page is a number of records of one row group, so its size does not depend on how well they
    compress. Only the folders of the days asked for are read.
    """

    def pages(self, day: date) -> list[tuple[str, int, int]]:
        system, folder = self._location
        files = system.get_file_info(
            FileSelector(f"{folder}/feed_day={day}", allow_not_found=True)
        )
        pages = []
        for path in sorted(file.path for file in files if file.extension == "parquet"):
            layout = pq.read_metadata(path, filesystem=system)
            for group in range(layout.num_row_groups):
                firsts = range(0, layout.row_group(group).num_rows, ARCHIVE_PAGE_SIZE)
                pages += [(path, group, first) for first in firsts]
        return pages

    def fetch(self, day: date, page: tuple[str, int, int]) -> Reply:
        path, group, first = page
        with pq.ParquetFile(path, filesystem=self._location[0]) as file:
            rows = file.read_row_group(group, use_threads=False).slice(
                first, ARCHIVE_PAGE_SIZE
            )
        if self.options.get("newest_only") == "true":
            rows = rows.filter(pc.equal(rows["extracted_at"], self._newest_extract))
        fields = json.dumps(
            RECORD_KINDS[self.options["feed"]].fields, separators=(",", ":")
        )
        return Reply(200, f"[{','.join(rows['record'].to_pylist())}]", fields)

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            to_arrow_uri(f"{self.options['archive']}/{self.options['feed']}")
        )

    @cached_property
    def _newest_extract(self):
        system, folder = self._location
        times = pq.read_table(f"{folder}_extracts", filesystem=system)["extracted_at"]
        as_of = datetime.fromisoformat(self.options["as_of"])
        return pc.max(times.filter(pc.less_equal(times, as_of)))


def to_arrow_uri(uri: str) -> str:
    """A Hadoop path under the name that Arrow has for its file system."""
    return re.sub(r"^s3[an]://", "s3://", uri)
