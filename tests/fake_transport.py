"""A fake feed transport for tests. Python workers import this file as a top-level module."""

import json

from platewatch.sources.transports import FeedError, Transport
from platewatch.sources.web import Reply


class FakeTransport(Transport):
    """Serves three pages per day of 2024, each with one record echoing the page number and token."""

    def pages(self, day):
        if self.options.get("failing") == f"{day} count":
            raise FeedError("no count")
        return [1, 2, 3] if day.year == 2024 else []

    def fetch(self, day, page):
        if self.options.get("failing") == f"{day} {page}":
            return Reply(int(self.options["status"]), '[{"cut off')
        record = {
            "date": str(day),
            "score": page,
            "facility": self.options["app_token"],
        }
        body = json.dumps([record | {"inspection_id": f"{day} {page}"}])
        return Reply(200, body, '["date","grade","purpose"]')
