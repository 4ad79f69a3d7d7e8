"""Generate a small, seeded dataset of edge cases that conform to the schemas.

All data is synthetic, including the API tokens and corrupted strings. Values are sampled from
small pools, so ties, collisions and corrections are common. The data is also skewed: one permit,
one position and one inspection id each account for about a third of their table.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from platewatch.schemas import INSPECTION_SCHEMA, LOCATION_KEY, curated_name
from tests.helpers import write_inputs

NAMES = [
    "Oak Grill",
    "oak grill ",
    'Say "Hi", \\',
    "Two\r\nLines\n",
    "食堂 🍜",
    "",
    "#1",
    "NULL",
]
STREETS = [
    "1 Oak Ave",
    "1 OAK AVE",
    " 1 Oak Ave\t",
    "1 Oak Av",
    "12 Oka Ave",
    "\xa02 Émile St",
]
STREETS += [
    "x",
    "410 Quillon Avenue",
    "410 QUILLON AVE",
    "1410 Quillon Ave",
    "2 émil St",
    "",
]
ITEMS = ["1-A", "1-a", "1-A ", "2-B", "3-C", "4-D", "5-É", ""]
TOWNS = [(33.749, -84.388), (33.76, -84.39), (-16.5, 179.998), (89.995, 10.0)]
START_TIME = datetime(2024, 1, 10, 5, 30, 0, 250000)


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def hot(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else other_value

    def id(self, limit=400):
        template = self.choice(["{}"] * 12 + [" {}", "{} ", "0{}", "{}\t"])
        return template.format(self.randrange(limit))

    def position(self):
        town_lat, town_lon = self.choice(TOWNS)
        latitude = min(town_lat + self.gauss(0, 0.006), 90)
        longitude = (
            town_lon + self.gauss(0, 0.006 if town_lat < 80 else 90) + 180
        ) % 360 - 180
        return self.hot(TOWNS[0], (round(latitude, 7), round(longitude, 7)))

    def stored_position(self):
        coordinates = (
            self.maybe(Decimal(f"{value:.7f}"), 0.1) for value in self.position()
        )
        return dict(zip(("latitude", "longitude"), coordinates))

    def place(self):
        permit_id = self.hot(0, self.randrange(90))
        is_canonical = self.random() < 0.7
        street = STREETS[permit_id % len(STREETS)]
        return {
            "permit_number": self.maybe(f"P{permit_id}", 0.03),
            "facility": self.maybe(
                f"Diner {permit_id}" if is_canonical else self.choice(NAMES)
            ),
            "address": self.maybe(street if is_canonical else self.choice(STREETS)),
            "city": self.maybe(self.choice(["East Hill"] * 8 + ["east hill"]), 0.03),
            "state": self.maybe("XQ", 0.03),
            "zipcode": self.maybe(self.choice(["01234"] * 8 + ["1 234 "]), 0.03),
        }

    def day(self):
        return self.maybe(
            date(2022, 10, 1) + timedelta(self.hot(50, self.randrange(480)))
        )

    def moment(self):
        return self.maybe(
            datetime(2023, 3, 12, self.randrange(4), 30, 0, self.choice([0, 1500]))
        )

    def inspection(self, inspection_id):
        generators = {
            "date": self.day,
            "int": lambda: self.maybe(self.randrange(60, 101, 4)),
            "timestamp_ntz": self.moment,
            "boolean": lambda: self.maybe(self.random() < 0.5),
        }
        field_generators = (
            (field.name, generators.get(field.dataType.simpleString()))
            for field in INSPECTION_SCHEMA
        )
        values = {name: generate() for name, generate in field_generators if generate}
        return (
            values
            | self.place()
            | self.stored_position()
            | {"inspection_id": inspection_id}
        )

    def violation_key(self):
        inspection_id = self.hot("30854", self.id())
        item = self.choice(ITEMS) + (
            str(self.randrange(9)) if inspection_id == "30854" else ""
        )
        return inspection_id, item, self.choice(["-", "", "New"]), self.random() < 0.5

    def record(self, inspection_id, run_time):
        day = run_time + timedelta(self.randrange(-24, 4))
        formats = [
            "%Y-%m-%d",
            " %m/%d/%Y\t",
            "%Y-%m-%dT23:59:59.5-05:00",
            "%m/%d/%Y 12:05 AM",
        ]
        return self.place() | {
            "inspection_id": inspection_id,
            "date": self.maybe(day.strftime(self.choice(formats))),
            "score": self.choice(["95", " 095 ", "+70", None]),
            "last_score": self.choice(["", "80", None]),
            "follow_up_needed": self.choice(["Yes", "tr", "of", " N ", None]),
            "date_time_in": self.maybe(
                day.strftime(self.choice([*formats, "%m/%d/%Y 1:05:09 PM"]))
            ),
        }

    def inspection_batch(self, run_time, fault, previous_batch):
        ids = sorted(
            {self.id(60) if self.random() < 0.8 else self.id(450) for _ in range(45)}
        )
        repeated = {record["inspection_id"]: record for record in previous_batch[:-3:2]}
        batch = [
            repeated.get(record_id) or self.record(record_id, run_time)
            for record_id in ids
        ]
        batch[0] = batch[0] | {"date": run_time.strftime("%Y-%m-%d"), "score": "95"}
        faults = {
            "placeholder": [{"inspection_id": "x", "last_score": "P"}],
            "unreadable": [
                {"inspection_id": "x", "score": "P", "last_date": "2/30/2024"}
            ]
            * 2,
            "null id": [{"inspection_id": None}] * 2,
            "copy": [{"score": "095"}],
            "conflict": [{"score": "1"}, {"score": "95.0"}],
            "outside": [{"inspection_id": None, "date": "2021"}],
        }
        return batch + [batch[0] | overrides for overrides in faults.get(fault, [])]

    def violation_batch(self, inspections, run_time, fault):
        batch = []
        for _ in range(90):
            source = self.hot(inspections[0], self.choice(inspections[:-3]))
            if self.random() < 0.15:
                source = self.record(
                    self.choice([source["inspection_id"], self.id(450)]), run_time
                )
            flag = self.choice(["true", "Yes", "0", "false"])
            kind = self.choice([None, "-", "", "New"])
            batch.append(
                source
                | {
                    "item": self.choice(ITEMS),
                    "type": kind,
                    "foodborne_illness_risk": flag,
                }
            )
        faults = {
            "flag": {"foodborne_illness_risk": "o"},
            "null id": {"inspection_id": None},
        }
        date_override = {"date": run_time.strftime("%Y-%m-%d")}
        return batch + ([batch[0] | date_override | faults[fault]] if fault else [])

    def payload(self):
        latitude, longitude = self.position()
        values = {
            "token": self.hot(
                "made-up-a", self.choice(["made-up-b"] * 8 + ["other", "", 7, None])
            ),
            "token_type": "app",
            "latitude": self.choice(
                [latitude] * 9 + [str(latitude), 91, None, "north"]
            ),
            "longitude": longitude,
            "num_scores": self.choice(
                [1, 3, 3, 20, "4", None, 0, 2.0, 2**31, "x", 2**31 - 1]
            ),
        }
        text = json.dumps(values)
        malformed = [
            text[:-1],
            text + " junk",
            f"[{text}]",
            text.replace('"', "'"),
            "",
            None,
            "{}",
        ]
        key_variants = [
            text.replace("latitude", "Latitude"),
            '{"extra": 1, ' + text[1:],
        ]
        return self.choice(
            [text] * 25 + ['{"num_scores": 9, ' + text[1:], *malformed, *key_variants]
        )

    def reply(self, query):
        def make_result():
            latitude, longitude = self.position()
            return {
                "geometry": {
                    "location": {"lat": round(latitude - 5e-8, 8), "lng": longitude}
                }
            }

        quoted = {"geometry": {"location": {"lat": "1.5", "lng": 2}}}
        out_of_range = {"geometry": {"location": {"lat": 1, "lng": 1e9}}}
        results = self.choice(
            [[make_result(), make_result()]] * 10
            + [[], [make_result(), {}], [quoted], [out_of_range]]
        )
        body = json.dumps(
            {"results": results, "status": self.choice(["OK"] * 9 + ["ok"])}
        )
        status = self.choice([200] * 12 + [429, None])
        return query, status, self.choice([body] * 12 + [body[:-1], body + "}", None])


def _build_address_query(location):
    parts = [location[name] for name in LOCATION_KEY[1:]]
    if None in parts:
        return None
    *address_parts, zipcode = (part.strip() for part in parts)
    return f"{'+'.join(address_parts).replace(' ', '+')}+{zipcode}"


def _generate_pages(feed, run_time, records, bad_response):
    header = json.dumps(
        ["inspection_id", "date", "score", "unused"], separators=(",", ":")
    )
    for offset in range(0, len(records), 20):
        rows = [
            {k: v for k, v in r.items() if v is not None or k == "score"}
            for r in records
        ]
        rows = [
            r | {"score": 95, "Extra": {"a": [1]}} if r["score"] == "95" else r
            for r in rows
        ]
        body = json.dumps(rows[offset : offset + 20]).replace(
            "[{", '[{"score": "overruled", ', 1
        )
        yield feed, run_time, 200, header if offset else header.replace(",", ", "), body
    yield feed, run_time, 200, None, "[]"
    if bad_response:
        yield feed, run_time, bad_response[0], header, bad_response[1]


def write_edge_case_inputs(data_dir, seed):
    gen = _EdgeCaseGenerator(seed)
    tables = {name: [] for name in ("inspection_feed", "violation_feed")}
    tables |= {name: [] for name in ("inspection_history", "violation_history")}
    run_faults = [
        (None, None, None, None),
        (None, "flag", None, None),
        ("placeholder", None, None, None),
        (None, None, (503, "[]"), None),
        ("outside", None, None, None),
        ("unreadable", "null id", None, None),
        (None, None, None, (200, '[{"item": "1-A"}, null]')),
        ("copy", None, None, None),
        ("conflict", None, None, (200, "[] junk")),
        (None, None, None, None),
        ("null id", None, None, None),
        (None, None, None, None),
    ]
    pages, inspections = [("permits", START_TIME + timedelta(1), 404, None, "{}")], []
    for i, (inspection_fault, violation_fault, *bad_responses) in enumerate(run_faults):
        run_time = START_TIME + timedelta(days=3 * i, milliseconds=250 * i)
        inspections = gen.inspection_batch(run_time, inspection_fault, inspections)
        violations = gen.violation_batch(inspections, run_time, violation_fault)
        export_metadata = {"source_file": f"q {i}%=.csv"}
        batches = {"inspection": inspections, "violation": violations}
        for (kind, batch), bad_response in zip(batches.items(), bad_responses):
            pages += _generate_pages(f"{kind}s", run_time, batch, bad_response)
            tables[f"{kind}_feed"] += [
                record | {"extracted_at": run_time} for record in batch
            ]
            tables[f"{kind}_history"] += [
                {curated_name(k): v for k, v in record.items()} | export_metadata
                for record in batch
            ]

    ids = sorted({gen.id() for _ in range(500)} | {"30854", " 30854"})
    stored_inspections = [gen.inspection(inspection_id) for inspection_id in ids]
    violation_keys = sorted({gen.violation_key() for _ in range(1500)})
    locations = stored_inspections + tables["inspection_feed"]
    queries = sorted(
        {_build_address_query(location) for location in locations} - {None}
    )
    requests = [
        (n, datetime(2024, 3, 10) + timedelta(minutes=20 * n), kind, gen.payload())
        for n, kind in enumerate(
            gen.choices(["get_scores"] * 15 + ["GET_SCORES", None], k=200)
        )
    ]
    outliers = [
        (90.0, 0.0),
        (-90.0, 180.0),
        (0.0, -180.0),
        (-33.749, 95.612),
        (90.5, 0.0),
        (None, 1.0),
    ]
    origins = [*outliers, (float("nan"), 0.0), *(gen.position() for _ in range(120))]
    return write_inputs(
        data_dir,
        inspections=stored_inspections,
        violations=[
            (*key, gen.maybe(gen.randrange(1, 4)), gen.moment(), gen.moment())
            for key in violation_keys
        ],
        feed_pages=[(i, *page) for i, page in enumerate(pages)],
        initial_geocodes=[gen.place() | gen.stored_position() for _ in range(200)],
        geocoder_replies=[gen.reply(query) for query in queries[2:]],
        score_requests=requests + [requests[0]] * 90 + requests[:20],
        api_tokens=[
            ("made-up-a", "app"),
            ("made-up-b", "app"),
            ("7", "app"),
            ("", "app"),
        ]
        * 2,
        search_points=[
            (i, *origin, gen.choice([1, 2, 5, 10, 17, 40, 999, None, 0, -1]), gen.day())
            for i, origin in enumerate(origins)
        ],
        **tables,
    )
