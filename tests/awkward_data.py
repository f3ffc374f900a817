"""A small data lake consisting mostly of edge cases.

All data is synthetic, including the access keys and the malformed response bodies. Timestamps fall on,
or one microsecond either side of, window, hour and day boundaries, including before 1970.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from perilune.config import ENDPOINTS, EVENT_TYPES
from perilune.schemas import STATE_COLUMNS
from tests.support import (
    ONE_MICROSECOND,
    at,
    bronze_row,
    event_row,
    landed_row,
    mission_row,
    vector_body,
    vector_line,
    vector_row,
)

MISSIONS = ["lunar_survey", "alpha", "Alpha ", "Étoile/l'arc 2"]
CLASSES = [
    None,
    "",
    "C1.0",
    "C9.9",
    "B5.5",
    "A1.0",
    "M1.0",
    "C10.0",
    "X10.0",
    "X9.9",
    "x2.0",
    " M2.0",
    "M",
    "C1.0\n",
]
SOURCE_LOCATIONS = [
    None,
    "",
    "S03E03",
    "n00w90",
    " N10E10 ",
    "N91W10",
    "S16E55",
    "S1E5",
    "s16e55",
]
IDS = [
    None,
    "",
    *[f"id-{number}" for number in range(25)],
    "ID-1",
    "é",
    "\U0001f31e",
    "！",
]
TIME_STRINGS = [
    *[
        "2024-03-10T05:30Z",
        " 2024-03-10T02:30 ",
        "2024-03-10",
        "2024-03-09T23:59:59.999999",
        "2024-03-10T06:00:00Z",
    ],
    *[
        "2024-03-10T01:00+05:45",
        "2024-03-09T20:00:00.5-03:30",
        "1969-12-31T23:59:59.25Z",
        "2024-02-29T00:00",
    ],
    *[
        "2023-02-29",
        "2024-03-10T24:00",
        "2024-03-10T10:00:60",
        "2024-03-10 10:00",
        "2024-03-10T10:00:00.1234567",
    ],
    *[
        "2024-03-10Z",
        "2024-03-10T10",
        "2024-3-1",
        "2024",
        "now",
        "",
        "  ",
        None,
        20240310,
    ],
]
NON_ARRAY_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"[]"',
    '{"a": [{}]}',
    "[{",
    "[{}] x",
    "[{}]]",
    "[{}],[{}]",
    "<html>",
]


class _RowGenerator(random.Random):
    def instant(self):
        base = (
            at() if self.random() < 0.9 else datetime(1969, 12, 30, tzinfo=timezone.utc)
        )
        offset = self.choice(
            [timedelta(0)] * 6
            + [
                ONE_MICROSECOND,
                -ONE_MICROSECOND,
                timedelta(minutes=20),
                timedelta(minutes=30),
            ]
        )
        return (
            base + timedelta(hours=self.choice([*range(60), *range(140, 150)])) + offset
        )

    def maybe(self, value, probability=0.8):
        return value if self.random() < probability else None

    def some(self, pool, max_count):
        return self.choices(pool, k=self.randint(0, max_count))

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def spelled(self, value):
        dump_options = self.choice(
            [
                {},
                {"indent": 1},
                {"separators": (",", ":"), "ensure_ascii": False, "sort_keys": True},
            ]
        )
        return json.dumps(value, **dump_options)

    def objects(self, field_name, pool, **extra_fields):
        records = [
            {**{k: self.choice(v) for k, v in extra_fields.items()}, field_name: value}
            for value in self.some([*pool, 5], 3)
        ]
        return records + self.some([None, {}, "id-1", [{field_name: "id-2"}]], 1)

    def json_list(self, *args, **kwargs):
        return (
            self.choice(NON_ARRAY_BODIES)
            if self.random() < 0.3
            else self.spelled(self.objects(*args, **kwargs))
        )

    def state(self):
        position = self.choice(
            [(0, 0, 0), *[self.choices([-1000, -600, 0, 400, 800, 2000], k=3)] * 9]
        )
        return [
            float(value)
            for value in (*position, *self.choices([0, 0.1, -0.25, 30], k=3))
        ]

    def vector_text(self):
        valid_line = vector_line(at(1))
        edge_case_lines = [
            *[
                "",
                "  \t",
                "no state here",
                valid_line.lower(),
                valid_line + ",",
                valid_line[:-1],
                valid_line.replace(", ", " ,\t"),
            ],
            *[
                valid_line.replace(old, new)
                for old, new in [
                    ("Mar", "MAR"),
                    ("Mar-09", "Feb-30"),
                    (":00.000000", ":00"),
                ]
            ],
            *[
                valid_line.replace(old, new)
                for old, new in [
                    ("01:00", "24:00"),
                    (" 3.0", " 3.0.0"),
                    ("E+05", "E+999"),
                ]
            ],
            *[
                valid_line.replace("3.000000000000000E", new)
                for new in (".E", "3.E", "+.3E")
            ],
        ]
        lines = [
            vector_line(self.instant(), *self.state())
            for _ in range(self.randint(0, 6))
        ] + self.some(edge_case_lines, 4)
        self.shuffle(lines)
        text = vector_body(*lines).replace("\n", self.choice(["\n", "\r", "\r\n"]))
        edge_case_bodies = [
            None,
            "",
            json.dumps([text]),
            json.dumps({"result": None, "x": text}),
            json.dumps({"result": text})[:-2],
        ]
        edge_case_bodies += [
            "$$EOE " + text,
            text + " INPUT ERROR",
            text.replace("$$EOE", ""),
            "$$SOE$$EOE",
            text + text,
        ]
        return (
            self.choice(edge_case_bodies)
            if self.random() < 0.35
            else self.choice([text, json.dumps({"result": text})])
        )

    def event_object(self, endpoint):
        fields = {
            f"{endpoint.lower()}ID": self.choice(IDS[:8]),
            "activityID": self.choice(IDS[:8]),
            "classType": self.choice([*CLASSES, 5]),
            "ClassType": "X1.0",
            "location": self.choice([None, "", "Earth", True]),
            "sourceLocation": self.choice(SOURCE_LOCATIONS),
            "note": self.choice(
                ['a "b", c: \\u00E9 \t\x1f\x7f é \U0001f31e', "", {"a": 1}]
            ),
            "versionId": self.choice([1, 2, -3, 1.0, 1.5, "4", 2**31, True, None]),
            "activeRegionNum": self.choice([13600, "13600", None]),
            "instruments": self.objects(
                "displayName",
                ["Å, b: \\", "\U0001f31e\x1f"],
                **{"！": [1], IDS[-2]: [2]},
            ),
            "linkedEvents": self.maybe(self.objects("activityID", IDS[:8])),
            "sentNotifications": self.choice(
                [None, [], {}, "text", [{"b": [1, {"z": None, "a": False}], "a": -7}]]
            ),
            "cmeAnalyses": self.objects(
                "speed",
                [450, 900.5, "800", None],
                isMostAccurate=[True, False, "true", 1],
            ),
            "allKpIndex": self.objects(
                "kpIndex", [6, 7.33, "9", None], observedTime=TIME_STRINGS
            ),
            **{
                f"{name}Time": self.choice(TIME_STRINGS)
                for name in "event begin peak end submission start".split()
            },
        }
        return dict(
            self.sample(
                list(fields.items()), self.randint(len(fields) // 2, len(fields))
            )
        )

    def event_text(self, endpoint):
        if self.random() < 0.25:
            return self.choice(NON_ARRAY_BODIES)
        elements = [
            self.event_object(endpoint) for _ in range(self.randint(0, 5))
        ] + self.some([None, 7, [{}], {}], 2)
        self.shuffle(elements)
        return self.spelled(elements)

    def fetched(self):
        return {
            "ingested_at": at(96 + self.choice([0, 1, 2, 23, 24, 72]))
            - self.choice([timedelta(0), ONE_MICROSECOND]),
            "mission_name": self.choice([*MISSIONS[1:3], "unlisted", None, ""]),
        }

    def response(self, endpoint, run_id):
        body = (
            self.vector_text() if endpoint == "vectors" else self.event_text(endpoint)
        )
        row = bronze_row(
            body,
            endpoint,
            run_id,
            response_status_code=self.choice([200] * 6 + [503]),
            **self.fetched(),
        )
        row["request_url"] += self.choice(
            ["", "?api_key=", "?a=1&api_key=made-up#top", "?API_KEY=x&my_api_key=y"]
        )
        row["request_params_json"] = self.choice(
            [row["request_params_json"]] * 3
            + ['{"api_key" : "made \\"up\\"", "startDate": "x"}', '{"api_key":null}']
        )
        if self.random() < 0.1:
            row["response_hash"] = row["response_hash"].upper()
        if endpoint != "vectors":
            row |= {
                "event_type": self.maybe(endpoint),
                "ingested_date": self.maybe(row["ingested_date"]),
            }
        return row

    def landed(self, index, bronze_rows):
        endpoint = self.choice([*ENDPOINTS, "vectors", "FLR", "FLR", "flr", "PING"])
        body = (
            self.vector_text() if endpoint == "vectors" else self.event_text(endpoint)
        )
        if self.random() < 0.25:
            existing_row = self.choice(bronze_rows)
            endpoint = existing_row["source_endpoint"]
            body = existing_row["response_body"]
        status = self.choice(
            ["200"] * 9 + [" 200 ", "429", "503", "200 OK", "200\n", "２００", "", None]
        )
        run_id = f"landed-{index if endpoint == 'vectors' else index // 9}"
        return landed_row(
            index,
            endpoint,
            body,
            ingestion_run_id=run_id,
            response_status=status,
            **self.fetched(),
        )

    def vector_run(self, index):
        common_fields = {
            "source_ingestion_run_id": f"vectors-{3 * index}",
            "mission_name": self.choice(MISSIONS),
            "target_body": self.choice(["moon", "moon", "probe", "Probe"]),
            "center": self.choice(["earth"] * 4 + ["moon", "Earth"]),
            "bronze_ingested_at": at(self.choice([100, 101])),
        }
        timestamps = sorted({self.instant() for _ in range(self.choice([3, 20, 90]))})
        return [
            vector_row(
                timestamp, **dict(zip(STATE_COLUMNS, self.state())), **common_fields
            )
            for timestamp in timestamps
        ]

    def event(self, index):
        event_time = self.instant()
        start_time = self.instant()
        duration = timedelta(
            minutes=self.choice([-5, 0, 0.01, 10, 30, 60, 90] * 4 + [4000])
        )
        return event_row(
            self.maybe(event_time, 0.85),
            self.choice(IDS),
            event_type=self.choice([*EVENT_TYPES, *["FLR"] * 6]),
            mission_name=self.choice([*MISSIONS[:2] * 4, MISSIONS[3], "no vectors"]),
            class_type=self.choice([*CLASSES, *CLASSES[:5] * 4]),
            location=self.choice([None, "", " earth", "EARTH"]),
            source_location=self.choice(SOURCE_LOCATIONS),
            active_region_number=self.maybe(self.randint(1, 5)),
            event_start_time=self.maybe(start_time, 0.4),
            event_end_time=self.maybe(start_time + duration),
            submission_time=self.maybe(
                event_time + timedelta(hours=self.choice([-7, -1, 0, 1, 6, 6.001, 50]))
            ),
            instruments_json=self.json_list("displayName", ["a", "A", "a ", "", None]),
            linked_events_json=self.maybe(
                self.json_list("activityID", [*IDS, "lost", "gone"]), 0.5
            ),
            sent_notifications_json=self.json_list(
                "messageID", ["m1", "m2", ""], messageIssueTime=TIME_STRINGS
            ),
            source_ingestion_run_id=f"events-{index}",
            bronze_ingested_at=at(97),
            processed_at=at(121) + self.choice([timedelta(0)] * 20 + [ONE_MICROSECOND]),
        )

    def log_row(self):
        started_at = at(self.choice([0, 23.99, 24]))
        return {
            "ingestion_run_id": f"events-{self.randint(0, 25)}",
            "source_endpoint": self.choice([None, "FLR", "CME", "IPS"]),
            "run_started_at": self.maybe(started_at),
            "run_finished_at": self.maybe(
                started_at
                + timedelta(seconds=self.choice([-1, 0, 0.000001, 2.5, 7, 300]))
            ),
            "status": self.choice(
                ["started"] * 3
                + ["succeeded", "failed", "skipped", "FAILED", "started ", None]
            ),
            "records_written": self.choice([None, -1, 0, 1, 1, 2]),
            "error_message": self.choice([None, "", "refused"]),
            "created_at": self.maybe(
                at(self.randint(0, 3)) + self.choice([timedelta(0), ONE_MICROSECOND]),
                0.9,
            ),
        }


def generate_edge_case_tables(seed):
    generator = _RowGenerator(seed)
    raw_vectors = [generator.response("vectors", f"vectors-{i}") for i in range(50)]
    raw_events = [
        generator.response(endpoint, f"events-{i}")
        for i in range(25)
        for endpoint in EVENT_TYPES
    ]
    return {
        "source_endpoints": [
            {
                "source_endpoint": name,
                "source_system": "service",
                "base_url": "https://service.example",
            }
            for name in ENDPOINTS
        ],
        "missions": [
            mission_row("lunar_survey", date(1969, 12, 31), date(1970, 1, 2)),
            mission_row("alpha", date(2024, 3, 9), date(2024, 3, 11)),
            mission_row("Alpha ", date(2024, 3, 11), date(2024, 3, 10)),
            mission_row("idle", date(2024, 3, 10), date(2024, 3, 10)),
        ],
        "landed_responses": [
            generator.landed(i, raw_vectors + raw_events) for i in range(150)
        ],
        "raw_vector_responses": raw_vectors,
        "raw_event_responses": generator.with_repeats(raw_events),
        "ephemeris_vectors": generator.with_repeats(
            [row for i in range(30) for row in generator.vector_run(i)]
        ),
        "weather_events": generator.with_repeats(
            [generator.event(i) for i in range(160)]
        ),
        "ingestion_runs": generator.with_repeats(
            [generator.log_row() for _ in range(250)]
        ),
    }
