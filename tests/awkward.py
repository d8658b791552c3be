"""Generate a small edge-case data set. All data, including the corrupted text, is synthetic.

Timestamps and values are coarse-grained, so ties and exact boundary values are common. One hot key
holds about a third of each table, sequence numbers are unevenly spaced, and rows are shuffled
across several files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from pathlib import Path
from random import Random

from tests.support import TABLES, write_table
from weirline import schemas

MIDNIGHT_EPOCH_SECONDS = 1_709_251_200
FILES_PER_TABLE = 3

SENSOR_IDS = (
    ["1009"] * 8
    + ["1001"] * 3
    + ["1009 ", "01009", "ab", "Ab", "7", "", "冷库", "😀x", None]
)
SENSOR_IDS += ['a,"b"', "#x\\", " two\nlines\r\n", "x" * 300]
TEMPERATURES = [35.0, 36.5, 37.0, 37.0, 37.01, 39.0, 39.25, 0.0, -18.25, None]

EDGE_CASE_INTEGERS = [
    "",
    "+7",
    "007",
    "-7",
    " 7",
    "7 ",
    "7.0",
    "1e3",
    "x",
    '"7"',
    "٧",
    "7\n",
    "+",
    "1_0",
]
EDGE_CASE_INTEGERS += ["9223372036854775808"]
EDGE_CASE_DECIMALS = [
    "",
    " 38.5 ",
    "+4e1",
    "3.8E+1",
    "38.",
    ".5",
    "NaN",
    "Infinity",
    "1e999",
    "38d",
]
EDGE_CASE_DECIMALS += [
    "0x26",
    "38°C",
    "\t38",
    "3 8",
    "37.00000000000000000001",
    "-",
    "e1",
]
EDGE_CASE_LINES = [None, "", ",", ",,,,", " ", "a;b;c", "1,2"]
EDGE_CASE_LOG_TIMES = [
    "30/02/2024:00:00:00",
    "29/02/2023:00:00:00",
    "01/03/2024:24:00:00",
    "",
]
EDGE_CASE_LOG_TIMES += [
    "01/03/2024:00:00:60",
    "1/3/2024:00:00:00",
    "01/Mar/2024:00:00:00",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    '""',
    "7",
    '[{"id":"1009"}]',
    "{'id':'1009'}",
    '{"id":"1009"',
    '{"id":"1009",}',
    '{"id":"1009"} and more',
    '{"id":"1009"},{"id":"1009"}',
    '{"id":"1009"}]}',
    '{}],"items":[{},{}',
    '{"id":"a\\qb"}',
    '{"id":"tab\there"}',
    '{"ID":"1009","temperature":40}',
    '{"id":1009,"temperature":40}',
    '{"id":["1009"]}',
    '{"id":"\\u0031009","temperature":4e1}',
    '{"id":7,"id":"1009","temperature":"warm","temperature":38.5}',
    '{"id":"1009","temperature":38.5,"temperature":null}',
    '{"id":"1009","ts":"12"}',
    '{"id":"1009","ts":1.5}',
    '{"id":"1009","ts":true}',
    '{"id":"1009","ts":007}',
    '{"id":"1009","ts":9223372036854775807}',
    '{"id":"1009","ts":9223372036854775808}',
    '{"id":"1009","temperature":"38.5"}',
    '{"id":"1009","temperature":true}',
    '{"id":"1009","temperature":NaN}',
    '{"id":"1009","temperature":1e999}',
    '{"id":"1009","temperature":{"c":38}}',
    ' {\n"temperature" : 36 , "id" : "1001" }\t',
    '{"outer":{"id":"1009","id":2},"_seal":[1],"error":1,"id":"1001"}',
]


class RowGenerator(Random):
    """Generates random rows for each table, without sequence numbers."""

    def times(
        self, count: int, start: int, step: int, delays: Sequence[int]
    ) -> Iterator:
        """Yield timestamps that mostly ascend in whole steps, with some late, null or zero."""
        for _ in range(count):
            start += step * self.choice([0, 0, 1, 1, 2])
            event_time = start - self.choice([0] * 2 * len(delays) + [*delays])
            yield self.choices([event_time, None, 0], [96, 3, 1])[0]

    def spoiled(
        self, fields: Sequence, edge_cases: Sequence[Sequence[str]]
    ) -> str | None:
        """Format the fields as a CSV line, occasionally corrupting one field or the whole line."""
        values = ["" if field is None else str(field) for field in fields]
        if self.random() < 0.25:
            index = self.randrange(len(values))
            values[index] = self.choice(edge_cases[index])
        line = ",".join(values) + self.choice(["", "", "", ",", ",,more"])
        return self.choice(EDGE_CASE_LINES) if self.random() < 0.05 else line

    def user_behavior(self) -> Iterator[tuple]:
        for ts in self.times(
            600, MIDNIGHT_EPOCH_SECONDS - 14_400, 60, [1, 59, 61, 300, 3600, 4000]
        ):
            yield (
                self.choice([7] * 12 + [*range(20), -7, 2**63 - 1, -(2**63), None]),
                self.choice([1] * 5 + [*range(2, 10), 2**40, None]),
                self.choice([1, 1, 2, 2**31 - 1, None]),
                self.choice(["pv"] * 12 + ["PV", "pv ", "", 'b"u\\y/é\n', None]),
                ts,
            )

    def behavior_lines(self) -> Iterator[tuple]:
        edge_cases = [
            EDGE_CASE_INTEGERS,
            EDGE_CASE_INTEGERS,
            ["2147483648", ""],
            ['"pv"', ""],
            EDGE_CASE_INTEGERS,
        ]
        return ((self.spoiled(event, edge_cases),) for event in self.user_behavior())

    def access_log(self) -> Iterator[tuple]:
        urls = ["/"] * 6 + [
            "/a",
            "/B",
            "/é",
            "/😀",
            "/\uffee",
            "/a.css",
            "/a.JS",
            "/a.js?v=1",
            "",
        ]
        for ts in self.times(
            500, MIDNIGHT_EPOCH_SECONDS - 3600, 20, [-1, 1, 61, 120, 1800, 1861, 2400]
        ):
            time = self.choice(EDGE_CASE_LOG_TIMES)
            if ts is not None:
                time = datetime.fromtimestamp(ts, UTC).strftime("%d/%m/%Y:%H:%M:%S")
            method = self.choice(["GET"] * 8 + ["get", "POST"])
            line = f"192.0.2.1 {self.choice(['-', 'u1', ''])} - {time} -0500 {method}"
            line += f" {self.choice(urls)}{self.choice(['', '', ' ', ' 200 12'])}"
            yield (
                self.choices([line, line.replace(" ", "  "), None, ""], [94, 2, 2, 2])[
                    0
                ],
            )

    def marketing_events(self) -> Iterator[tuple]:
        delays = [-1000, -999, 1, 5000, 3_600_000, 4_000_000]
        for ts in self.times(
            300, (MIDNIGHT_EPOCH_SECONDS - 3600) * 1000, 30_000, delays
        ):
            yield (
                self.choice(
                    [self.randrange(-(2**63), 2**63), self.randrange(20), 1, None]
                ),
                self.choice(["CLICK", "CLICK", "UNINSTALL", "uninstall", None]),
                self.choice(["WEB", "WEB", "", None]),
                ts,
            )

    def sensor_readings(self) -> Iterator[tuple]:
        arrival_ts = MIDNIGHT_EPOCH_SECONDS * 1000
        delays = [1, 500, 999, 1000, 1500, 2500, 5000, 10_000, 60_000, 60_001]
        for ts in self.times(800, arrival_ts - 200_000, 500, delays):
            arrival_ts += self.choice([0, 500, 1000])
            yield self.choice(SENSOR_IDS), ts, self.choice(TEMPERATURES), arrival_ts
        for sensor_id, temperature in [
            ("once", 5.0),
            ("blank", None),
            ("cold", -1.0),
            ("cold", -2.0),
        ]:
            yield sensor_id, arrival_ts, temperature, arrival_ts

    def sensor_lines(self) -> Iterator[tuple]:
        edge_cases = [["", '"1009"'], EDGE_CASE_INTEGERS, EDGE_CASE_DECIMALS]
        return (
            (self.spoiled(reading[:3], edge_cases),)
            for reading in self.sensor_readings()
        )

    def sensor_messages(self) -> Iterator[tuple]:
        payloads = [
            json.dumps({"id": sensor_id, "ts": ts, "temperature": temperature})
            for sensor_id, ts, temperature, _ in self.sensor_readings()
        ]
        payloads = self.sample(payloads, 300) + EDGE_CASE_PAYLOADS
        self.shuffle(payloads)
        offsets = {0: -70, 1: 2**31 - 20, 7: 2**62}
        for index, payload in enumerate(payloads):
            partition = self.choice([0, 0, 1, 7])
            offsets[partition] += self.choice([1, 1, 1, 64])
            time = datetime.fromtimestamp(
                MIDNIGHT_EPOCH_SECONDS + index // 5 + self.randrange(3), UTC
            )
            n_copies = 150 if index == 100 else self.choice([1, 1, 1, 2])
            yield from [(offsets[partition], partition, time, payload)] * n_copies

    def text_lines(self) -> Iterator[tuple]:
        words = ["the"] * 5 + [
            "The",
            "the,",
            "",
            "",
            "é",
            "e\u0301",
            "😀",
            "a\tb",
            "\u00a0",
            "\n",
        ]
        for _ in range(150):
            line = " ".join(self.choices(words, k=self.choice([0, 1, 2, 5, 40])))
            yield (self.choices([line, "  ", None], [90, 5, 5])[0],)

    def ad_click_log(self) -> Iterator[tuple]:
        provinces = ["North", "north", "North ", "", None]
        for ts in self.times(700, MIDNIGHT_EPOCH_SECONDS - 14_400, 60, [1, 20_000]):
            user_id = self.choice([1, 1, 1, 1, 2, None])
            ad_id = self.choice([5, 5, 5, 5, 6, None])
            yield user_id, ad_id, self.choice(provinces), None, ts
        yield from [(3, 5, "North", "Town", MIDNIGHT_EPOCH_SECONDS)] * 100
        yield from [(4, 5, "North", "Town", MIDNIGHT_EPOCH_SECONDS - 1)] * 101

    def login_log(self) -> Iterator[tuple]:
        for ts in self.times(400, MIDNIGHT_EPOCH_SECONDS, 1, [1, 2, 3, 100]):
            status = self.choice(["fail"] * 6 + ["FAIL", "success", None])
            yield self.choice([1, 1, 2, 3, None]), self.choice(
                ["192.0.2.1", None]
            ), status, ts

    def transaction(self) -> str | None:
        return self.choices(
            [f"t{self.randrange(80)}", "t1", "T1", "", None], [12, 6, 1, 1, 1]
        )[0]

    def order_log(self) -> Iterator[tuple]:
        for _ in range(300):
            order_id = self.choices([self.randrange(60), 1, None], [12, 6, 1])[0]
            event_type = self.choice(["create"] * 3 + ["pay"] * 3 + ["PAY", None])
            yield order_id, event_type, self.transaction(), self.choice(
                [1000, 1900, 1901, 1905, None]
            )

    def receipt_log(self) -> Iterator[tuple]:
        for _ in range(120):
            ts = self.choice([1894, 1895, 1900, 1906, None])
            yield self.transaction(), self.choice(["card", "cash", None]), ts

    def numbered(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Prepend ascending sequence numbers that start below zero and have a few huge gaps."""
        seq = -50
        for row in rows:
            seq += self.choices([1, 3, 2**46], [70, 29, 1])[0]
            yield seq, *row


def write_edge_case_data_set(folder: Path, seed: int = 1) -> None:
    """Generate every table and write it to ``folder``."""
    generator = RowGenerator(seed)
    for table in TABLES:
        rows = getattr(generator, table.name)()
        rows = list(
            generator.numbered(rows) if schemas.SEQ in table.schema.names else rows
        )
        generator.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            write_table(folder, table, rows[file_index::FILES_PER_TABLE])
