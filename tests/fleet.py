"""Small synthetic fleets of buildings and sensors, and a brute-force reference calendar regression."""

from __future__ import annotations

import datetime
import math
import random
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagrhythm.functions.indicators import INDICATORS, calendar_columns
from tagrhythm.schemas import INPUT_SCHEMAS
from tagrhythm.sources.inputs import read_inputs

HOUR, DAY = 3_600, 86_400


def to_epoch_seconds(local_time: str, zone: str = "Asia/Shanghai") -> int:
    return int(
        datetime.datetime.fromisoformat(local_time)
        .replace(tzinfo=ZoneInfo(zone))
        .timestamp()
    )


def to_wall_seconds(local_time: str) -> int:
    return to_epoch_seconds(local_time, "UTC")


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema: str):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_time_series_df(spark, rows):
    """Build a DataFrame from ``(series, wall_s, value)`` rows and add the calendar columns."""
    return frame(spark, rows, "series int, wall_s bigint, value double").withColumns(
        calendar_columns(col("wall_s"))
    )


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@dataclass
class Fleet:
    """Builder for the input tables. Defaults to building 1, customer 1 and device 1."""

    curve_jobs: list = field(default_factory=list)
    building_hierarchy: list = field(default_factory=list)
    sensor_tags: list = field(default_factory=list)
    device_tags: list = field(default_factory=list)
    readings: list = field(default_factory=list)
    reading_payloads: list = field(default_factory=list)

    def job(
        self, start="2024-01-01", trigger="2024-02-01", building=1, customer=1
    ) -> Fleet:
        dates = map(datetime.date.fromisoformat, (start, trigger))
        self.curve_jobs.append((len(self.curve_jobs) + 1, building, *dates))
        if building not in dict(self.building_hierarchy):
            self.building_hierarchy.append((building, customer))
        return self

    def tag(self, tag_id, name, device=1, customer=1, tag_type=2) -> Fleet:
        self.device_tags.append((customer, device, name, tag_id))
        if tag_id not in dict(self.sensor_tags):
            self.sensor_tags.append((tag_id, tag_type))
        return self

    def report(self, tag_id, values, start="2024-01-01", step=900, delay=60) -> Fleet:
        """Add one reading per value, ``step`` seconds apart. An ellipsis leaves a gap at that timestamp."""
        timestamps = range(
            to_epoch_seconds(start), to_epoch_seconds(start) + step * len(values), step
        )
        for epoch_s, value in zip(timestamps, values):
            if value is not ...:
                self.readings.append((tag_id, epoch_s, value, epoch_s + delay))
        return self

    def write(self, data_dir) -> str:
        data_dir.mkdir(exist_ok=True)
        for name, schema in INPUT_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(getattr(self, name), schema),
                data_dir / f"{name}.parquet",
            )
        return str(data_dir)

    def inputs(self, spark, data_dir):
        return read_inputs(spark, self.write(data_dir))


def generate_office_load(
    n: int, seed: int = 0, step: int = 900, noise: float = 1.0
) -> list[float]:
    """Generate a daily sinusoid ranging from about 5 to 65, with Gaussian noise."""
    rng = random.Random(seed)
    return [
        round(35 - 30 * math.cos(2 * math.pi * i * step / DAY) + rng.gauss(0, noise), 3)
        for i in range(n)
    ]


def make_edge_case_fleet() -> Fleet:
    """Build a fleet covering the edge cases that the input tables allow."""
    rng, max_long = random.Random(7), 2**63 - 1
    fleet = (
        Fleet()
        .job()
        .job("2023-12-30", "2024-01-04")
        .job(building=2)
        .job("2024-01-03", building=2)
    )
    fleet.job("2024-03-01", "2024-03-01").job("2024-02-01", "2024-03-05").job(
        building=3, customer=None
    )
    fleet.job("1969-12-01", "1970-02-01", building=-max_long, customer=max_long).job(
        building=4, customer=2
    )
    fleet.curve_jobs.append(
        (99, 404, datetime.date(2024, 1, 1), datetime.date(2024, 2, 1))
    )

    names = [
        "1#负载率(%)",
        "电流谐波（A）",
        "A相电流",
        "B相电流",
        "绕组温度 ",
        "　环境温度\t",
        "PM3_Power",
    ]
    for tag_id, name in enumerate(names, start=1):
        invalid_values = [..., None, math.nan, math.inf, -math.inf, -999.0]
        values = [
            rng.choice(invalid_values) if rng.random() < 0.02 else v
            for v in generate_office_load(700, tag_id)
        ]
        fleet.tag(tag_id, name).report(tag_id, values)
    fleet.report(1, generate_office_load(40), "2024-01-02 00:00:07", step=61).report(
        3, generate_office_load(50, 9), delay=60 * DAY
    )
    fleet.report(1, generate_office_load(300), "2024-02-01").report(
        2, generate_office_load(300, 3), "2024-02-01"
    )
    fleet.readings += fleet.readings[::17]

    fleet.tag(3, "A相电流").tag(3, "𠮷区电压").tag(3, "ｚ电压").tag(
        4, "B相电流", device=2
    ).tag(5, "温度", 3, customer=2)
    fleet.tag(8, "额定容量", device=4).report(8, [630.0] * 120)
    fleet.tag(9, "湿度", device=5).report(
        9, [rng.random() for _ in range(600)] + [0.5] * 200
    )
    fleet.tag(10, "压力", device=6).report(10, generate_office_load(100)).tag(
        11, "流量"
    ).tag(12, "电能", tag_type=1)
    fleet.tag(13, "负载率", device=7).report(13, [3.0] * 58 + [50.0] * 2).tag(
        14, "电流谐波", 7
    ).report(14, [1.0, 2.0] * 30)
    fleet.tag(15, "负载率", device=8).report(15, [3.0] * 59 + [15.0]).tag(
        16, "电流谐波", 8
    ).report(16, [1.0] * 60)
    fleet.tag(max_long, "温度" * 1_500, device=-max_long, customer=max_long).report(
        max_long, generate_office_load(400), "1969-12-30"
    )
    load_with_anomalous_day = [
        value + 9 * (i // 96 == 2) * (-1) ** (i // 4)
        for i, value in enumerate(generate_office_load(700, 18))
    ]
    fleet.tag(18, "功率", device=9).report(18, load_with_anomalous_day).tag(
        19, "功率", device=10
    ).report(19, generate_office_load(400, 18))
    fleet.tag(17, "开关", tag_type=None).report(17, [1.0]).report(
        500, [1.0, None, 2.0], step=HOUR + 1
    )
    fleet.device_tags += [
        (None, 1, "温度", 1),
        (1, None, "温度", 1),
        (1, 1, None, 1),
        (1, 1, "温度", None),
    ] * 2
    fleet.device_tags += [(1, 1, "温度", 600), (77, 9, "温度", 2)]

    for payload_id, tag_id in enumerate((1, 2, 3, 1)):
        finite_readings = [
            r
            for r in fleet.readings
            if r[0] == tag_id and r[2] is not None and math.isfinite(r[2])
        ]
        items = ",".join(
            f'{{"TagId":{t},"Time":{s},"Value":{v + payload_id}}}'
            for t, s, v, _ in finite_readings
        )
        timestamps = (
            to_epoch_seconds("2024-01-01") + days * DAY for days in (0, 3, payload_id)
        )
        fleet.reading_payloads.append((payload_id, tag_id, *timestamps, f"[{items}]"))
    # Synthetic empty and malformed response payloads.
    for payload_id, payload in enumerate(
        [None, " ", "[]", "<html>", '[{"TagId":1,"Ti', '[{"TagId":1,"Time":5}]'], 10
    ):
        fleet.reading_payloads.append((payload_id, 1, 0, 10, 20, payload))
    fleet.reading_payloads += [
        (20, 1, -9 * DAY, 30 * DAY, 21, None),
        (21, 1, 40, 50, 22, " "),
        (22, 1, 9, 9, 23, None),
    ]
    return fleet


def build_design_matrix(wall_times) -> np.ndarray:
    """Build the dense matrix of calendar indicators using Python's ``datetime``."""
    matrix = np.zeros((len(wall_times), len(INDICATORS)))
    for row, wall_s in zip(matrix, wall_times):
        t = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=int(wall_s))
        active_indicators = [
            f"month_{t.month}",
            f"day_{t.day}",
            f"hour_{t.hour}",
            f"minute_{t.minute}",
            f"weekday_{t.weekday()}",
        ]
        row[
            [
                INDICATORS.index(name)
                for name in active_indicators + ["workday"] * (t.weekday() < 5)
            ]
        ] = 1
    return matrix


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the intercept and minimum-norm least-squares weights, using an SVD of the full design matrix."""
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-9)[0]
    return y.mean() - x.mean(axis=0) @ weights, weights
