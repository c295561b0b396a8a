"""Input tables for tests. All users, devices and apps are synthetic."""

from __future__ import annotations

import csv
import random
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from agelens.sources.schemas import EXPORTS, TABLES


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def spark_table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str | Path, name: str) -> list[tuple]:
    return list(
        zip(*pq.read_table(Path(folder) / f"{name}.parquet").to_pydict().values())
    )


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    assert (folder / "_SUCCESS").exists()
    return [
        row
        for part in folder.glob("*.csv")
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]


def csv_line(row: Sequence) -> str:
    fields = ["" if value is None else str(value) for value in row]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if {",", '"'} & set(field) else field
        for field in fields
    )


class Holdout(NamedTuple):
    """A data folder and the ground-truth `labels` of its test users."""

    folder: str
    labels: dict[int, int]


def make_holdout(source: str, folder: Path) -> Holdout:
    labelled = read_rows(source, "age_train")
    holdout_labels = dict(random.Random(5).sample(labelled, len(labelled) // 5))
    write_tables(
        folder,
        age_train=[row for row in labelled if row[0] not in holdout_labels],
        age_test=zip(holdout_labels),
    )
    for name in TABLES.keys() - {"age_train", "age_test"}:
        (folder / f"{name}.parquet").symlink_to(
            Path(source).resolve() / f"{name}.parquet"
        )
    return Holdout(str(folder), holdout_labels)


def gain_over_majority_baseline(
    labels: Mapping[int, int], predictions: Mapping[int, int]
) -> float:
    """Return the prediction accuracy minus the majority-class baseline accuracy."""
    assert predictions.keys() == labels.keys()
    correct_cnt = sum(predictions[uid] == label for uid, label in labels.items())
    return (correct_cnt - max(Counter(labels.values()).values())) / len(labels)


# The last two values sort in opposite orders by UTF-16 code unit and by code point.
EDGE_CASE_TEXTS = [
    "red",
    "Red",
    "red ",
    " red",
    "a,b",
    'say "hi"',
    "back\\slash",
    "#",
    "10",
    "9",
    "黑色",
    "ｚ",
    "😀",
]

# Strings that are valid in a typed table but do not round-trip through a CSV export.
UNEXPORTABLE_TEXTS = ["", "nan", "NA", "null", "two\nlines", "return\r"]

# CSV lines that are deliberately malformed or unusually formatted.
MALFORMED_LINES = {
    "age_train": [
        "uid,age_group",
        "901,7",
        "902,",
        "903,2.0",
        "903,4",
        ",3",
        "904,-0",
        "905,1,1",
    ],
    "age_test": [
        "",
        "\r",
        "NA",
        '""',
        "911.0",
        "911",
        "9223372036854775808",
        "9１2",
        " 913",
    ],
    "user_basic_info": [
        '921,1.0,c1,"p,""x""",4e0,.5,64,0.5,red,1,wifi,one,8',
        '922,1.0,c1,"p,""x""",4E+0,N/A,64,-0.5,red ,1,"null",one,8\r',
        "922,0,c2,p,4,0.5,64,0.5,red,1,wifi,one,8",
        "923,2147483648,c1,p,4,0.5,64,0.5,red,1,wifi,one,8",
        "924,1,c1,p,1e999,0.5,64,0.5,red,1,wifi,one,8",
        '925,1,c1,"open,4,0.5,64,0.5,red,1,wifi,one,8',
    ],
    "user_behavior_info": [
        "931,1,2,3",
        "932,1,2,3,4,5,6,7,Infinity",
        "933,1,2,3,4,5,6,7,8d",
    ],
    "user_app_actived": ["941,", '942,"a1#a2"', '943,a1"#a2'],
    "app_info": [",games", "new,games", "new,games", "new"],
    "user_app_usage": [
        "951,a1,5,1,2024-03-11",
        '"951","a1",5.0,"1",2024-03-11\r',
        "951,a1,5,1,2024-02-30",
        "951,a1,5,1,2024-3-1",
        "951,a1,5,1,0001-01-01",
        "951,a1,5.00,1,2024-03-11",
        "951,a1,+5,1,2024-03-11",
        "951,NULL,nan,NaN,",
        "951,,,,NA",
        "null,a1,5,1,2024-03-11",
        "951,a1,5,1,2024-03-11951,a1,5,1,2024-03-11",
        "951,a1,5,1,2024-03-11\r\r",
    ],
    "unknown_export": ["1,2,3"],
}


def edge_case_tables(
    texts: Sequence[str] = (*EDGE_CASE_TEXTS, *UNEXPORTABLE_TEXTS)
) -> dict[str, list[tuple]]:
    """Build small tables with nulls, duplicates, ties and edge-case text. Usage is skewed to one user and one app."""
    rng = random.Random(7)
    uids = [-(2**63), -1, 0, 2**63 - 1, *range(2**40, 2**40 + 56)]
    apps = [
        "a1",
        "a2",
        "a3",
        "a4",
        "A1",
        "a1 ",
        "side",
        *(text for text in texts if "#" not in text),
    ]
    days = [
        date(2024, 2, 20) + timedelta(offset)
        for offset in (*range(12), 18, 25, *range(50, 62))
    ]
    days += [date(987, 6, 5), date(1582, 10, 10), date(9999, 12, 31)]
    days += [date(1969, 12, 31), date(1970, 1, 1), date(2020, 1, 1)]

    def sample_nullable(values: Sequence):
        return None if rng.random() < 0.12 else rng.choice(values)

    def sample_skewed(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else sample_nullable(values)

    def make_usage_rows(
        users: Sequence[int], used_apps: Sequence[str], row_cnt: int
    ) -> list[tuple]:
        return [
            (
                sample_skewed(users),
                sample_skewed(used_apps),
                sample_nullable([-5, 0, 7, 60, 2**33]),
                sample_nullable([0, 1, 3]),
                sample_nullable(days),
            )
            for _ in range(row_cnt)
        ]

    def make_device_row(uid: int) -> tuple:
        return (
            uid,
            sample_nullable([0, 1]),
            *[
                (
                    sample_nullable(texts)
                    if column.dataType.typeName() == "string"
                    else sample_nullable([0.0, 0.1, 8.0, 9.1, 10.0, -1.0])
                )
                for column in TABLES["user_basic_info"].fields[2:]
            ],
        )

    def make_app_list() -> str:
        return "#".join(
            [app for app in apps[:4] if rng.random() < 0.7]
            + rng.choices(apps, k=rng.randint(2, 6))
        )

    usage_rows = make_usage_rows(uids[3:45] + uids[:3], apps, 700)
    usage_rows += usage_rows[:40] + [
        (uids[45], None, None, None, None),
        (uids[46], "side", 5, 0, days[0]),
    ]
    usage_rows += [(None, "ownerless", 1, 1, None)]
    tables = {
        "age_train": [(uid, rng.choice([0, 1, 1, 3, 3, 6])) for uid in uids[:42]]
        + [(uids[42], 5)],
        "age_test": [(uid,) for uid in uids[40:58]],
        "user_basic_info": [make_device_row(uid) for uid in uids if rng.random() < 0.9],
        "user_behavior_info": [
            (uid, 0.0, *[sample_nullable([0.0, -0.0, -1.0, 1e9]) for _ in range(7)])
            for uid in uids[5:]
        ],
        "user_app_actived": [
            *zip(uids[6:9], [None, "##", texts[-1]]),
            *[(u, make_app_list()) for u in uids[:5] + uids[9:]],
        ],
        "app_info": [
            (rng.choice(apps[:4] + apps[7:12]), sample_nullable([*texts, "unknow"]))
            for _ in range(22)
        ],
        "user_app_usage": usage_rows,
        "usage_increment": make_usage_rows(uids[30:52], [*apps[:9], "fresh"], 150)
        + usage_rows[100:120],
    }
    tables["app_info"] += tables["app_info"][:5]
    lines = [
        (export, csv_line(row))
        for export in EXPORTS
        for row in tables[export]
        if "\n" not in csv_line(row)
    ]
    lines += [
        (export, line)
        for export, malformed in MALFORMED_LINES.items()
        for line in malformed
    ]
    return tables | {
        "csv_lines": [
            (3 * n, f"{export}.csv", line) for n, (export, line) in enumerate(lines)
        ]
    }


def learnable_tables() -> dict[str, list[tuple]]:
    """Extend the edge-case tables with 1,500 users whose devices, apps and usage correlate with age. Age group 4
    has no users."""
    tables = edge_case_tables()
    rng = random.Random(11)
    groups = [0, 1, 2, 3, 5, 6]

    def jitter(group_idx: int) -> int:
        return group_idx + rng.choice([-1, 0, 0, 1])

    for uid in range(10_000, 11_500):
        group_idx = rng.choice([0, 1, 1, 2, 2, 2, 3, 3, 4, 5])
        apps = [f"app{jitter(group_idx)}{rng.choice('xy')}" for _ in range(5)]
        memory = (2.0 + jitter(group_idx), rng.random(), 64.0, None)
        device_attrs = (
            rng.choice(EDGE_CASE_TEXTS),
            rng.gauss(1 + group_idx / 20, 0.1),
            "wifi",
            rng.choice(["one", None]),
            9.0,
        )
        tables["age_train"].append(
            (uid, groups[group_idx] if rng.random() < 0.9 else rng.choice(groups))
        )
        tables["user_basic_info"].append(
            (
                uid,
                uid % 2,
                f"city{rng.randrange(9)}",
                f"p{jitter(group_idx)}",
                *memory,
                *device_attrs,
            )
        )
        tables["user_app_actived"].append((uid, "#".join(apps)))
        tables["user_app_usage"] += [
            (uid, app, rng.randrange(900), 6 - jitter(group_idx), date(2024, 3, 1))
            for app in apps
        ]
    return tables
