"""Input table schemas. Fields in headerless exports are mapped to columns by position."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USAGE = build_schema(
    uid=BIGINT, appid=TEXT, duration=BIGINT, times=BIGINT, use_date=DATE
)

DEVICES = build_schema(
    uid=BIGINT,
    gender=INT,
    city=TEXT,
    prodname=TEXT,
    ramcapacity=DOUBLE,
    ramleftration=DOUBLE,
    romcapacity=DOUBLE,
    romleftration=DOUBLE,
    color=TEXT,
    fontsize=DOUBLE,
    ct=TEXT,
    carrier=TEXT,
    os=DOUBLE,
)

BEHAVIOUR = build_schema(
    uid=BIGINT,
    boottimes=DOUBLE,
    afunctimes=DOUBLE,
    bfunctimes=DOUBLE,
    cfunctimes=DOUBLE,
    dfunctimes=DOUBLE,
    efunctimes=DOUBLE,
    ffunctimes=DOUBLE,
    ffuncsum=DOUBLE,
)

RAW_LINES = build_schema(line_id=BIGINT, file_name=TEXT, raw_line=TEXT)

# The seven tables that make up one delivery.
EXPORTS = {
    "age_train": build_schema(uid=BIGINT, age_group=INT),
    "age_test": build_schema(uid=BIGINT),
    "user_basic_info": DEVICES,
    "user_behavior_info": BEHAVIOUR,
    "user_app_actived": build_schema(uid=BIGINT, appid=TEXT),
    "app_info": build_schema(appid=TEXT, category=TEXT),
    "user_app_usage": USAGE,
}

# Exports used to build features.
FEATURE_EXPORTS = (
    "user_basic_info",
    "user_behavior_info",
    "user_app_actived",
    "app_info",
    "user_app_usage",
)

# Exports with one row per user. The other two allow duplicate keys in their first column.
PER_USER_EXPORTS = (
    "age_train",
    "age_test",
    "user_basic_info",
    "user_behavior_info",
    "user_app_actived",
)

TABLES = EXPORTS | {"usage_increment": USAGE, "csv_lines": RAW_LINES}

DEVICE_COLUMNS = tuple(DEVICES.names[1:])
BEHAVIOUR_COLUMNS = tuple(BEHAVIOUR.names[1:])
