"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agelens.cli import main
from agelens.llm import stages
from agelens.llm.tables import read_table

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("mixing", stages.mix),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the documents in `sf_dir`, resample them to match the source mix and assign them to training shards."""
    return stages.run_stages(
        spark, read_table(spark, sf_dir, "documents"), sf_dir, STAGES
    )


if __name__ == "__main__":
    main(jobs={"run": run})
