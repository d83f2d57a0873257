"""Convert raw documents into packed training sequences in five stages.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``documents``
and ``labels`` tables. Its output is written to Parquet and read back for the next stage, so losing an
executor only requires recomputing the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import recipe
from tallyhouse.session import start_session
from tallyhouse.sources import scratch

STAGES = [
    ("quality_classifier", recipe.drop_low_quality),
    ("quality_rules", recipe.clean_lines),
    ("simhash_near_dedup", recipe.drop_near_copies),
    ("substring_dedup", recipe.cut_repeated_passages),
    ("best_fit_packing", recipe.pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing assignments.

    Each stage writes to ``output_dir/<stage name>``, which must not already exist. ``output_dir`` defaults to a
    new directory under ``spark.checkpoint.dir``. A stage's intermediate tables are deleted when it finishes.
    """
    output_dir = output_dir or scratch.new_scratch_path(spark, "corpus")
    docs = recipe.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch.scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir, arguments.output_dir)
