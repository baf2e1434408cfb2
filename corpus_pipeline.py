"""Build training shards from raw documents: language identification, deduplication, decontamination, mixing, sharding.

Each stage takes `(spark, docs, sf_dir)`, processes the full output of the previous stage, and is written to Parquet
before the next stage reads it. All stages except the last preserve their input columns, regardless of name.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from queueframe.llm.corpus import SCHEMAS, read_corpus
from queueframe.llm.decontamination import remove_contaminated
from queueframe.llm.domains import train_domain_classifier
from queueframe.llm.language import keep_identified, learn_profiles
from queueframe.llm.mixing import sample_mixture, fit_mixture
from queueframe.llm.queries import SHARDS
from queueframe.llm.sharding import assign_shards, write_shards
from queueframe.llm.simhash import remove_near_duplicates
from queueframe.sources.tables import table_path
from queueframe.storage.files import HadoopFileSystem
from queueframe.storage.workspace import resolve_result_folder, save_once, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently identified as one of the languages in the `lang` column.

    Null texts, empty texts and ties between languages are dropped. A null `lang` only excludes a row from training.
    """
    return keep_identified(docs, learn_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null ids sort last. Null and empty texts form a single group, and exact duplicate rows are reduced to one.
    """
    return remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 65% of the tokens without replacement, weighting each language by its share to the power 0.7.

    Null and empty texts are sampled at the rate of an average text. Duplicate rows are either all kept or all dropped.
    """
    return sample_mixture(
        docs, fit_mixture(docs, train_domain_classifier(docs, "lang"))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `size`, `shard` and `slot` columns, overwriting any existing columns with those names.

    Null texts are treated as empty, null ids sort first, and duplicate rows get adjacent slots.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the shards written to `<out_dir>/sharding`.

    Each stage's output is written once, to a subfolder named after the stage, and deleted when the next stage
    completes. A rerun with the same input resumes after the last completed stage and keeps that stage's output; a
    rerun with different input is rejected. `out_dir` defaults to a new subfolder of the shared folder, and persists
    after the application exits.
    """
    inputs = [table_path(sf_dir, table) for table in ("documents", "benchmark")]
    folder = resolve_result_folder(
        spark, out_dir, "corpus", inputs, [name for name, _ in STAGES], SHARDS
    )
    fs = HadoopFileSystem(spark, folder)
    paths = [f"{folder}/{name}" for name, _ in STAGES]
    num_completed = max(
        (index for index, path in enumerate(paths, 1) if fs.exists(path)), default=0
    )
    for index, (_, stage) in enumerate(STAGES[num_completed:], num_completed):
        docs = spark.read.schema(SCHEMAS["documents"]).parquet(
            paths[index - 1] if index else inputs[0]
        )
        with scratch_scope():
            output = stage(spark, docs, sf_dir)
            save_once(
                spark,
                paths[index],
                (
                    partial(write_shards, output)
                    if stage is shard
                    else output.write.parquet
                ),
            )
        if index > num_completed:
            fs.discard(paths[index - 1])
    schema = StructType.fromDDL(
        f"{SCHEMAS['documents']}, size bigint, shard int, slot bigint"
    )
    return spark.read.schema(schema).parquet(paths[-1]).select(schema.fieldNames())
