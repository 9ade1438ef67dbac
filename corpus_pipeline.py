"""Preprocess raw documents into training windows: toxicity filter, quality filter, near-deduplication, packing.

Each stage takes the session, the previous stage's output, and the table directory. Handling of nulls, empty texts,
duplicate rows and extra columns is documented on each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.llm.jobs import build_packing_plan, train_toxicity_tagger
from firmatlas.llm.quality import drop_low_quality
from firmatlas.llm.simhash import drop_near_duplicates
from firmatlas.llm.toxicity import drop_toxic
from firmatlas.sources.outputs import write_output
from firmatlas.sources.tables import read_table
from firmatlas.storage import (
    SHUFFLE_CLEANUP_SETTINGS,
    brief_scratch,
    new_scratch_path,
    session_settings,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a toxic span, using a tagger trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_tagger(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training windows and return the position of each chunk."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage.

    A stage's input and intermediate tables are cleaned up once its output is written, so scratch storage never
    holds more than two copies of the corpus.
    """

    def run_through_stage(stage_index: int) -> DataFrame:
        if stage_index < 0:
            return read_table(spark, f"{sf_dir}/documents.parquet")
        name, stage = STAGES[stage_index]
        stage_dir = new_scratch_path(spark, "stage")
        with brief_scratch(spark), session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            return write_output(
                stage(spark, run_through_stage(stage_index - 1), sf_dir),
                stage_dir,
                name,
            )

    return run_through_stage(len(STAGES) - 1)
